"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None,
                    key: str = "doc_id") -> DataFrame:
    """At most ``rows`` documents that have a label, chosen by a hash of their key, with ``_label``.

    The chosen keys are few by construction, so they are sent to the documents and the texts stay
    where they are.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    if where is not None:
        usable = usable.where(where)
    chosen = usable.orderBy(F.xxhash64(key), key).limit(rows).select(key, F.col(label).cast("int").alias("_label"))
    return docs.join(F.broadcast(chosen), key)
