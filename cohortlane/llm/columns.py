"""Columns that an operator carries along, whatever their names are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_of(docs: DataFrame, *without: str) -> Column:
    """All columns of ``docs`` but those named, as one struct ``_doc`` in which no name can clash with
    those an operator works with."""
    return F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns if c not in without]).alias("_doc")


def spread_out(docs: DataFrame, changed: Mapping[str, Column], added: Mapping[str, Column]) -> list[Column]:
    """The columns of ``docs`` from ``_doc``, or from ``changed`` where they are named there, then those ``added``.
    An added column takes the place of one with the same name."""
    kept = [c for c in docs.columns if c.lower() not in {a.lower() for a in added}]
    return [*[changed.get(c, F.col("_doc").getField(c)).alias(c) for c in kept],
            *[value.alias(name) for name, value in added.items()]]
