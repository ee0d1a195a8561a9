"""Shard files cut from a Hilbert-curve order of the documents' metadata.

Neighbours on the curve are close in every metadata dimension at once, so each
shard covers a small box of the metadata space and a reader that filters on any
of the dimensions can skip most shards by their column ranges.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.columns import row_of, spread_out
from cohortlane.llm.ordering import with_running_totals

ship_by_value(sys.modules[__name__])


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid points whose coordinates have ``bits`` bits each."""
    x = [np.asarray(a, dtype=np.int64).copy() for a in axes]
    for level in reversed(range(1, bits)):
        top, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            reflected = (x[i] & top) != 0
            swap = np.where(reflected, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(reflected, below, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(1, bits):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in x:
            index = index << 1 | ((axis ^ flips) >> level & 1)
    return index


def _rank_keys(df: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """An order-preserving number per dimension.  Text becomes the seven bytes that follow the
    prefix common to all its values, which the smallest and largest value show."""
    text = [c for c in dimensions if isinstance(df.schema[c].dataType, T.StringType)]
    ends = df.agg(F.lit(0), *[f(F.col(c).cast("binary")) for c in text for f in (F.min, F.max)]).first()
    shared = {c: len(os.path.commonprefix([bytes(ends[2 * i + 1] or b""), bytes(ends[2 * i + 2] or b"")]))
              for i, c in enumerate(text)}
    return [F.conv(F.rpad(F.hex(F.substring(F.col(c).cast("binary"), shared[c] + 1, 7)), 14, "0"), 16, 10)
            .cast("double") if c in shared else F.col(c).cast("double") for c in dimensions]


def curve_position(df: DataFrame, dimensions: Sequence[str], bits: int = 5) -> Column:
    """Each row's place on the Hilbert curve through its quantised dimensions.

    A dimension is cut at quantiles into up to ``2**bits - 1`` classes of about equal size; a null
    has class 0.  Only the metadata columns are read for the cut points.
    """
    keys = _rank_keys(df, dimensions)
    shares = [i / (2 ** bits - 1) for i in range(1, 2 ** bits - 1)]
    found = df.agg(*[F.percentile_approx(k, shares, 10_000) for k in keys]).first()
    cuts = [np.unique(np.array(c or [], dtype=float)) for c in found]

    @F.pandas_udf("long")
    def position(*columns: pd.Series) -> pd.Series:
        classes = [np.where(c.isna(), 0, 1 + np.searchsorted(cut, c.to_numpy(dtype=float), side="left"))
                   for c, cut in zip(columns, cuts)]
        return pd.Series(hilbert_index(classes, bits))

    return position(*keys)


def hilbert_shards(docs: DataFrame, shards: int, dimensions: Sequence[str] = ("lang", "source", "n_chars"),
                   bits: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with ``shard`` (0 to ``shards - 1``) and ``slot``, their gapless place in it.

    The documents are sorted along the curve and cut into runs of equal size in bytes, a document
    counting its UTF-8 text plus one.  The document at a cut goes where its middle lies, so a
    shard misses its share by at most one document.  A null text counts as empty, null metadata
    sorts first, rows that are equal in everything may swap places, and an empty table stays empty.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    ordered = with_running_totals(
        docs.select(row_of(docs), size.alias("_size"), curve_position(docs, dimensions, bits).alias("_curve"),
                    F.col(key).alias("_key"), F.xxhash64(text).alias("_tie")),
        [F.col("_curve"), F.col("_key"), F.col("_tie")], "_size")
    total = ordered.agg(F.max(F.col("_before") + F.col("_size"))).first()[0] or 1
    placed = ordered.withColumn("_shard", F.expr(f"cast((2 * _before + _size) * {shards} div {2 * total} as int)"))
    firsts = placed.groupBy("_shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(firsts), "_shard")  # one row per shard
            .select(*spread_out(docs, {}, {"shard": F.col("_shard"), "slot": F.col("_row") - F.col("_first")})))
