"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.session import materialize

# ``monotonically_increasing_id`` has the partition above these bits and the row within it below.
ROW_BITS = 33


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    keep: Sequence[str]) -> DataFrame:
    """The row of each group that is smallest by ``order``, with the ``keep`` columns.

    Written as ``min`` over a struct whose leading fields are the order keys:
    a mergeable aggregate, so every map task keeps one candidate per group
    before the shuffle and a heavy group never gathers in one task.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                      *[F.col(k).alias(k) for k in keep])
    return df.groupBy(*keys).agg(F.min(packed).alias("_m")).select(
        *keys, *[F.col(f"_m.{k}").alias(k) for k in keep])


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Rows numbered 1, 2, ... per group by ``order``, with no group gathered in one task.

    All rows are sorted across partitions, so a large group spans many of them.  A row's number is its
    place in its partition plus the group's rows in the partitions before, which are counted per group and
    partition.  ``order`` should tell the rows of a group apart, and group keys must not be null.
    """
    keys = [*group, *order]
    part = F.shiftright("_row", ROW_BITS)
    placed = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_row", F.monotonically_increasing_id())).withColumn("_part", part)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
              .select(*group, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1)
                      .alias("_shift")))
    return (placed.join(shifts, [*group, "_part"]).withColumn(out, F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))


def split_ids(col: Column) -> Column:
    """';'-separated id text to an array of longs: items trimmed, blanks dropped,
    each value kept once at its first place; null or empty text gives []."""
    parts = F.split(F.coalesce(col, F.lit("")), ";")
    trimmed = F.transform(parts, lambda x: F.trim(x))
    kept = F.filter(trimmed, lambda x: x != F.lit(""))
    return F.array_distinct(F.transform(kept, lambda x: x.cast(T.LongType())))
