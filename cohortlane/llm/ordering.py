"""Positions and running totals over a total order of all rows, without gathering them."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.functions.shipping import ship_by_value
from cohortlane.session import materialize

ship_by_value(sys.modules[__name__])


def _totals_in_partition(measure: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            n = batch.num_rows
            sizes = (batch.column(batch.schema.get_field_index(measure)).to_numpy(zero_copy_only=False)
                     if measure else np.zeros(n, dtype=np.int64))
            upto = np.cumsum(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, part, dtype=np.int32)),
                 pa.array(np.arange(row, row + n, dtype=np.int64)), pa.array(before + upto - sizes)],
                names=[*batch.schema.names, "_part", "_row", "_before"])
            row += n
            before += int(upto[-1]) if n else 0
    return run


def with_running_totals(df: DataFrame, order: Sequence[Column], measure: str | None = None) -> DataFrame:
    """All rows with ``_row``, their position from 0 in the given order, and ``_before``, the sum
    of ``measure`` (a non-null long column) over the rows ahead of them.

    Rows are range-partitioned and sorted, each task counts within its own range, and the totals
    of the ranges (one row per partition) are then added, so no task sees more than its range even
    when most rows share a sort key that later keys of ``order`` tell apart.  The sorted rows are
    written once: positions cannot change when a task is run again.
    """
    if measure is not None and dict(df.dtypes)[measure] != "bigint":
        raise ValueError(f"{measure} must be a long column")
    added = [T.StructField("_part", T.IntegerType()), T.StructField("_row", T.LongType()),
             T.StructField("_before", T.LongType())]
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .mapInArrow(_totals_in_partition(measure),
                                     T.StructType([*df.schema.fields, *added])))
    last = F.max_by(F.struct("_row", F.col("_before") + (F.col(measure) if measure else F.lit(0))), "_row")
    parts = placed.groupBy("_part").agg(last.alias("t")).orderBy("_part").collect()
    shifts, rows, total = [], 0, 0
    for part, (row, upto) in parts:
        shifts.append((part, rows, total))
        rows, total = rows + row + 1, total + upto
    shift = df.sparkSession.createDataFrame(shifts, "_part int, _rows long, _total long")
    return (placed.join(F.broadcast(shift), "_part")
            .withColumns({"_row": F.col("_row") + F.col("_rows"),
                          "_before": F.col("_before") + F.col("_total")})
            .drop("_part", "_rows", "_total"))
