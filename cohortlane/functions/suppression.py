"""Small-cell suppression for shareable result tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def suppress(value: Column, minimum: int | Column) -> Column:
    """A count that is not null, not 0 and below ``minimum`` becomes ``-minimum``.

    ``minimum`` may be a column, so the threshold can vary by row.
    """
    m = minimum if isinstance(minimum, Column) else F.lit(minimum)
    return F.when(value.isNotNull() & (value != 0) & (value < m), -m).otherwise(value)
