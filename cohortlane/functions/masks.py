"""Bit-mask helpers for class combinations and inclusion rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_of(col_name: str) -> Column:
    """2 ** col as a long, for a column holding a bit position (0-62)."""
    return F.expr(f"shiftleft(1L, `{col_name}`)")
