"""Interval and timeline operators: eras, collapsing, as-of lookups, running counts.

All of them work on per-key timelines at one-day resolution.  Before any
per-key window, rows are reduced to at most one row per key and day (or, for
eras, merged within salted sub-groups first), so a window partition never holds
more rows than there are distinct days in the data, however many records one
person has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERA_SALT_BUCKETS = 16


def rank_by_day(df: DataFrame, keys: Sequence[str], day: str, within: Sequence[Column],
                out: str, descending: bool = False) -> DataFrame:
    """Number rows 1, 2, ... per key, ordered by ``day`` then by ``within``.

    Done in two levels so that no window spans all of a key's rows: rows are
    counted per key and day and a running count over the key's days (one row
    per day) gives how many rows come before each day; a row's rank within its
    own day is added to that.  ``descending`` orders days latest first.
    """
    keys = list(keys)
    per_day = df.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_c"))
    order = F.col(day).desc() if descending else F.col(day).asc()
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    local = Window.partitionBy(*keys, day).orderBy(*within)
    return (df.withColumn("_local", F.row_number().over(local))
            .join(offsets, [*keys, day])
            .withColumn(out, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_before", "_local"))


def _gap_col(gap: int | str) -> Column:
    return F.lit(int(gap)) if isinstance(gap, int) else F.col(gap)


def _merge_pass(df: DataFrame, keys: Sequence[str], gap: int | str) -> DataFrame:
    """Merge rows of (keys, s, e, n) whose start is within ``gap`` days of the largest end so far."""
    order = Window.partitionBy(*keys).orderBy("s", "e")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("e").over(before)
    opens = F.when(prev_end.isNull() | (F.col("s") > F.date_add(prev_end, _gap_col(gap))), 1).otherwise(0)
    marked = df.withColumn("_open", opens).withColumn("_grp", F.sum("_open").over(upto))
    extra = [gap] if isinstance(gap, str) else []
    return (marked.groupBy(*keys, *extra, "_grp")
            .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"))
            .drop("_grp"))


def build_eras(df: DataFrame, keys: Sequence[str], start: str, end: str, gap: int | str,
               salt_on: Sequence[str] | None = None, salt_buckets: int = ERA_SALT_BUCKETS,
               out_start: str = "era_start", out_end: str = "era_end",
               out_count: str = "exposure_count") -> DataFrame:
    """Merge intervals per key into eras.

    Sorted by start, an interval joins the current era when its start is at
    most the largest end so far plus ``gap`` days; an era runs from its first
    start to its largest (unpadded) end and counts its intervals.  ``gap`` is a
    number of days or the name of a per-row column that is constant per key.

    Eras are the connected parts of the intervals padded by ``gap``, so
    merging any subset first and then merging the pieces gives the same eras.
    With ``salt_on`` the rows are first merged within ``salt_buckets`` hashed
    sub-groups of each key (spreading a heavy key over many tasks), then the
    pieces, at most one per padded-gap stretch of the calendar, are merged per
    key.
    """
    keys = list(keys)
    extra = [gap] if isinstance(gap, str) else []
    base = df.select(*keys, *extra, F.col(start).alias("s"), F.col(end).alias("e"),
                     F.lit(1).cast("long").alias("n"))
    if salt_on:
        salted = (df.select(*keys, *extra, F.col(start).alias("s"), F.col(end).alias("e"),
                            F.lit(1).cast("long").alias("n"),
                            F.pmod(F.xxhash64(*[F.col(c) for c in salt_on]),
                                   F.lit(salt_buckets)).alias("_salt")))
        base = _merge_pass(salted, [*keys, "_salt"], gap).drop("_salt")
    merged = _merge_pass(base, keys, gap)
    return merged.select(*keys, F.col("s").alias(out_start), F.col("e").alias(out_end),
                         F.col("n").alias(out_count))


def collapse(df: DataFrame, keys: Sequence[str], start: str, end: str, pad: int = 0,
             salt_on: Sequence[str] | None = None) -> DataFrame:
    """Merge overlapping intervals per key; a shared day merges, consecutive days do not."""
    return build_eras(df, keys, start, end, pad, salt_on=salt_on,
                      out_start=start, out_end=end).drop("exposure_count")


def as_of(queries: DataFrame, events: DataFrame, keys: Sequence[str], query_date: str,
          event_date: str, values: Sequence[str], strict: bool = False,
          carry: Sequence[str] = ()) -> DataFrame:
    """For each distinct (keys, query_date): the values of the last event on or before it.

    With ``strict`` only events strictly before the query date count.  Events
    must have at most one row per (keys, event_date).  Queries and events are
    merged into one per-key timeline and scanned once; no pairs are formed.
    Returns (keys, query_date, values...), values null when no event precedes.
    Queries with at most one row per (keys, query_date) may ``carry`` further
    columns through the scan, which saves joining the answers back to them.
    """
    keys, carry = list(keys), list(carry)
    q_flag, e_flag = (0, 1) if strict else (1, 0)
    asked = queries.select(*keys, F.col(query_date).alias("_d"), *carry)
    q = ((asked if carry else asked.distinct())
         .withColumn("_f", F.lit(q_flag))
         .withColumn("_v", F.lit(None).cast(events.select(F.struct(*values)).schema[0].dataType)))
    e = events.select(*keys, F.col(event_date).alias("_d"), F.lit(e_flag).alias("_f"),
                      F.struct(*values).alias("_v"),
                      *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in carry])
    w = (Window.partitionBy(*keys).orderBy("_d", "_f")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (q.unionByName(e)
            .withColumn("_last", F.last("_v", ignorenulls=True).over(w))
            .filter(F.col("_f") == q_flag)
            .select(*keys, F.col("_d").alias(query_date), *carry,
                    *[F.col(f"_last.{v}").alias(v) for v in values]))


def count_between(queries: DataFrame, events: DataFrame, keys: Sequence[str], lo: str, hi: str,
                  event_date: str, out: str = "n") -> DataFrame:
    """For each distinct (keys, lo, hi): events with lo <= date <= hi.

    Events are counted per key and day and merged with both window edges into
    one per-key timeline; a single running count, read just before ``lo`` and
    just after ``hi``, gives every window's count.  Returns (keys, lo, hi, out).
    """
    keys = list(keys)
    q = queries.select(*keys, lo, hi).distinct()
    lo_rows = q.select(*keys, F.col(lo).alias("_d"), F.lit(0).alias("_f"), lo, hi,
                       F.lit(0).cast("long").alias("_n"))
    hi_rows = q.select(*keys, F.col(hi).alias("_d"), F.lit(2).alias("_f"), lo, hi,
                       F.lit(0).cast("long").alias("_n"))
    e = (events.groupBy(*keys, F.col(event_date).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
         .select(*keys, "_d", F.lit(1).alias("_f"), F.lit(None).cast(q.schema[lo].dataType).alias(lo),
                 F.lit(None).cast(q.schema[hi].dataType).alias(hi), "_n"))
    w = (Window.partitionBy(*keys).orderBy("_d", "_f")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = lo_rows.unionByName(hi_rows).unionByName(e).withColumn("_c", F.sum("_n").over(w))
    return (running.filter(F.col("_f") != 1)
            .groupBy(*keys, lo, hi)
            .agg((F.max(F.when(F.col("_f") == 2, F.col("_c")))
                  - F.max(F.when(F.col("_f") == 0, F.col("_c")))).cast("long").alias(out)))
