"""Eras, collapsing and timeline lookups on small hand-made intervals, plus a brute-force check."""

from __future__ import annotations

import datetime as dt
import random

from cohortlane.operators.intervals import as_of, build_eras, collapse, count_between

D0 = dt.date(2015, 1, 1)


def d(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def eras_of(spark, rows, gap, salt=False):
    df = spark.createDataFrame([(1, i, d(s), d(e)) for i, (s, e) in enumerate(rows)],
                               "person_id long, rid long, s date, e date")
    out = build_eras(df, ["person_id"], "s", "e", gap, salt_on=["rid"] if salt else None)
    return sorted(((r.era_start - D0).days, (r.era_end - D0).days, r.exposure_count) for r in out.collect())


def test_gap_merges_within_gap(spark):
    assert eras_of(spark, [(0, 10), (40, 50), (81, 90)], 30) == [(0, 50, 2), (81, 90, 1)]


def test_nested_intervals_use_running_maximum(spark):
    assert eras_of(spark, [(0, 100), (10, 20), (60, 70)], 0) == [(0, 100, 3)]


def test_collapse_shared_day_merges_consecutive_days_do_not(spark):
    df = spark.createDataFrame([(1, d(0), d(5)), (1, d(5), d(9)), (1, d(10), d(12))],
                               "k long, s date, e date")
    out = sorted(((r.s - D0).days, (r.e - D0).days) for r in collapse(df, ["k"], "s", "e").collect())
    assert out == [(0, 9), (10, 12)]


def brute_force_eras(rows, gap):
    eras = []
    for s, e in sorted(rows):
        if eras and s <= eras[-1][1] + gap:
            eras[-1] = [eras[-1][0], max(eras[-1][1], e), eras[-1][2] + 1]
        else:
            eras.append([s, e, 1])
    return sorted(tuple(x) for x in eras)


def test_salted_two_pass_equals_sequential_merge(spark):
    rng = random.Random(3)
    for gap in (0, 7, 30):
        rows = []
        for _ in range(120):
            s = rng.randrange(0, 2000)
            rows.append((s, s + rng.randrange(0, 40)))
        rows += [(100, 100), (100, 100), (500, 520)]  # repeated and zero-length rows
        assert eras_of(spark, rows, gap, salt=True) == brute_force_eras(rows, gap)


def test_as_of_takes_last_event_on_or_before(spark):
    events = spark.createDataFrame([(1, d(0), 10), (1, d(5), 20)], "p long, ed date, v long")
    queries = spark.createDataFrame([(1, d(-1)), (1, d(0)), (1, d(4)), (1, d(9))], "p long, qd date")
    got = {(r.qd - D0).days: r.v for r in as_of(queries, events, ["p"], "qd", "ed", ["v"]).collect()}
    assert got == {-1: None, 0: 10, 4: 10, 9: 20}
    strict = {(r.qd - D0).days: r.v for r in as_of(queries, events, ["p"], "qd", "ed", ["v"], strict=True).collect()}
    assert strict[0] is None and strict[5 - 1] == 10


def test_count_between_is_inclusive_on_both_edges(spark):
    events = spark.createDataFrame([(1, d(x)) for x in (0, 0, 3, 7, 10)], "p long, ed date")
    q = spark.createDataFrame([(1, d(0), d(7)), (1, d(1), d(9)), (1, d(11), d(20))], "p long, lo date, hi date")
    got = {((r.lo - D0).days, (r.hi - D0).days): r.n
           for r in count_between(q, events, ["p"], "lo", "hi", "ed").collect()}
    assert got == {(0, 7): 4, (1, 9): 2, (11, 20): 0}
