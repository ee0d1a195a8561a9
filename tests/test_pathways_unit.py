"""Combination segments, steps, labels and cleaning on hand-made eras and paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlane.operators.pathways import (clean_masks, combination_segments, mask_label,
                                           pathway_steps)

D0 = dt.date(2016, 1, 1)
ERAS = "target_cohort_id long, person_id long, class_id long, pathway_bit int, era_start date, era_end_excl date"


def d(n):
    return D0 + dt.timedelta(days=n)


def test_overlap_gives_three_segments(spark):
    eras = spark.createDataFrame([(1, 1, 10, 0, d(0), d(10)), (1, 1, 11, 1, d(5), d(15))], ERAS)
    got = sorted(((r.seg_start - D0).days, (r.seg_end - D0).days, r.combo_mask)
                 for r in combination_segments(eras).collect())
    assert got == [(0, 5, 1), (5, 10, 3), (10, 15, 2)]


def test_repeat_across_gap_is_dropped_and_step_keeps_first_segment(spark):
    eras = spark.createDataFrame([(1, 1, 10, 0, d(0), d(10)), (1, 1, 10, 0, d(50), d(60)),
                                  (1, 1, 11, 1, d(70), d(80))], ERAS)
    steps = pathway_steps(combination_segments(eras))
    got = sorted((r.ordinal, r.combo_mask, (r.step_start - D0).days, (r.step_end - D0).days)
                 for r in steps.collect())
    assert got == [(1, 1, 0, 10), (2, 2, 70, 80)]


def test_a_b_a_keeps_three_steps_and_depth_is_cut(spark):
    eras = spark.createDataFrame([(1, 1, 10, 0, d(0), d(10)), (1, 1, 11, 1, d(20), d(30)),
                                  (1, 1, 10, 0, d(40), d(50)), (1, 1, 12, 2, d(60), d(70))], ERAS)
    assert [r.combo_mask for r in pathway_steps(combination_segments(eras), 3).orderBy("ordinal").collect()] == [1, 2, 1]


def test_labels_follow_bit_order(spark):
    names = {0: "rhPTH", 1: "Denosumab", 2: "SERM", 3: "IV bisphosphonate", 4: "Oral bisphosphonate",
             5: "Romosozumab"}
    df = spark.createDataFrame([(6,), (3,), (None,)], "m long")
    got = [r.l for r in df.select(mask_label(F.col("m"), names, (5, 4, 3, 2, 0, 1)).alias("l")).collect()]
    assert got == ["SERM+Denosumab", "rhPTH+Denosumab", None]


def test_cleaning_treats_overlap_as_switch(spark):
    df = spark.createDataFrame([(1, 3, 2), (1, 3, 1), (3, 1, None), (1, 2, 6)], "s1 long, s2 long, s3 long")
    c1, c2, c3 = clean_masks(F.col("s1"), F.col("s2"), F.col("s3"))
    got = [tuple(r) for r in df.select(c1, c2, c3).collect()]
    # A, A+B, B -> A, B; A, A+B, A -> A, B, A; A+B, A -> B, A; A, B, B+C -> A, B, C
    assert got == [(1, 2, None), (1, 2, 1), (2, 1, None), (1, 2, 4)]
