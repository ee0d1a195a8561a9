"""Stacking the exports of several databases, on made-up result rows."""

from __future__ import annotations

from cohortlane.operators.results import merge_site_results


def test_newest_upload_of_each_site_wins_and_columns_may_differ(spark):
    first = spark.createDataFrame([("a", 1, 0.5, 1), ("a", 2, 0.7, 1), ("b", 1, 0.9, 1), (None, 1, 1.5, None)],
                                  "database_id string, outcome_id int, rr double, sent int")
    # Site a sends again: one row corrected, one withdrawn, a new column, and the same row twice.
    again = spark.createDataFrame([("a", 1, 2, 0.6, 0.04), ("a", 1, 2, 0.6, 0.04)],
                                  "database_id string, outcome_id int, sent int, rr double, p double")
    merged = merge_site_results([first, again], uploaded="sent")
    assert merged.columns == ["database_id", "outcome_id", "rr", "sent", "p"]
    assert {tuple(r) for r in merged.collect()} == {
        ("a", 1, 0.6, 2, 0.04), ("b", 1, 0.9, 1, None), (None, 1, 1.5, None, None)}
    assert merged.count() == 3
    assert merge_site_results([again, first], uploaded="sent").count() == 3


def test_without_upload_times_all_different_rows_stay(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "database_id string, outcome_id int")
    assert merge_site_results([rows, rows]).count() == 2
