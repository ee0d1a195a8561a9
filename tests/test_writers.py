"""Partition replacement, run markers and CSV sinks on small made-up tables."""

from __future__ import annotations

import os

from cohortlane.sources.writers import add_markers, read_markers, replace_partitions, write_csv

SCHEMA = "cohort_definition_id long, subject_id long"


def rows(spark, path):
    return sorted((r.cohort_definition_id, r.subject_id) for r in spark.read.parquet(path).collect())


def test_rebuild_replaces_only_its_partitions_and_empty_clears(spark, tmp_path):
    path = str(tmp_path / "cohort")
    replace_partitions(spark.createDataFrame([(1, 10), (1, 11), (2, 20), (3, 30)], SCHEMA), path,
                       "cohort_definition_id", [1, 2, 3])
    # rebuild cohorts 1 and 3: cohort 1 changes, cohort 3 comes out empty, cohort 2 is untouched
    replace_partitions(spark.createDataFrame([(1, 12), (2, 99)], SCHEMA), path, "cohort_definition_id", [1, 3])
    assert rows(spark, path) == [(1, 12), (2, 20)]


def test_rerun_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "cohort")
    df = spark.createDataFrame([(1, 10), (2, 20)], SCHEMA)
    replace_partitions(df, path, "cohort_definition_id", [1, 2])
    replace_partitions(df, path, "cohort_definition_id", [1, 2])
    assert rows(spark, path) == [(1, 10), (2, 20)]


def test_markers_record_finished_ids(spark, tmp_path):
    path = str(tmp_path / "done")
    assert read_markers(spark, path) == set()
    add_markers(spark, path, [1, 2])
    add_markers(spark, path, [2, 3])
    assert read_markers(spark, path) == {1, 2, 3}


def test_csv_has_one_snake_case_header(spark, tmp_path):
    path = str(tmp_path / "counts")
    write_csv(spark.createDataFrame([(1, 5)], "Cohort_Id long, Subjects long"), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(path, files[0])).read().splitlines()
    assert lines == ["cohort_id,subjects", "1,5"]
