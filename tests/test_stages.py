"""Writing stages on the smallest sample: partial rebuilds, resume, and the cohort table law."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlane.plans.stages import run_cohort_stage, run_pathway_stage
from cohortlane.plans.study import Study
from tests.conftest import data_root


def test_cohort_stage_partial_rebuild_and_resume(spark, tmp_path):
    study = Study.at(spark, os.path.join(data_root(), "sf0.001"))
    out = str(tmp_path / "run")
    paths = run_cohort_stage(study, out)
    table = paths["cohort"][0]
    full = spark.read.parquet(table)
    want = study.cohorts
    assert full.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(full.select(*want.columns)).count() == 0
    # restricting to one id gives exactly that cohort
    one = full.filter(F.col("cohort_definition_id") == 1001).drop("cohort_definition_id")
    assert one.exceptAll(study.treatment_eras.filter("cohort_definition_id = 1001")
                         .drop("cohort_definition_id")).count() == 0
    before = {r[0]: r[1] for r in full.groupBy("cohort_definition_id").count().collect()}
    # a resumed run skips finished cohorts; a forced partial rebuild touches only its ids
    run_cohort_stage(study, out)
    run_cohort_stage(study, out, only=[1], resume=False)
    after = {r[0]: r[1] for r in spark.read.parquet(table).groupBy("cohort_definition_id").count().collect()}
    assert after == before


def test_pathway_stage_rebuilds_one_target(spark, tmp_path):
    study = Study.at(spark, os.path.join(data_root(), "sf0.001"))
    out = str(tmp_path / "paths")
    paths = run_pathway_stage(study, out)
    steps = paths["pathway_steps"][0]
    n = spark.read.parquet(steps).count()
    run_pathway_stage(study, out, targets=[3])
    assert spark.read.parquet(steps).count() == n
    stats = spark.read.parquet(paths["pathway_stats"][0])
    assert stats.count() == 11
