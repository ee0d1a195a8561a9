"""Demographics, lookback covariates, validation and result formatting on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from cohortlane.config import DEFAULT_STUDY
from cohortlane.operators.features import fracture_history_covariates, treated_demographics
from cohortlane.operators.results import effect_summary, power_table
from cohortlane.sources.cdm import SchemaMismatch, read_table
from cohortlane.sources.validation import validate_cdm, validation_report
from tests.conftest import data_root

D0 = dt.date(2018, 6, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def test_birth_date_completion(spark):
    person = spark.createDataFrame(
        [(1, 8532, 1950, None, 0), (2, 8507, 1960, 2, 31), (3, 0, 1970, 4, None), (4, 8532, None, 1, 1)],
        "person_id long, gender_concept_id long, year_of_birth int, month_of_birth int, day_of_birth int")
    periods = spark.createDataFrame([(p, dt.date(2010, 1, 1), dt.date(2022, 1, 1)) for p in (1, 2, 3, 4)],
                                    "person_id long, period_start date, period_end date")
    ledger = spark.createDataFrame([(p,) for p in (1, 2, 3, 4)], "subject_id long")
    got = {r.person_id: (r.gender, r.birth_date) for r in
           treated_demographics(person, periods, ledger, DEFAULT_STUDY).collect()}
    assert got == {1: ("F", dt.date(1950, 7, 15)), 2: ("M", dt.date(1960, 2, 29)),
                   3: ("U", dt.date(1970, 4, 15))}


def test_lookback_windows_exclude_index_day(spark):
    cohort = spark.createDataFrame([(967, p, D0, d(100)) for p in range(4)],
                                   "cohort_definition_id long, subject_id long, cohort_start_date date, "
                                   "cohort_end_date date")
    cond = spark.createDataFrame([(p, 77, d(x)) for p, x in enumerate([-366, -365, -30, 0])],
                                 "person_id long, condition_concept_id long, condition_start_date date")
    members = spark.createDataFrame([(5, 77)], "group long, concept_id long")
    got = sorted((r.subject_id, r.covariate_id) for r in
                 fracture_history_covariates(cohort, cond, members, DEFAULT_STUDY).collect())
    assert got == [(1, 100005800), (2, 100005800), (2, 100005801)]


MAIN = ("target_cohort_id long, comparator_cohort_id long, outcome_id long, rr double, ci95_lb double, "
        "ci95_ub double, target_subjects long, comparator_subjects long, target_days long, "
        "comparator_days long, target_outcomes long, comparator_outcomes long")


def test_effect_text_and_direction(spark):
    main = spark.createDataFrame([(1, 2, 3, 0.745, 0.5, 0.999, 100, -5, 1, 1, 1, 1),
                                  (1, 2, 4, 1.5, 1.01, 2.0, 10, 20, 1, 1, 1, 1),
                                  (1, 2, 5, None, None, None, 3, 4, 1, 1, 1, 1)], MAIN)
    got = {r.outcome_id: (r.hr_text, r.direction, r.comparator_count_text)
           for r in effect_summary(main, 5).collect()}
    assert got[3] == ("0.74 (0.50 - 1.00)", "lower", "<5")
    assert got[4] == ("1.50 (1.01 - 2.00)", "higher", "20")
    assert got[5] == (None, None, "4")


def test_power_uses_absolute_counts(spark):
    main = spark.createDataFrame([(1, 2, 3, 1.0, 0.5, 2.0, 100, -5, 36525, 3652, 10, -5)], MAIN)
    r = power_table(main).first()
    assert r.target_years == pytest.approx(100.0) and r.comparator_outcomes == 5
    pa = 100 / 105
    expect = math.exp(((1.959964 + 0.841621) ** 2 / (15 * pa * (1 - pa))) ** 0.5)
    assert r.mdrr == pytest.approx(expect, rel=1e-4)


def test_schema_mismatch_is_rejected(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.001")
    bad = str(tmp_path / "db")
    spark.read.parquet(f"{src}/person.parquet").withColumnRenamed("year_of_birth", "birth_year") \
        .write.parquet(f"{bad}/person.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "person")


def test_validation_counts_every_row(spark):
    loc = os.path.join(data_root(), "odd")
    report = {(r.table_name, r.reason): r.row_count for r in validation_report(validate_cdm(spark, loc)).collect()}
    for t in ["person", "observation_period", "condition_occurrence", "drug_exposure", "procedure_occurrence"]:
        stored = spark.read.parquet(f"{loc}/{t}.parquet").count()
        assert sum(v for (name, _), v in report.items() if name == t) == stored


def test_risk_score_counts_each_category_once(spark):
    from cohortlane.operators.features import risk_scores
    cohort = spark.createDataFrame([(967, 1, D0, d(10)), (967, 2, D0, d(10))],
                                   "cohort_definition_id long, subject_id long, cohort_start_date date, "
                                   "cohort_end_date date")
    # made-up hierarchy: 10 is a category concept with child 11; 20 is another category
    anc = spark.createDataFrame([(10, 10, 0), (10, 11, 1), (11, 11, 0), (20, 20, 0)],
                                "ancestor_concept_id long, descendant_concept_id long, min_levels_of_separation int")
    cond = spark.createDataFrame([(1, 11, d(-5)), (1, 10, d(-900)), (1, 20, d(3)), (2, 20, d(-1))],
                                 "person_id long, condition_concept_id long, condition_start_date date")
    cats = spark.createDataFrame([(901, "a", 10, 2.0), (901, "b", 20, 1.0)],
                                 "score_id long, category string, concept_id long, weight double")
    got = {(r.subject_id, r.score_id): r.score_value for r in risk_scores(cohort, cond, anc, cats).collect()}
    assert got == {(1, 901): 2.0, (2, 901): 1.0}


def test_ingest_writes_valid_and_quarantined_rows(spark, tmp_path):
    from cohortlane.sources.validation import ingest_cdm
    loc = os.path.join(data_root(), "odd")
    out = str(tmp_path / "ingest")
    report = {(r.table_name, r.reason): r.row_count for r in ingest_cdm(spark, loc, out).collect()}
    for t in ["observation_period", "drug_exposure"]:
        valid = spark.read.parquet(f"{out}/valid/{t}").count()
        bad = spark.read.parquet(f"{out}/quarantine/{t}")
        assert valid == report[(t, "valid")]
        assert valid + bad.count() == spark.read.parquet(f"{loc}/{t}.parquet").count()
        assert bad.filter("reason = 'valid'").count() == 0


def test_blinding_hides_every_estimate(spark):
    from cohortlane.operators.results import blinded_results
    main = spark.createDataFrame(
        [("db", 1, 1, 2, 3, 0.5, 0.2, 0.9, 0.01, None, -0.69, 0.3, 10, 20, 100, 200, 3, 4,
          0.02, None, None, None, None, None)],
        "database_id string, analysis_id int, target_cohort_id long, comparator_cohort_id long, outcome_id long, "
        "rr double, ci95_lb double, ci95_ub double, p double, i2 double, log_rr double, se_log_rr double, "
        "target_subjects long, comparator_subjects long, target_days long, comparator_days long, "
        "target_outcomes long, comparator_outcomes long, calibrated_p double, calibrated_rr double, "
        "calibrated_ci95_lb double, calibrated_ci95_ub double, calibrated_log_rr double, "
        "calibrated_se_log_rr double")
    r = blinded_results(main).first()
    assert all(r[c] is None for c in ["rr", "ci95_lb", "ci95_ub", "p", "log_rr", "se_log_rr", "calibrated_p"])
    assert (r.target_subjects, r.comparator_outcomes) == (10, 4)


def test_empty_exposure_choice_selects_all(spark):
    from cohortlane.operators.results import available_comparisons
    comp = spark.createDataFrame([(967, 968, "443;984; 984;"), (967, 966, ""), (965, 966, None)],
                                 "target_cohort_id long, comparator_cohort_id long, outcome_cohort_ids string")
    assert available_comparisons(comp, []).count() == 3
    got = {(r.target_cohort_id, r.comparator_cohort_id): r.outcomes_of_interest
           for r in available_comparisons(comp, [966]).collect()}
    assert got == {(967, 966): 0, (965, 966): 0}
    assert available_comparisons(comp, [968]).first().outcomes_of_interest == 2


def test_control_coverage_counts_intervals_containing_one(spark):
    from cohortlane.operators.results import control_coverage
    main = spark.createDataFrame([(1, 2, 10, 0.5, 1.5, None, None), (1, 2, 11, 1.2, 2.0, 0.9, 2.1),
                                  (1, 2, 12, None, None, None, None), (1, 2, 99, 0.1, 0.2, None, None)],
                                 "target_cohort_id long, comparator_cohort_id long, outcome_id long, "
                                 "ci95_lb double, ci95_ub double, calibrated_ci95_lb double, "
                                 "calibrated_ci95_ub double")
    catalog = spark.createDataFrame([(1, 2, o, 1.0) for o in (10, 11, 12)],
                                    "target_cohort_id long, comparator_cohort_id long, outcome_id long, "
                                    "true_effect_size double")
    r = control_coverage(main, catalog).first()
    assert (r.control_count, r.coverage, r.calibrated_coverage) == (2, 0.5, 1.0)
