"""Rules of the result tables and reports, on small hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlane.operators import estimation as E
from cohortlane.operators import features as Fe
from cohortlane.operators import pathways as P
from cohortlane.operators import results as R
from cohortlane.operators import survival as S

PAIR = "target_cohort_id long, comparator_cohort_id long"


def test_balance_keeps_null_differences_and_exact_counts(spark):
    balance = spark.createDataFrame(
        [(1, 2, 10, 5 / 77, 0.0, None, None, None, None), (1, 2, 11, 4 / 77, 0.5, 0.1, 0.0, 0.5, 0.1),
         (1, 2, 12, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
        f"{PAIR}, covariate_id long, mean_before_target double, mean_before_comparator double, std_diff_before double, "
        "mean_after_target double, mean_after_comparator double, std_diff_after double")
    arms = spark.createDataFrame([(1, 2, 77, 100)], f"{PAIR}, n_target long, n_comparator long")
    rows = {r.covariate_id: r for r in R.balance_export(balance, arms, 5).collect()}
    assert set(rows) == {10, 11}
    assert rows[10].mean_before_target == 0.065 and rows[10].std_diff_before is None
    assert rows[10].mean_after_target == 0.0
    assert rows[11].mean_before_target == round(-5 / 77, 3)


def test_survival_table_takes_all_values_from_one_event_day(spark):
    """When survival reaches 0 the bounds are null there, not those of an earlier day."""
    model = "target_cohort_id long, comparator_cohort_id long, outcome_id long"
    curves = spark.createDataFrame(
        [(1, 2, 3, 1, 10, 0.5, 0.125, 1.0), (1, 2, 3, 1, 20, 0.0, None, None)],
        f"{model}, treatment int, time int, survival double, lower double, upper double")
    per_day = spark.createDataFrame([(1, 2, 3, 1, 10, 1), (1, 2, 3, 1, 20, 1), (1, 2, 3, 0, 100, 8)],
                                    f"{model}, treatment int, time int, n long")
    rows = {r.time: r for r in S.survival_table(curves, per_day).collect()}
    assert (rows[10].target_survival, rows[10].target_lower, rows[10].target_upper) == (0.5, 0.125, 1.0)
    assert (rows[20].target_survival, rows[20].target_lower, rows[20].target_upper) == (0.0, None, None)
    assert rows[0].target_survival == 1.0 and rows[0].comparator_lower == 1.0


def test_risk_score_category_counts_once_with_its_highest_weight(spark):
    cohort = spark.createDataFrame([(965, 7, "2020-01-01")], "cohort_definition_id long, subject_id long, d string") \
        .select("cohort_definition_id", "subject_id", F.to_date("d").alias("cohort_start_date"))
    conditions = spark.createDataFrame([(7, 50, "2019-01-01")], "person_id long, condition_concept_id long, d string") \
        .select("person_id", "condition_concept_id", F.to_date("d").alias("condition_start_date"))
    ancestors = spark.createDataFrame([(50, 50), (40, 50)], "ancestor_concept_id long, descendant_concept_id long")
    categories = spark.createDataFrame([("dcsi", "eye", 40, 1), ("dcsi", "eye", 50, 2)],
                                       "score_id string, category string, concept_id long, weight int")
    assert [r.score_value for r in Fe.risk_scores(cohort, conditions, ancestors, categories).collect()] == [2.0]


def test_table_one_has_a_set_order_and_readable_ages(spark):
    columns = ["mean_before_target", "mean_before_comparator", "std_diff_before", "mean_after_target",
               "mean_after_comparator", "std_diff_after"]
    balance = spark.createDataFrame(
        [(1, 2, c, share, 0.1, 0.0, share, 0.1, 0.0) for c, share in
         ((14003, 0.2), (12003, 0.1), (8532001, 0.9), (8507001, 0.1))],
        f"{PAIR}, covariate_id long, " + ", ".join(f"{c} double" for c in columns))
    concept = spark.createDataFrame([(8532, "FEMALE"), (8507, "MALE")], "concept_id long, concept_name string")
    rows = R.table_one(balance, concept, [("Gender", 1), ("Age group", 3)]).orderBy("position").collect()
    assert [r.characteristic for r in rows] == ["Gender", "FEMALE", "MALE", "Age group", "60-64", "70-74"]


def brute_force_ratio(rows: list[tuple[int, int, int, int]]) -> float:
    """Maximises the stratified partial likelihood of (stratum, treatment, time, event) on a fine grid."""
    def log_likelihood(beta: float) -> float:
        total = 0.0
        for stratum, treated, time, event in rows:
            if event:
                at_risk = [t for s, t, u, _ in rows if s == stratum and u >= time]
                total += beta * treated - math.log(sum(math.exp(beta * t) for t in at_risk))
        return total
    low, high = -5.0, 5.0
    for _ in range(6):
        grid = np.linspace(low, high, 41)
        best = grid[int(np.argmax([log_likelihood(b) for b in grid]))]
        low, high = best - (high - low) / 20, best + (high - low) / 20
    return best


def day_counts(spark, rows, strata: bool):
    table = spark.createDataFrame(rows, "stratum_id long, treatment int, time int, event int")
    keys = ["stratum_id"] if strata else []
    return (table.groupBy(*keys, "treatment", "time")
            .agg(F.count("*").alias("n"), F.sum("event").alias("d"), F.sum("time").alias("tar_sum"))
            .select(F.lit(1).cast("long").alias("target_cohort_id"), F.lit(2).cast("long").alias("comparator_cohort_id"),
                    F.lit(3).cast("long").alias("outcome_id"), "*"))


def test_adjusted_ratio_maximises_the_stratified_likelihood(spark):
    rng = np.random.default_rng(8)
    rows = [(int(s), int(t), int(u), int(e)) for s, t, u, e in zip(
        rng.integers(1, 4, 150), rng.integers(0, 2, 150), rng.integers(1, 40, 150), rng.integers(0, 2, 150))]
    per_day = day_counts(spark, rows, False)
    fit = E.stratified_outcome_model(per_day, day_counts(spark, rows, True)).first()
    assert fit.log_rr == pytest.approx(brute_force_ratio(rows), abs=1e-4)
    assert fit.target_subjects == sum(r[1] for r in rows)
    one = [(1, *r[1:]) for r in rows]
    alike = E.stratified_outcome_model(per_day, day_counts(spark, one, True)).first()
    assert alike.log_rr == pytest.approx(E.cox_outcome_model(per_day).first().log_rr)
    with_lone_arm = rows + [(9, 1, t, 1) for t in (3, 5, 8)]
    lone = E.stratified_outcome_model(per_day, day_counts(spark, with_lone_arm, True)).first()
    assert lone.log_rr == pytest.approx(fit.log_rr)


def test_equal_scores_match(spark):
    scores = spark.createDataFrame([(1, 2, i, int(i < 10), 0.5) for i in range(20)],
                                   f"{PAIR}, subject_id long, treatment int, propensity_score double")
    matched = E.match_on_score(scores).collect()
    assert len(matched) == 20 and len({r.stratum_id for r in matched}) == 10


def test_matches_do_not_depend_on_layout(spark):
    rng = np.random.default_rng(3)
    scores = spark.createDataFrame([(1, 2, i, int(rng.random() < 0.4), float(rng.uniform(0.05, 0.95))) for i in range(400)],
                                   f"{PAIR}, subject_id long, treatment int, propensity_score double")
    first = {tuple(r) for r in E.match_on_score(scores.repartition(1)).collect()}
    assert first == {tuple(r) for r in E.match_on_score(scores.repartition(7)).collect()}


def test_switch_matrix_and_yearly_shares(spark):
    cleaned = spark.createDataFrame(
        [(1, "A", "B", None, 3), (1, "A", "B", "A", 2), (1, "A", None, None, 7), (2, "A", None, None, 1),
         (2, "B", "A", None, 3), (3, "B", None, None, 4)],
        "target_cohort_id long, step_1 string, step_2 string, step_3 string, count_value long")
    assert [tuple(r) for r in P.treatment_switches(cleaned, 1).collect()] == [("A", "B", 5)]
    shares = {(r.diagnosis_year, r.first_line): (r.person_count, r.share)
              for r in P.first_line_shares(cleaned, {2: 2012, 3: 2013}).collect()}
    assert shares == {(2012, "A"): (1, 0.25), (2012, "B"): (3, 0.75), (2013, "B"): (4, 1.0)}


def test_filtered_results_by_all_or_any_condition(spark):
    estimates = ", ".join(f"{c} double" for c in ("rr", "ci95_lb", "ci95_ub", "p", "calibrated_p"))
    keys = [(967, 965, 1, 1), (967, 966, 443, 1), (967, 966, 984, 1), (967, 965, 443, 2)]
    main = spark.createDataFrame([("x", a, t, c, o, 1.0, 0.5, 2.0, 0.5, 0.5) for t, c, o, a in keys],
                                 f"database_id string, analysis_id int, {PAIR}, outcome_id long, {estimates}")
    found = lambda **k: {(r.comparator_cohort_id, r.outcome_id) for r in R.filtered_results(main, **k).collect()}
    assert found(comparators=[965], outcomes=[443], any_of=True) == {(965, 1), (966, 443)}
    assert found(comparators=[965], outcomes=[443]) == set()
    assert len(found()) == 3
