"""Propensity scores, balance, subgroups and calibration on made-up comparisons."""

from __future__ import annotations

import dataclasses
import math
import random

import numpy as np
import pytest

from cohortlane.config import DEFAULT_STUDY
from cohortlane.operators import calibration as Cal
from cohortlane.operators import estimation as E
from cohortlane.operators import propensity
from cohortlane.operators import results as R

PAIR = "target_cohort_id long, comparator_cohort_id long"
MODEL = f"{PAIR}, outcome_id long"
FEATURES = f"{PAIR}, subject_id long, treatment int, covs array<string>"
QUICK = dataclasses.replace(DEFAULT_STUDY, cv_folds=3, reg_grid=(0.001, 0.1))


def test_propensity_scores_follow_the_covariates(spark):
    """Covariate 7000 makes treatment likely, 8000 says nothing about it."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        told, noise = rng.random() < 0.5, rng.random() < 0.5
        treated = int(rng.random() < (0.8 if told else 0.2))
        rows.append((1, 2, i, treated, ["7000"] * told + ["8000"] * noise))
    scores, weights = propensity.fit_propensity(spark, spark.createDataFrame(rows, FEATURES), QUICK)
    got = {r.subject_id: r for r in scores.collect()}
    assert len(got) == 400 and all(0 < r.propensity_score < 1 for r in got.values())
    mean = sum(r.propensity_score for r in got.values()) / 400
    assert abs(mean - sum(r[3] for r in rows) / 400) < 0.01
    assert all((got[r[2]].propensity_score > 0.5) == ("7000" in r[4]) for r in rows)
    names = spark.createDataFrame([(7, "known")], "concept_id long, concept_name string")
    ranked = {r.covariate_id: r for r in E.ranked_coefficients(weights, names).collect()}
    assert ranked[7000].rank == 1 and ranked[7000].covariate_name == "known" and ranked[7000].coefficient > 1
    assert ranked[0].covariate_name == "intercept"


def test_propensity_without_persons(spark):
    scores, weights = propensity.fit_propensity(spark, spark.createDataFrame([], FEATURES), QUICK)
    assert scores.count() == 0 and weights.count() == 0


def test_all_fits_of_all_comparisons_reach_their_optimum(spark):
    """At the optimum of an L1 fit, a zero coefficient's gradient is within the penalty and another's equals it."""
    rng = random.Random(8)
    rows = []
    for pair, n in (((1, 2), 500), ((3, 2), 260)):
        for i in range(n):
            covs = [c for c in range(1000, 1030) if rng.random() < 0.3]
            rows.append((*pair, i, int(rng.random() < (0.3 + 0.05 * sum(c < 1006 for c in covs))), [str(c) for c in covs]))
    cfg = dataclasses.replace(QUICK, reg_grid=(0.01,))
    scores, weights = propensity.fit_propensity(spark, spark.createDataFrame(rows, FEATURES).repartition(3), cfg)
    found = {(r.target_cohort_id, r.covariate_id): r.coefficient for r in weights.collect()}
    score = {(r.target_cohort_id, r.subject_id): r.propensity_score for r in scores.collect()}
    for target, n in ((1, 500), (3, 260)):
        own = [r for r in rows if r[0] == target]
        gradient = {c: sum(score[target, r[2]] - r[3] for r in own if c == 0 or str(c) in r[4]) / n
                    for c in (0, *range(1000, 1030))}
        assert abs(gradient.pop(0)) < 1e-3
        for covariate, slope in gradient.items():
            weight = found.get((target, covariate), 0)
            assert abs(slope + 0.01 * np.sign(weight)) < 1e-3 if weight else abs(slope) < 0.011


def test_sums_of_many_tasks_reach_the_driver_as_one_per_comparison(spark):
    person = [np.array(v, t).tobytes() for v, t in (([1], np.uint8), ([0], np.uint8), ([1], np.int32), ([0], np.int32))]
    blocks = spark.createDataFrame([(i % 2, *map(bytearray, person)) for i in range(40)], propensity.BLOCKS).repartition(20)
    weights, none = [np.zeros((2, 1))] * 2, [np.array([propensity.NO_FOLD], np.uint8)] * 2
    rows = propensity._added(blocks, weights, none, 20).collect()
    assert sorted(r.comparison for r in rows) == [0, 1]
    assert all(np.allclose(np.frombuffer(r.sums), [20 * math.log(2), -10, -10]) for r in rows)


def test_trimming_keeps_the_middle_scores(spark):
    scores = spark.createDataFrame([(1, 2, i, i % 2, i / 101) for i in range(1, 101)],
                                   f"{PAIR}, subject_id long, treatment int, propensity_score double")
    kept = sorted(r.subject_id for r in E.trim_by_score(scores, 0.05).collect())
    assert kept == list(range(6, 96))


def test_balance_weights_strata_by_their_targets(spark):
    """Stratum 1: 1 of 2 targets and 1 of 1 comparators have the covariate; stratum 2: 1 of 1 and 0 of 2."""
    people = [(1, 1, 1), (2, 1, 1), (3, 0, 1), (4, 1, 2), (5, 0, 2), (6, 0, 2)]
    strata = spark.createDataFrame([(1, 2, i, t, 0.5, s) for i, t, s in people],
                                   f"{PAIR}, subject_id long, treatment int, propensity_score double, stratum_id long")
    persons = spark.createDataFrame([(1, 2, i, 1 if t else 2) for i, t, _ in people],
                                    f"{PAIR}, subject_id long, arm_cohort_id long")
    covariates = spark.createDataFrame([(1, 1, 9), (2, 3, 9), (1, 4, 9)],
                                       "cohort_definition_id long, subject_id long, covariate_id long")
    row = E.covariate_balance(strata, persons, covariates).first()
    assert row.mean_before_target == pytest.approx(2 / 3) and row.mean_before_comparator == pytest.approx(1 / 3)
    assert row.std_diff_before == pytest.approx((1 / 3) / math.sqrt(2 / 9))
    assert row.mean_after_target == pytest.approx(2 / 3) and row.mean_after_comparator == pytest.approx(2 / 3)
    assert row.std_diff_after == pytest.approx(0, abs=1e-12)


def test_subgroup_ratio_is_the_ratio_of_both_fits(spark):
    rng = random.Random(5)
    people = [(1, 2, 3, i, i % 2, rng.randint(1, 50), int(rng.random() < 0.5), int(i % 4 < 2)) for i in range(200)]
    population = spark.createDataFrame([p[:7] for p in people], f"{MODEL}, subject_id long, treatment int, "
                                       "survival_time int, outcome_count int")
    levels = spark.createDataFrame([(1, 2, p[3], p[7]) for p in people], f"{PAIR}, subject_id long, level int")
    row = E.subgroup_interactions(population, levels, "older").first()
    swapped = E.subgroup_interactions(population, levels.withColumn("level", 1 - levels.level), "younger").first()
    assert row.rrr == pytest.approx(1 / swapped.rrr) and row.p == pytest.approx(swapped.p, abs=1e-6)
    assert row.ci95_lb < row.rrr < row.ci95_ub
    assert (row.target_subgroup_subjects, row.comparator_other_subjects) == (50, 50)


def test_subgroup_ratio_from_counts_by_day(spark):
    rng = random.Random(6)
    people = [(1, 2, 3, i, i % 2, rng.randint(1, 50), int(rng.random() < 0.5), int(i % 4 < 2)) for i in range(200)]
    population = spark.createDataFrame([p[:7] for p in people], f"{MODEL}, subject_id long, treatment int, "
                                       "survival_time int, outcome_count int")
    levels = spark.createDataFrame([(1, 2, p[3], p[7]) for p in people], f"{PAIR}, subject_id long, level int")
    by_day = spark.createDataFrame([(*p[:3], p[7], p[4], p[5], 1, p[6]) for p in people],
                                   f"{MODEL}, stratum_id long, treatment int, time int, n long, d long")
    assert (E.subgroup_interactions(by_day, None, "older").first().asDict()
            == pytest.approx(E.subgroup_interactions(population, levels, "older").first().asDict()))


@pytest.fixture(scope="module")
def biased(spark):
    """Estimates that are 0.3 too high on the log scale, of controls with true ratios 1, 2 and 4."""
    rng = np.random.default_rng(6)
    controls = [(1, 2, i, float([1, 2, 4][i % 3])) for i in range(90)]
    estimates = [(a, b, i, math.log(true) + 0.3 + float(rng.normal(0, 0.05)), 0.05) for a, b, i, true in controls]
    estimates += [(1, 2, 500, 0.3, 0.05), (1, 2, 501, None, None), (8, 9, 500, 0.3, 0.05)]
    return (spark.createDataFrame(estimates, f"{MODEL}, log_rr double, se_log_rr double"),
            spark.createDataFrame(controls, f"{MODEL}, true_effect_size double"))


def test_calibration_removes_a_shared_bias(biased):
    estimates, controls = biased
    p = {(r[0], r[2]): r.calibrated_p for r in Cal.calibrate_p(estimates, controls.filter("true_effect_size = 1")).collect()}
    assert p[1, 500] > 0.5
    assert [v is None or math.isnan(v) for v in (p[1, 501], p[8, 500])] == [True, True]
    ci = {(r[0], r[2]): r for r in Cal.calibrate_intervals(estimates, controls).collect()}
    assert ci[1, 500].calibrated_rr == pytest.approx(1, abs=0.06)
    assert ci[1, 500].calibrated_ci95_lb < 1 < ci[1, 500].calibrated_ci95_ub
    assert ci[1, 2].calibrated_rr == pytest.approx(4, rel=0.2)
    covered = sum(ci[1, i].calibrated_ci95_lb <= [1, 2, 4][i % 3] <= ci[1, i].calibrated_ci95_ub for i in range(90))
    assert covered >= 80


def test_catalog_adds_positive_controls_beside_negative_ones(spark):
    negative = spark.createDataFrame([(1, 2, 5, " gout "), (1, 2, 5, "gout")],
                                     f"{PAIR}, outcome_concept_id long, outcome_name string")
    positive = spark.createDataFrame([(1, 2, 5, "gout", 2.0), (1, 2, 6, "fall", 1.5), (1, 2, 6, "fall", 1.5)],
                                     f"{MODEL}, outcome_name string, true_effect_size double")
    got = sorted((r.outcome_id, r.outcome_name, r.true_effect_size) for r in E.control_catalog(negative, positive).collect())
    assert got == [(5, "gout", 1.0), (6, "fall", 1.5)]


def test_main_results_hide_small_counts_only(spark):
    counts = {"target_subjects": 100, "comparator_subjects": 90, "target_days": 900, "comparator_days": 800,
              "target_outcomes": 3, "comparator_outcomes": 5}
    numbers = {"rr": 2.0, "ci95_lb": 1.0, "ci95_ub": 4.0, "p": 0.04, "log_rr": 0.69, "se_log_rr": 0.3}
    estimates = spark.createDataFrame(
        [(1, 2, 3, *numbers.values(), *counts.values())],
        ", ".join([MODEL, *[f"{c} double" for c in numbers], *[f"{c} long" for c in counts]]))
    p = spark.createDataFrame([(1, 2, 3, 0.2)], f"{MODEL}, calibrated_p double")
    intervals = spark.createDataFrame([(1, 2, 3) + (None,) * 5], Cal.CALIBRATED_CI_SCHEMA)
    row = R.main_results(estimates, p, intervals, "site", 1, 5).first()
    assert (row.target_outcomes, row.comparator_outcomes, row.target_subjects) == (-5, 5, 100)
    assert row.calibrated_p == 0.2 and row.calibrated_rr is None and row.rr == 2.0
