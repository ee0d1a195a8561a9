"""Outcome model, survival, calibration, matching and suppression against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlane.functions.suppression import suppress
from cohortlane.operators.calibration import fit_null
from cohortlane.operators.estimation import cox_outcome_model, day_counts, match_on_score, stratify
from cohortlane.operators.survival import kaplan_meier

POP = ("target_cohort_id long, comparator_cohort_id long, outcome_id long, subject_id long, treatment int, "
       "time_at_risk int, outcome_count long, survival_time int")


def population(spark, rows):
    return spark.createDataFrame([(1, 2, 3, i, t, s, e, s) for i, (t, s, e) in enumerate(rows)], POP)


def breslow_loglik(beta, rows):
    ll = 0.0
    times = sorted({s for _, s, e in rows if e})
    for t in times:
        d1 = sum(1 for x, s, e in rows if e and s == t and x == 1)
        d = sum(1 for x, s, e in rows if e and s == t)
        risk = sum(math.exp(beta * x) for x, s, _ in rows if s >= t)
        ll += d1 * beta - d * math.log(risk)
    return ll


def test_cox_matches_brute_force_partial_likelihood(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        x = i % 2
        s = rng.randrange(1, 200)
        e = int(rng.random() < (0.5 if x else 0.3))
        rows.append((x, s, e))
    got = cox_outcome_model(day_counts(population(spark, rows))).first()
    grid = np.linspace(-2, 2, 4001)
    best = grid[int(np.argmax([breslow_loglik(b, rows) for b in grid]))]
    assert abs(got.log_rr - best) < 2e-3
    h = 1e-4
    info = -(breslow_loglik(best + h, rows) - 2 * breslow_loglik(best, rows) + breslow_loglik(best - h, rows)) / h / h
    assert abs(got.se_log_rr - 1 / math.sqrt(info)) < 1e-3
    assert got.target_subjects == 150 and got.comparator_outcomes == sum(e for x, _, e in rows if x == 0)


def test_cox_is_null_without_events_in_an_arm(spark):
    got = cox_outcome_model(day_counts(population(spark, [(1, 5, 1), (1, 6, 0), (0, 7, 0)]))).first()
    assert got.rr is None and got.target_outcomes == 1


def test_kaplan_meier_example(spark):
    got = kaplan_meier(day_counts(population(spark, [(1, 1, 1), (1, 2, 0), (1, 3, 1), (1, 4, 0)]))).orderBy("time").collect()
    assert [(r.time, r.at_risk, r.events) for r in got] == [(1, 4, 1), (3, 2, 1)]
    assert [round(r.survival, 6) for r in got] == [0.75, 0.375]
    se = math.sqrt(1 / (4 * 3))
    assert got[0].lower == pytest.approx(0.75 * math.exp(-1.959964 * se), rel=1e-5)
    assert got[0].upper == pytest.approx(min(1.0, 0.75 * math.exp(1.959964 * se)), rel=1e-5)


def test_kaplan_meier_never_rises_and_zero_has_no_bounds(spark):
    got = kaplan_meier(day_counts(population(spark, [(1, 1, 1), (1, 2, 1)]))).orderBy("time").collect()
    assert [r.survival for r in got] == [0.5, 0.0]
    assert got[1].lower is None and got[1].upper is None


def test_null_fit_recovers_planted_bias():
    rng = np.random.default_rng(1)
    se = rng.uniform(0.1, 0.4, 400)
    x = rng.normal(0.2, np.sqrt(0.15 ** 2 + se ** 2))
    mu, sig = fit_null(x, se)
    assert abs(mu - 0.2) < 0.05 and abs(sig - 0.15) < 0.05


def test_matching_respects_caliper_ratio_and_no_reuse(spark):
    rng = random.Random(2)
    rows = [(1, 2, i, int(rng.random() < 0.4), min(max(rng.betavariate(2, 3), 0.01), 0.99)) for i in range(600)]
    scores = spark.createDataFrame(rows, "target_cohort_id long, comparator_cohort_id long, subject_id long, "
                                         "treatment int, propensity_score double")
    m = match_on_score(scores, 0.2).collect()
    ids = [r.subject_id for r in m]
    assert len(ids) == len(set(ids))
    logit = [math.log(p / (1 - p)) for *_, p in rows]
    cal = 0.2 * float(np.std(logit, ddof=1))
    pairs = {}
    for r in m:
        pairs.setdefault(r.stratum_id, []).append(r)
    for members in pairs.values():
        assert sorted(x.treatment for x in members) == [0, 1]
        a, b = (math.log(x.propensity_score / (1 - x.propensity_score)) for x in members)
        assert abs(a - b) <= cal + 1e-12
    # greedy nearest neighbour over all targets by descending score
    t = sorted([(lg, i) for (i, lg), row in zip(enumerate(logit), rows) if row[3] == 1], reverse=True)
    c = [(lg, i) for (i, lg), row in zip(enumerate(logit), rows) if row[3] == 0]
    used, greedy = set(), 0
    for lg, _ in t:
        best = min((abs(lg - cl), j) for cl, j in c if j not in used) if len(used) < len(c) else None
        if best and best[0] <= cal:
            used.add(best[1])
            greedy += 1
    assert len(pairs) >= 0.9 * greedy


def test_strata_cut_at_quantiles(spark):
    rows = [(1, 2, i, i % 2, (i + 1) / 101) for i in range(100)]
    scores = spark.createDataFrame(rows, "target_cohort_id long, comparator_cohort_id long, subject_id long, "
                                         "treatment int, propensity_score double")
    sizes = sorted(r["count"] for r in stratify(scores, 5).groupBy("stratum_id").count().collect())
    assert sizes == [20, 20, 20, 20, 20]


def test_suppression_example(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (4,), (5,)], "v long")
    assert [r[0] for r in df.select(suppress(F.col("v"), 5)).collect()] == [None, 0, -5, -5, 5]


def test_adjusted_curve_with_unit_weights_is_kaplan_meier(spark):
    from cohortlane.operators.survival import adjusted_kaplan_meier, stratum_weights
    # two strata with as many comparators as targets: every comparator weighs 1
    rows = []
    for stratum in (1, 2):
        for arm in (0, 1):
            for t, d in ((2, 1), (3, 0), (5, 1), (7, 1)):
                rows.append((1, 2, 3, arm, stratum, t, 1, d, t, 0.4))
    per_day = spark.createDataFrame(rows, "target_cohort_id long, comparator_cohort_id long, outcome_id long, "
                                          "treatment int, stratum_id long, time int, n long, d long, "
                                          "tar_sum long, ps_sum double")
    adj = adjusted_kaplan_meier(per_day, stratum_weights(per_day))
    km = kaplan_meier(per_day.groupBy("target_cohort_id", "comparator_cohort_id", "outcome_id", "treatment",
                                      "time").agg(F.sum("n").alias("n"), F.sum("d").alias("d")))
    a = {(r.treatment, r.time): r.survival for r in adj.collect()}
    k = {(r.treatment, r.time): r.survival for r in km.collect()}
    assert a.keys() == k.keys()
    for key in k:
        assert a[key] == pytest.approx(k[key], rel=1e-12)


def test_preference_density_matches_direct_kernel_sum(spark):
    from cohortlane.operators.estimation import preference_density
    rng = np.random.default_rng(4)
    scores = np.clip(rng.beta(2, 3, 800), 0.01, 0.99)
    treat = (rng.random(800) < scores).astype(int)
    rows = [(1, 2, i, int(t), float(s)) for i, (t, s) in enumerate(zip(treat, scores))]
    df = spark.createDataFrame(rows, "target_cohort_id long, comparator_cohort_id long, subject_id long, "
                                     "treatment int, propensity_score double")
    got = {(r.treatment, round(r.preference_score, 6)): r.density for r in preference_density(df).collect()}
    share = treat.mean()
    pref = 1 / (1 + np.exp(-(np.log(scores / (1 - scores)) - np.log(share / (1 - share)))))
    grid = np.arange(100) / 99
    for arm in (0, 1):
        x = pref[treat == arm]
        q1, q3 = np.quantile(x, [0.25, 0.75])
        h = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
        direct = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        ours = np.array([got[(arm, round(g, 6))] for g in grid])
        assert np.max(np.abs(ours - direct)) <= 0.02 * direct.max()
