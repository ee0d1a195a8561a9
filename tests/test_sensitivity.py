"""Other follow-up rules, matched sets and curves, subgroup ratios, error models and the catalog build,
against direct computation on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import defaultdict

import numpy as np
import pytest

from cohortlane.operators import calibration as Cal
from cohortlane.operators import estimation as E
from cohortlane.operators import sensitivity as W
from cohortlane.operators import survival as S
from cohortlane.plans.queries import shared_study
from cohortlane.plans.stages import build_cohort_table

PAIR = "target_cohort_id long, comparator_cohort_id long"
MODEL = PAIR + ", outcome_id long"
DAY = dt.date(2015, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def logit(p):
    return math.log(p / (1 - p))


def greedy_pairs(targets, comparators, caliper):
    free, found = sorted(comparators), 0
    for t in sorted(targets, reverse=True):
        near = min(free, key=lambda c: abs(c - t), default=None)
        if near is not None and abs(near - t) <= caliper:
            free.remove(near)
            found += 1
    return found


@pytest.mark.parametrize("share, seed", [(0.1, 1), (0.5, 2), (0.8, 3)])
def test_matched_sets_leave_nobody_who_could_still_join(spark, share, seed):
    rng = np.random.default_rng(seed)
    people = {i: (int(rng.random() < share), 0.0) for i in range(300)}
    people = {i: (t, float(np.round(1 / (1 + math.exp(-rng.normal(t, 1.5))), 2).clip(0.01, 0.99)))
              for i, (t, _) in people.items()}
    scores = spark.createDataFrame([(1, 2, i, t, p) for i, (t, p) in people.items()],
                                   f"{PAIR}, subject_id long, treatment int, propensity_score double")
    x = {i: logit(p) for i, (_, p) in people.items()}
    caliper = 0.2 * np.std(list(x.values()), ddof=1)
    rows = E.match_on_score(scores, 0.2, 4).collect()
    sets = defaultdict(list)
    for r in rows:
        sets[r.stratum_id].append(r.subject_id)
    assert len({r.subject_id for r in rows}) == len(rows)
    for target, members in sets.items():
        others = [m for m in members if m != target]
        assert people[target][0] == 1 and target in members and 1 <= len(others) <= 4
        assert all(people[o][0] == 0 and abs(x[o] - x[target]) <= caliper + 1e-9 for o in others)
    room = [i for i, (t, _) in people.items() if t == 1 and len(sets.get(i, [])) < 5]
    alone = [i for i, (t, _) in people.items() if t == 0 and i not in {r.subject_id for r in rows}]
    assert not [(t, c) for t in room for c in alone if abs(x[t] - x[c]) <= caliper - 1e-9]
    arms = [[x[i] for i, (t, _) in people.items() if t == arm] for arm in (1, 0)]
    assert len(sets) >= 0.9 * greedy_pairs(*arms, caliper)


def test_matched_curves_equal_sums_over_persons(spark):
    rng = np.random.default_rng(5)
    people = [(i, i % 2, int(rng.integers(0, 12)), float(rng.uniform(0.1, 0.8))) for i in range(60)]
    events = {(o, i): (bool(rng.random() < 0.2), int(rng.integers(1, f + 1)) if f and rng.random() < 0.6 else None)
              for o in (7, 8) for i, _, f, _ in people if rng.random() < 0.5}
    persons = spark.createDataFrame([(1, 2, i, a, DAY, day(f)) for i, a, f, _ in people],
                                    f"{PAIR}, subject_id long, treatment int, index_date date, end_date date")
    matched = spark.createDataFrame([(1, 2, i, a, p, i // 2) for i, a, _, p in people],
                                    f"{PAIR}, subject_id long, treatment int, propensity_score double, stratum_id long")
    stats = spark.createDataFrame([(1, 2, o, i, prior, day(t)) for (o, i), (prior, t) in events.items()],
                                  f"{MODEL}, subject_id long, prior boolean, first_event date")
    grid = spark.createDataFrame([(1, 2, o) for o in (7, 8, 9)], MODEL)
    got = {(r.outcome_id, r.treatment, r.time): r
           for r in S.weighted_curve(S.matched_day_counts(matched, persons, grid, stats)).collect()}

    expected = {}
    for o in (7, 8, 9):
        arms = {0: [], 1: []}
        for a, b in zip(people[::2], people[1::2]):
            if min(a[2], b[2]) > 0 and not any(events.get((o, i[0]), (False,))[0] for i in (a, b)):
                p = (a[3] + b[3]) / 2
                for i, arm, follow, _ in (a, b):
                    event = events.get((o, i), (False, None))[1]
                    arms[arm].append((event or follow, event is not None, 1.0 if arm else p / (1 - p)))
        for arm, members in arms.items():
            survival = spread = 1.0
            spread = 0.0
            for t in sorted({m[0] for m in members if m[1]}):
                risk = [w for time, _, w in members if time >= t]
                hit = sum(w for time, e, w in members if e and time == t)
                h = hit / sum(risk)
                survival *= 1 - h
                if h < 1 - 1e-12:
                    spread += h / (sum(risk) ** 2 / sum(w * w for w in risk) * (1 - h))
                expected[o, arm, t] = (sum(risk), hit, survival, spread)
    assert expected and got.keys() == expected.keys()
    for key, (risk, hit, survival, spread) in expected.items():
        row = got[key]
        assert (row.weighted_at_risk, row.weighted_events) == pytest.approx((risk, hit))
        assert row.survival == pytest.approx(survival, abs=1e-9)
        if survival > 1e-9:
            v = survival * math.sqrt(spread)
            assert row.lower == pytest.approx(survival ** math.exp(-1.959964 * v / (survival * math.log(survival))), abs=1e-6)
        else:
            assert row.lower is None and row.upper is None


def test_a_pair_with_an_extreme_score_removes_the_curve(spark):
    persons = spark.createDataFrame([(1, 2, i, i % 2, DAY, day(9)) for i in range(4)],
                                    f"{PAIR}, subject_id long, treatment int, index_date date, end_date date")
    matched = spark.createDataFrame([(1, 2, i, i % 2, 0.5 if i < 2 else 1.0, i // 2) for i in range(4)],
                                    f"{PAIR}, subject_id long, treatment int, propensity_score double, stratum_id long")
    stats = spark.createDataFrame([(1, 2, 7, 0, False, day(3)), (1, 2, 8, 0, False, day(3)), (1, 2, 8, 2, True, None)],
                                  f"{MODEL}, subject_id long, prior boolean, first_event date")
    grid = spark.createDataFrame([(1, 2, 7), (1, 2, 8)], MODEL)
    curve = S.weighted_curve(S.matched_day_counts(matched, persons, grid, stats)).collect()
    assert [(r.outcome_id, r.treatment, r.time, r.survival) for r in curve] == [(8, 0, 3, 0.0)]


def test_longer_windows_and_washout(spark, sf001):
    study = shared_study(spark, sf001)
    rows = {(r.analysis_id, r.target_cohort_id, r.comparator_cohort_id, r.outcome_id): r
            for r in study.sensitivity.collect()}
    keys = [k[1:] for k in rows if k[0] == 1]
    assert len(rows) == 4 * len(keys) > 0
    for r in study.cox.collect():
        own = rows[1, r.target_cohort_id, r.comparator_cohort_id, r.outcome_id]
        assert own.target_days == r.target_days and own.log_rr == (
            r.log_rr if r.log_rr is None else pytest.approx(r.log_rr))
    for k in keys:
        for c in ("target_subjects", "comparator_subjects", "target_days", "comparator_days"):
            one, two, three, four = (rows[i, *k][c] for i in (1, 2, 3, 4))
            assert three <= one <= two and three <= four <= two


def test_subgroup_ratios_equal_separate_fits(spark):
    rng = np.random.default_rng(8)
    counts = [(1, 2, 7, arm, group, t, int(rng.integers(4, 9)), int(rng.integers(0, 4)))
              for arm in (0, 1) for group in range(4) for t in range(1, 15)]
    schema = f"{MODEL}, treatment int, stratum_id int, time int, n long, d long"
    per_day = spark.createDataFrame(counts, schema)
    grid = spark.createDataFrame([(1, 2, 7), (1, 2, 8)], MODEL)
    rows = {(r.outcome_id, r.subgroup): r for r in W.subgroup_effects(
        {"on": per_day, "itt": per_day}, grid, grid.limit(0), 5, 5).collect()}
    assert len(rows) == 4 and rows[8, "age_75_plus"].on_rrr is None and rows[8, "age_75_plus"].target_subjects == 0
    for bit, name in enumerate(W.SUBGROUPS):
        fits = []
        for inside in (0, 1):
            part = per_day.where(f"(stratum_id >> {bit}) & 1 = {inside}").withColumn("tar_sum", per_day.n)
            fits.append(E.cox_outcome_model(part).first())
        row = rows[7, name]
        assert row.on_rrr == pytest.approx(math.exp(fits[1].log_rr - fits[0].log_rr))
        assert row.on_rrr == row.itt_rrr and row.on_calibrated_p is None
        assert row.target_subjects == fits[1].target_subjects


def test_error_model_is_the_likeliest_and_bounds_solve_it():
    rng = np.random.default_rng(4)
    true = np.log(rng.choice([1.0, 1.5, 2.0, 4.0], 120))
    se = rng.uniform(0.05, 0.3, 120)
    seen = 0.1 + 0.9 * true + rng.normal(0, 0.1 + 0.2 * true) + rng.normal(0, se)
    model = Cal.fit_systematic_error(seen, se, true)

    def likelihood(a, b, c, d):
        v = (c + d * np.abs(true)) ** 2 + se ** 2
        return -0.5 * np.sum(np.log(v) + (seen - a - b * true) ** 2 / v)
    for _ in range(500):
        a, b, c, d = np.array(model) + rng.normal(0, 0.02, 4)
        assert likelihood(a, b, max(c, 0), max(d, 0)) <= likelihood(*model) + 1e-9
    a, b, c, d = model
    for estimate, s in ((-0.2, 0.1), (0.0, 0.3), (1.4, 0.2)):
        for z in (-1.959964, 0.0, 1.959964):
            x = Cal.true_effect_at(z, estimate, s, model)
            assert (a + b * x - estimate) / math.hypot(c + d * abs(x), s) == pytest.approx(z, abs=1e-6)
    assert math.isnan(Cal.true_effect_at(1.96, 0.5, 0.1, (0.0, 1.0, 0.1, 2.0)))


def test_cohorts_from_catalog_tables_equal_those_from_files(spark, sf001):
    source, results = f"cdm_{uuid.uuid4().hex[:8]}", f"results_{uuid.uuid4().hex[:8]}"
    folder = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/{results}"
    spark.sql(f"CREATE SCHEMA {source}")
    spark.sql(f"CREATE SCHEMA {results} LOCATION '{folder}'")
    for table in ("person", "observation_period", "condition_occurrence", "drug_exposure", "concept", "drug_class",
                  "concept_ancestor", "concept_set_item", "drug_regimen", "procedure_occurrence", "negative_control"):
        spark.catalog.createTable(f"{source}.{table}", path=f"{sf001}/{table}.parquet", source="parquet")
    expected = sorted(map(tuple, shared_study(spark, sf001).cohorts.collect()))
    for _ in range(2):
        summary = build_cohort_table(spark, source, results).collect()
        written = spark.read.table(f"{results}.cohort")
        assert sorted(map(tuple, written.collect())) == expected
    assert sum(r.cohort_entries for r in summary) == len(expected)
