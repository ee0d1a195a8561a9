"""Database profiles and rule combinations against SQL; continuous features against written-out zeros."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlane.operators import profiles_sql as PS
from cohortlane.operators.cohorts import rule_attrition
from cohortlane.operators.features import value_distributions
from cohortlane.plans import queries as Q
from tests.conftest import assert_same_rows

CASES = [("refill_gap_profile", PS.REFILL_GAP_PROFILE_SQL), ("first_year_adherence", PS.FIRST_YEAR_ADHERENCE_SQL),
         ("fracture_incidence_rates", PS.FRACTURE_INCIDENCE_RATES_SQL),
         ("inclusion_rule_combinations", PS.INCLUSION_RULE_COMBINATIONS_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    location = request.getfixturevalue(folder)
    assert_same_rows(getattr(Q, name)(spark, location), location, sql)


def test_gaps_above_the_allowed_one_are_the_breaks_between_eras(spark, sf001):
    study = Q.shared_study(spark, sf001)
    eras = {r[0]: r[1:] for r in study.drug_eras.groupBy("class_id").agg(F.count("*"), F.countDistinct("person_id")).collect()}
    for row in study.refill_gaps.collect():
        entries, persons = eras[row.class_id]
        assert round(row.gap_count * (1 - row.bridged_share)) + persons == entries


def test_attrition_follows_from_the_combinations(spark, sf001):
    study = Q.shared_study(spark, sf001)
    per_rule, totals = rule_attrition(study.rule_combinations)
    events = study.rule_masks(study.candidates)
    for row in per_rule.where("mode = 0").collect():
        own = events.where(F.col("cohort_definition_id") == row.cohort_definition_id)
        assert row.pass_count == own.where(f"inclusion_mask & {1 << row.rule_id} <> 0").count()
        assert row.gain_count == own.where(f"inclusion_mask = {7 - (1 << row.rule_id)}").count()
    assert totals.agg(F.sum("base_count")).first()[0] == events.count() + study.best_events.count()


def test_absent_values_count_as_zero(spark):
    rng = random.Random(2)
    sizes = {1: 101, 2: 1, 3: 40}
    values = {(c, p, f): float(rng.choice([-2, 0, 1, 1, 7, 80])) for c, n in sizes.items() for p in range(n) for f in (5, 6)
              if rng.random() < (0.7 if f == 5 else 0.1) and c != 3}
    cohort = spark.createDataFrame([(c, p) for c, n in sizes.items() for p in range(n)], "cohort_definition_id long, subject_id long")
    table = spark.createDataFrame([(*k, v) for k, v in values.items()],
                                  f"{cohort.schema.simpleString()[7:-1]}, covariate_id: long, covariate_value: double")
    found = {(r.cohort_definition_id, r.covariate_id): r for r in value_distributions(table, cohort, [5, 6]).collect()}
    assert len(found) == 6
    for (c, f), row in found.items():
        written = np.array([values.get((c, p, f), 0.0) for p in range(sizes[c])])
        assert (row.person_count, row.nonzero_count) == (len(written), (written != 0).sum())
        got = [row.average_value, row.min_value, row.p10_value, row.p25_value, row.median_value, row.p75_value,
               row.p90_value, row.max_value]
        assert got == pytest.approx([written.mean(), written.min(), *np.quantile(written, [0.1, 0.25, 0.5, 0.75, 0.9]),
                                     written.max()])
        assert row.standard_deviation == (pytest.approx(written.std(ddof=1)) if len(written) > 1 else None)


def test_first_line_features_cover_all_members(spark, sf001):
    study = Q.shared_study(spark, sf001)
    members = {r[0]: r[1] for r in study.first_line_cohort.groupBy("cohort_definition_id").count().collect()}
    rows = Q.first_line_feature_distributions(spark, sf001).collect()
    assert len(rows) == 4 * len(members) and all(r.person_count == members[r.class_id] for r in rows)
    assert all(r.min_value >= 50 for r in rows if r.covariate_id == 1002)
    assert all(r.min_value >= 1 for r in rows if r.covariate_id == 1904)


def test_dossier_reads_only_the_chosen_comparison(spark, sf001):
    from cohortlane.plans.evidence import dossier, store_evidence
    from cohortlane.sources.writers import run_folder
    study = Q.shared_study(spark, sf001)
    stored = store_evidence(study, run_folder(spark, "evidence"))
    found = dossier(spark, stored, 967, 966, 443)
    plan = found._jdf.queryExecution().executedPlan().toString()
    for column in ("mean_before_target", "density", "target_survival"):
        scans = [line for line in plan.splitlines() if "FileScan" in line and column in line]
        assert scans and all("target_cohort_id" in s.split("PartitionFilters")[1].split("PushedFilters")[0] for s in scans)
    rows = found.collect()
    assert len(rows) == len({(r.section, r.item) for r in rows})
    survival = {r.item: (r.target_value, r.comparator_value) for r in rows if r.section == "survival"}
    table = Q.survival_table(spark, sf001).where("target_cohort_id = 967 and comparator_cohort_id = 966 and outcome_id = 443")
    assert survival == {r.time: (r.target_survival, r.comparator_survival) for r in table.collect()}
    assert dossier(spark, stored, 967, 966, 1).count() == dossier(spark, stored, 1, 966, 443).count() == 0
    other = dossier(spark, stored, 967, 966, 984).where("section in ('balance_before', 'preference_score')").count()
    assert other == sum(r.section in ("balance_before", "preference_score") for r in rows)
