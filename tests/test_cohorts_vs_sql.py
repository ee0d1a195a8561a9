"""Cohort queries against independent SQL formulations, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from cohortlane.operators import cohorts_sql as S
from cohortlane.plans import queries as Q
from tests.conftest import assert_same_rows

CASES = [
    ("drug_exposure_upsert", S.DRUG_EXPOSURE_UPSERT_SQL),
    ("concept_set_resolution", S.CONCEPT_SET_RESOLUTION_SQL),
    ("qualifying_prescriptions", S.QUALIFYING_PRESCRIPTIONS_SQL),
    ("prescription_ledger", S.PRESCRIPTION_LEDGER_SQL),
    ("incident_diagnosis", S.INCIDENT_DIAGNOSIS_SQL),
    ("osteoporosis_target_cohort", S.OSTEOPOROSIS_TARGET_COHORT_SQL),
    ("yearly_target_cohorts", S.YEARLY_TARGET_COHORTS_SQL),
    ("observed_entry_events", S.OBSERVED_ENTRY_EVENTS_SQL),
    ("index_window_event_counts", S.INDEX_WINDOW_EVENT_COUNTS_SQL),
    ("drug_eras", S.DRUG_ERAS_SQL),
    ("continuous_exposure_exit", S.CONTINUOUS_EXPOSURE_EXIT_SQL),
    ("treatment_era_cohorts", S.TREATMENT_ERA_COHORTS_SQL),
    ("fracture_outcome_cohorts", S.FRACTURE_OUTCOME_COHORTS_SQL),
    ("negative_control_outcome_cohorts", S.NEGATIVE_CONTROL_OUTCOME_COHORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    location = request.getfixturevalue(folder)
    df = getattr(Q, name)(spark, location)
    assert_same_rows(df, location, sql)
