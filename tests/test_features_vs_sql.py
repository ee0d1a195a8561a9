"""Utilization and baseline characterization against independent SQL formulations."""

from __future__ import annotations

import pytest

from cohortlane.operators import features_sql as FS
from cohortlane.plans import queries as Q
from tests.conftest import assert_same_rows

CASES = [
    ("treated_demographics", FS.TREATED_DEMOGRAPHICS_SQL),
    ("enriched_prescriptions", FS.ENRICHED_PRESCRIPTIONS_SQL),
    ("monthly_utilization", FS.MONTHLY_UTILIZATION_SQL),
    ("population_funnel", FS.POPULATION_FUNNEL_SQL),
    ("fracture_history_covariates", FS.FRACTURE_HISTORY_COVARIATES_SQL),
    ("long_term_drug_use_covariate", FS.LONG_TERM_DRUG_USE_COVARIATE_SQL),
    ("prior_conditions", FS.PRIOR_CONDITIONS_SQL),
    ("baseline_covariates", FS.BASELINE_COVARIATES_SQL),
    ("covariate_prevalence", FS.COVARIATE_PREVALENCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    location = request.getfixturevalue(folder)
    df = getattr(Q, name)(spark, location)
    assert_same_rows(df, location, sql)
