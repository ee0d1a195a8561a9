"""Estimation inputs and unadjusted curves against independent SQL formulations."""

from __future__ import annotations

import pytest

from cohortlane.operators import estimation_sql as ES
from cohortlane.plans import queries as Q
from tests.conftest import assert_same_rows

CASES = [
    ("settings_ingest", ES.SETTINGS_INGEST_SQL),
    ("control_catalog", ES.CONTROL_CATALOG_SQL),
    ("comparison_grid", ES.COMPARISON_GRID_SQL),
    ("study_population", ES.STUDY_POPULATION_SQL),
    ("attrition_table", ES.ATTRITION_TABLE_SQL),
    ("exposure_date_ranges", ES.EXPOSURE_DATE_RANGES_SQL),
    ("follow_up_distribution", ES.FOLLOW_UP_DISTRIBUTION_SQL),
    ("kaplan_meier_curves", ES.KAPLAN_MEIER_CURVES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    location = request.getfixturevalue(folder)
    df = getattr(Q, name)(spark, location)
    assert_same_rows(df, location, sql)
