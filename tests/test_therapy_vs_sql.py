"""Therapy lines, episodes and persistence summaries against independent SQL formulations."""

from __future__ import annotations

import pytest

from cohortlane.operators import therapy_sql as TS
from cohortlane.plans import queries as Q
from tests.conftest import assert_same_rows

CASES = [
    ("therapy_lines", TS.THERAPY_LINES_SQL),
    ("line_prescriptions", TS.LINE_PRESCRIPTIONS_SQL),
    ("treatment_episodes", TS.TREATMENT_EPISODES_SQL),
    ("overall_treatment_duration", TS.OVERALL_TREATMENT_DURATION_SQL),
    ("persistence_summary", TS.PERSISTENCE_SUMMARY_SQL),
    ("persistent_starts_by_month", TS.PERSISTENT_STARTS_BY_MONTH_SQL),
    ("switch_gaps", TS.SWITCH_GAPS_SQL),
    ("discontinuations", TS.DISCONTINUATIONS_SQL),
    ("fracture_after_discontinuation", TS.FRACTURE_AFTER_DISCONTINUATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    location = request.getfixturevalue(folder)
    df = getattr(Q, name)(spark, location)
    assert_same_rows(df, location, sql)
