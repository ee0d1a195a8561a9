"""Per-day model counts (comparison counts plus event corrections) equal counts taken directly
from the row-level study population."""

from __future__ import annotations

import pytest

from cohortlane.operators.estimation import day_counts, model_day_counts
from cohortlane.plans.queries import shared_study


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_day_counts_equal_population_counts(spark, request, folder):
    s = shared_study(spark, request.getfixturevalue(folder))
    fast = model_day_counts(s.persons, s.grid, s.outcome_stats)
    direct = day_counts(s.population).select(*fast.columns)
    assert fast.exceptAll(direct).count() == 0
    assert direct.exceptAll(fast).count() == 0
