"""Physical plans of patient-level queries: no Cartesian or nested-loop joins, and filters and
column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from cohortlane.plans import queries as Q

PATIENT_LEVEL = ["drug_eras", "treatment_era_cohorts", "new_user_cohorts", "combination_segments",
                 "line_prescriptions", "treatment_episodes", "baseline_covariates", "study_population",
                 "fracture_history_covariates", "index_window_event_counts"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PATIENT_LEVEL)
def test_no_pairwise_joins(spark, sf001, name):
    text = plan_text(getattr(Q, name)(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_scan_prunes_columns(spark, sf001):
    Q.forget_shared()
    text = plan_text(Q.incident_diagnosis(spark, sf001))
    scans = [line for line in text.splitlines() if "condition_occurrence" in line and "FileScan" in line]
    assert scans and all("condition_source_value" not in s for s in scans)
