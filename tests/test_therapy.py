"""Episodes, stops and post-stop buckets on hand-made prescriptions."""

from __future__ import annotations

import datetime as dt

from cohortlane.config import DEFAULT_STUDY
from cohortlane.operators.therapy import fracture_after_discontinuation, treatment_episodes

D0 = dt.date(2014, 1, 1)
LINE_RX = ("person_id long, line int, kind int, class_id long, line_start date, line_end date, "
           "last_visit_date date, drug_exposure_id long, drug_concept_id long, drug_exposure_date date, "
           "days_supply int, coverage int, p_rank int")


def d(n):
    return D0 + dt.timedelta(days=n)


def episode(spark, class_id):
    fills = [0, 365, 731]
    rows = [(1, 1, 1, class_id, d(0), d(2000), d(3000), 10 + i, 5, d(f), 30, 180, len(fills) - i)
            for i, f in enumerate(fills)]
    return treatment_episodes(spark.createDataFrame(rows, LINE_RX), DEFAULT_STUDY).first()


def test_long_gap_ends_the_episode(spark):
    e = episode(spark, 1004)
    assert (e.last_drug_exposure_date - D0).days == 365
    assert (e.treatment_end_date - D0).days == 545 and e.treatment_duration == 545
    assert e.supply_sum == 60
    assert e.treatment_discontinue == 3000 - 545


def test_exempt_class_runs_to_latest_fill(spark):
    e = episode(spark, 1001)
    assert (e.last_drug_exposure_date - D0).days == 731
    assert (e.treatment_end_date - D0).days == 911 and e.supply_sum == 90


def test_post_stop_fracture_buckets(spark):
    stops = spark.createDataFrame(
        [(p, 1004, 1, d(0), d(1000), 180) for p in range(5)],
        "person_id long, class_id long, stop_type int, treatment_end_date date, observation_end date, grace_days int")
    fx = spark.createDataFrame([(p, d(x)) for p, x in enumerate([-1, 0, 179, 180, 270])] + [(0, d(50))],
                               "person_id long, event_date date")
    got = {(r.bucket, r.person_count) for r in fracture_after_discontinuation(stops, fx, DEFAULT_STUDY).collect()}
    # the first-ever fracture counts: person 0's fracture at -1 hides the one at 50
    assert got == {(0, 1), (1, 2), (2, 1), (3, 1)}
