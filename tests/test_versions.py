"""Prescription batches and cohort refreshes against the same work done at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlane.operators import cohorts as C
from cohortlane.sources.cdm import SCHEMAS
from cohortlane.sources.versions import read_newest, write_version
from cohortlane.streaming import prescriptions as SP

DRUG, CLASS = 7, 1


def batch(spark, rows, day):
    """Made-up prescriptions (id, person, start, supply), all loaded on one day."""
    given = spark.createDataFrame(
        [(i, p, DRUG, start, supply, dt.datetime(2020, 1, day)) for i, p, start, supply in rows],
        "drug_exposure_id long, person_id long, drug_concept_id long, drug_exposure_start_date date, "
        "days_supply int, etl_loaded_at timestamp_ntz")
    return given.select([(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS["drug_exposure"].fields])


def regimen_table(spark):
    return spark.createDataFrame([(DRUG, CLASS, 28, 1.0)],
                                 "drug_concept_id long, class_id long, min_days_supply int, days_per_unit double")


def test_a_batch_replayed_after_a_stop_counts_once(spark, tmp_path):
    """A correction takes one prescription out, moves another to the next month and gives a third to
    someone else; the first try stops after it has stored the batch."""
    jan, feb = dt.date(2019, 1, 5), dt.date(2019, 2, 5)
    out, regimen = str(tmp_path / "out"), regimen_table(spark)
    firsts = lambda current: SP.first_prescriptions(C.qualifying_prescriptions(current, regimen))
    loads = [batch(spark, [(1, 10, jan, 30), (2, 10, jan, 30), (3, 11, jan, 30), (4, 12, jan, 30)], 1),
             batch(spark, [(1, 10, jan, 3), (2, 10, feb, 30), (3, 13, jan, 30)], 2),
             batch(spark, [(5, 11, feb, 30)], 3)]
    for number, load in enumerate(loads):
        SP.append_batch(load, f"{out}/current", number)
        SP.apply_batch(load, number, out, regimen=regimen, firsts=firsts)
    counts = {(r.start_month.month, r.prescriptions, r.persons) for r in SP.read_monthly_counts(spark, out).collect()}
    assert counts == {(1, 2, 2), (2, 2, 2)}
    first = {(r.person_id, r.drug_exposure_id) for r in SP.read_by_person(spark, out, "first_prescriptions").collect()}
    assert first == {(10, 2), (11, 5), (12, 4), (13, 3)}


def test_newest_version_hides_earlier_rows_of_touched_keys_only(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = lambda data: spark.createDataFrame(data, "person long, value int")
    keys = lambda *persons: spark.createDataFrame([(p,) for p in persons], "person long")
    write_version(rows([(1, 1), (1, 2), (2, 3), (3, 4), (None, 5)]), table, 0)
    for _ in range(2):
        write_version(rows([(1, 9), (None, 6)]), table, 1, keys(1, 2, None))
    got = {(r.person, r.value) for r in read_newest(spark, table, "person").collect()}
    assert got == {(1, 9), (3, 4), (None, 6)}
