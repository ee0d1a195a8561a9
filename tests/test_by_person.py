"""Clinical tables stored by person: the same cohorts as from files, without shuffles below the joins on person."""

from __future__ import annotations

import tempfile

import pytest

from cohortlane.plans.study import Study
from cohortlane.sources.by_person import PersonCdm, store_by_person
from cohortlane.sources.cdm import load_cdm

from .conftest import rows_of_spark


@pytest.fixture(scope="module")
def stored(spark, sf001) -> PersonCdm:
    spark.sql(f"CREATE SCHEMA by_person LOCATION '{tempfile.mkdtemp(prefix='by-person-', dir='/tmp')}'")
    return store_by_person(load_cdm(spark, sf001), "by_person", buckets=4)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_joins_on_person_need_no_shuffle(spark, stored, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_person, files = Study(stored), Study.at(spark, sf001)
        for stage in ("incident", "entries", "rule_events", "fracture_outcomes"):
            assert shuffles(getattr(by_person, stage)) == 0 < shuffles(getattr(files, stage)), stage
        assert shuffles(by_person.daily_exits) < shuffles(files.daily_exits) / 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cohorts_equal_those_from_files(spark, stored, sf001):
    by_person, files = Study(stored), Study.at(spark, sf001)
    for stage in ("treatment_eras", "new_users", "fracture_outcomes"):
        assert rows_of_spark(getattr(by_person, stage)) == rows_of_spark(getattr(files, stage))


def test_a_stored_database_is_never_overwritten(spark, stored, sf001):
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        store_by_person(load_cdm(spark, sf001), "by_person", buckets=4)
