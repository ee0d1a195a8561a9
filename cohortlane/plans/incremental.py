"""Incremental refresh of person-level cohorts after a new prescription load.

Every cohort operator works within one person, so a new load only changes the
cohorts of the persons it touches.  A refresh rebuilds those persons from all
loads so far and appends their rows as a new version of the cohort table; the
rows of all other persons stay as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlane.config import DEFAULT_STUDY, StudyConfig
from cohortlane.plans.study import STAGE_DRUG_COLUMNS, Study
from cohortlane.session import materialize
from cohortlane.sources.cdm import CLINICAL_TABLES, Cdm, current_prescriptions_of
from cohortlane.sources.versions import read_newest, write_version


class ScopedCdm(Cdm):
    """A CDM with the given prescriptions, whose other clinical tables are limited to some persons
    (all persons when ``persons`` is None)."""

    def __init__(self, base: Cdm, drug_rows: DataFrame, persons: DataFrame | None = None):
        super().__init__(base.spark, base.location, base.strict)
        self._drug_rows = drug_rows
        self._persons = persons

    def table(self, name: str) -> DataFrame:
        if name == "drug_exposure":
            return self._drug_rows
        df = super().table(name)
        if self._persons is not None and name in CLINICAL_TABLES:
            df = df.join(self._persons, "person_id", "left_semi")
        return df


def build_treatment_era_table(base: Cdm, loads: DataFrame, table: str,
                              cfg: StudyConfig = DEFAULT_STUDY) -> None:
    """Write the treatment-era cohorts of the given prescription loads as the first version of a new table."""
    write_version(Study(ScopedCdm(base, loads), cfg).treatment_eras, table, 0)


def refresh_treatment_era_table(base: Cdm, previous_loads: DataFrame, new_load: DataFrame,
                                table: str, number: int, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Apply the new load with this ``number`` (from 1): rebuild the persons it touches and return them.

    A corrected row may name another person than its earlier version, so the
    persons of earlier versions of the load's ids are touched too.
    """
    ids = new_load.select("drug_exposure_id").distinct()
    earlier = previous_loads.join(ids, "drug_exposure_id", "left_semi").select("person_id")
    persons = materialize(new_load.select("person_id").unionByName(earlier).distinct())
    loads = previous_loads.unionByName(new_load).select(*STAGE_DRUG_COLUMNS)
    rows = Study(ScopedCdm(base, current_prescriptions_of(loads, persons), persons), cfg).treatment_eras
    write_version(rows, table, number, persons.withColumnRenamed("person_id", "subject_id"))
    return persons


def read_cohort_table(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, "subject_id")
