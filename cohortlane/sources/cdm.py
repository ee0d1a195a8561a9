"""Reading the Common Data Model tables.

Each table has a declared schema.  ``load_cdm`` reads the Parquet tables of one
database folder, checks their columns against the declaration and exposes them
as lazily read DataFrames.  Nothing is collected; Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.session import materialize

L, I, D, S, B, DB, TS = (
    T.LongType(), T.IntegerType(), T.DateType(), T.StringType(), T.BooleanType(),
    T.DoubleType(), T.TimestampNTZType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(
        ("person_id", L), ("gender_concept_id", L), ("year_of_birth", I), ("month_of_birth", I),
        ("day_of_birth", I), ("race_concept_id", L), ("ethnicity_concept_id", L),
        ("person_source_value", S)),
    "observation_period": _schema(
        ("observation_period_id", L), ("person_id", L), ("observation_period_start_date", D),
        ("observation_period_end_date", D), ("period_type_concept_id", L)),
    "condition_occurrence": _schema(
        ("condition_occurrence_id", L), ("person_id", L), ("condition_concept_id", L),
        ("condition_start_date", D), ("condition_end_date", D), ("condition_type_concept_id", L),
        ("visit_occurrence_id", L), ("condition_source_value", S)),
    "drug_exposure": _schema(
        ("drug_exposure_id", L), ("person_id", L), ("drug_concept_id", L),
        ("drug_source_concept_id", L), ("drug_exposure_start_date", D),
        ("drug_exposure_end_date", D), ("days_supply", I), ("quantity", DB),
        ("visit_occurrence_id", L), ("drug_source_value", S), ("etl_loaded_at", TS)),
    "procedure_occurrence": _schema(
        ("procedure_occurrence_id", L), ("person_id", L), ("procedure_concept_id", L),
        ("procedure_date", D), ("procedure_type_concept_id", L), ("quantity", I),
        ("visit_occurrence_id", L)),
    "concept": _schema(
        ("concept_id", L), ("concept_name", S), ("domain_id", S), ("vocabulary_id", S),
        ("concept_class_id", S), ("standard_concept", S), ("concept_code", S),
        ("valid_start_date", D), ("valid_end_date", D), ("invalid_reason", S)),
    "concept_ancestor": _schema(
        ("ancestor_concept_id", L), ("descendant_concept_id", L),
        ("min_levels_of_separation", I), ("max_levels_of_separation", I)),
    "concept_set_item": _schema(
        ("codeset_id", L), ("codeset_name", S), ("concept_id", L), ("is_excluded", B),
        ("include_descendants", B)),
    "drug_regimen": _schema(
        ("drug_concept_id", L), ("class_id", L), ("min_days_supply", I), ("days_per_unit", I)),
    "drug_class": _schema(
        ("class_id", L), ("class_name", S), ("pathway_bit", I), ("era_gap_days", I),
        ("grace_days", I), ("codeset_id", L), ("ledger_cohort_id", L)),
    "negative_control": _schema(
        ("target_cohort_id", L), ("comparator_cohort_id", L), ("outcome_concept_id", L),
        ("outcome_name", S), ("control_type", S)),
    "comorbidity_category": _schema(("score", S), ("category", S), ("concept_id", L), ("weight", I)),
    "positive_control": _schema(
        ("target_cohort_id", L), ("comparator_cohort_id", L), ("outcome_id", L), ("true_effect_size", DB)),
    "positive_control_event": _schema(
        ("positive_control_event_id", L), ("outcome_id", L), ("person_id", L), ("event_date", D)),
    "comparison": _schema(
        ("target_cohort_id", L), ("comparator_cohort_id", L), ("outcome_cohort_ids", S),
        ("excluded_covariate_concept_ids", S), ("included_covariate_concept_ids", S)),
}

CLINICAL_TABLES = ("person", "observation_period", "condition_occurrence", "drug_exposure",
                   "procedure_occurrence")


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Names and types that differ between a stored and a declared schema (nullability aside)."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing column {n}" for n in want if n not in got]
    problems += [f"unexpected column {n}" for n in got if n not in want]
    problems += [f"column {n} is {got[n].simpleString()}, declared {t.simpleString()}"
                 for n, t in want.items() if n in got and got[n] != t]
    return problems


def read_table(spark: SparkSession, location: str, table: str, strict: bool = True) -> DataFrame:
    """Read one CDM or settings table stored as Parquet under ``location``.

    With ``strict`` the stored schema must equal the declared one; otherwise
    only the declared columns must be present and castable, and the table is
    returned with exactly the declared columns.
    """
    return as_declared(spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet"), table, strict)


def as_declared(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """A stored table with exactly its declared columns, if it has one declared; see ``read_table``."""
    declared = SCHEMAS.get(table)
    if declared is None:
        return df
    problems = schema_differences(df.schema, declared)
    if strict and problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class Cdm:
    """The tables of one database, read lazily."""

    spark: SparkSession
    location: str
    strict: bool = True

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name, self.strict)

    @property
    def person(self) -> DataFrame:
        return self.table("person")

    @property
    def observation_period(self) -> DataFrame:
        return self.table("observation_period")

    @property
    def condition_occurrence(self) -> DataFrame:
        return self.table("condition_occurrence")

    @property
    def drug_exposure(self) -> DataFrame:
        """Prescription rows as loaded, re-sent copies and corrections included."""
        return self.table("drug_exposure")

    def current_drugs(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The current row of each prescription, with the given or all columns, kept for reuse."""
        return materialize(current_drug_exposure(self.drug_exposure.select(*columns or ["*"])))

    @property
    def procedure_occurrence(self) -> DataFrame:
        return self.table("procedure_occurrence")

    @property
    def concept(self) -> DataFrame:
        return self.table("concept")

    @property
    def concept_ancestor(self) -> DataFrame:
        return self.table("concept_ancestor")

    @property
    def concept_set_item(self) -> DataFrame:
        return self.table("concept_set_item")

    @property
    def drug_regimen(self) -> DataFrame:
        return self.table("drug_regimen")

    @property
    def drug_class(self) -> DataFrame:
        return self.table("drug_class")

    @property
    def negative_control(self) -> DataFrame:
        return self.table("negative_control")

    @property
    def comparison(self) -> DataFrame:
        return self.table("comparison")


class CatalogCdm(Cdm):
    """The tables of one database held in the catalog; ``location`` is the name of their schema."""

    def table(self, name: str) -> DataFrame:
        return as_declared(self.spark.read.table(f"{self.location}.{name}"), name, self.strict)


def load_cdm(spark: SparkSession, location: str, strict: bool = True) -> Cdm:
    return Cdm(spark, location, strict)


def current_drug_exposure(drug_exposure: DataFrame) -> DataFrame:
    """One current row per ``drug_exposure_id``: the version loaded last.

    Rows with equal id and load time are identical copies, so any of them
    stands for the group.  ``max_by`` is a mergeable aggregate: each map task
    keeps only the latest version it has seen per id before the shuffle, so an
    id re-sent many times never piles up in one task.  The result does not
    depend on the order of loads and is unchanged by applying it twice.
    """
    others = [c for c in drug_exposure.columns if c != "drug_exposure_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("etl_loaded_at"))
    return (drug_exposure.groupBy("drug_exposure_id")
            .agg(latest.alias("r"))
            .select("drug_exposure_id", *[F.col(f"r.{c}").alias(c) for c in others]))


def current_prescriptions_of(versions: DataFrame, persons: DataFrame) -> DataFrame:
    """The current rows of the given persons (``person_id``), from all versions loaded so far.

    Every version of an id takes part, whoever it names: a row that a correction
    gave to another person is not the first one's any more.
    """
    ids = versions.join(persons, "person_id", "left_semi").select("drug_exposure_id").distinct()
    return (current_drug_exposure(versions.join(ids, "drug_exposure_id", "left_semi"))
            .join(persons, "person_id", "left_semi"))
