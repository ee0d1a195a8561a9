"""Validated ingest of the clinical tables.

Each table is read as stored and rejected outright if its schema differs from
the declared one.  Every row then gets a reason: the first failing check among
unknown person, unknown main concept and end before start, else ``valid``.
Valid rows and quarantined rows (with their reason) can be written per table;
the report counts rows per table and reason, so nothing is dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.session import materialize
from cohortlane.sources.cdm import read_table


@dataclass(frozen=True)
class TableRules:
    concept: str
    start: str | None = None
    end: str | None = None
    check_person: bool = True


RULES: dict[str, TableRules] = {
    "person": TableRules("gender_concept_id", check_person=False),
    "observation_period": TableRules("period_type_concept_id", "observation_period_start_date",
                                     "observation_period_end_date"),
    "condition_occurrence": TableRules("condition_concept_id", "condition_start_date", "condition_end_date"),
    "drug_exposure": TableRules("drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date"),
    "procedure_occurrence": TableRules("procedure_concept_id"),
}


def with_reasons(df: DataFrame, rules: TableRules, person_ids: DataFrame, concept_ids: DataFrame) -> DataFrame:
    """Add ``reason``: unknown_person, unknown_concept, end_before_start or valid (first that applies).

    Membership is tested by left joins against the distinct person and concept
    ids, each carrying a flag, so every input row stays exactly once.
    """
    out = df
    checks: list[tuple[Column, str]] = []
    if rules.check_person:
        out = out.join(person_ids.select("person_id", F.lit(True).alias("_known_person")), "person_id", "left")
        checks.append((F.col("_known_person").isNull(), "unknown_person"))
    cid = concept_ids.select(F.col("concept_id").alias(rules.concept), F.lit(True).alias("_known_concept"))
    out = out.join(cid, rules.concept, "left")
    checks.append((F.col("_known_concept").isNull(), "unknown_concept"))
    if rules.end:
        checks.append((F.col(rules.end).isNotNull() & (F.col(rules.end) < F.col(rules.start)),
                       "end_before_start"))
    reason = F.lit("valid")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return out.withColumn("reason", reason).drop("_known_person", "_known_concept")


def validate_cdm(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Every clinical table, read strictly, with a ``reason`` column per row."""
    person_ids = read_table(spark, location, "person").select("person_id").distinct()
    concept_ids = read_table(spark, location, "concept").select("concept_id").distinct()
    return {name: with_reasons(read_table(spark, location, name), rules, person_ids, concept_ids)
            for name, rules in RULES.items()}


def validation_report(checked: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and reason."""
    parts = [df.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "reason", "row_count")
             for name, df in checked.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_cdm(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Write valid rows per table and quarantined rows with their reason; return the report."""
    checked = {name: materialize(df) for name, df in validate_cdm(spark, location).items()}
    for name, df in checked.items():
        df.filter(F.col("reason") == "valid").drop("reason").write.mode("overwrite") \
            .parquet(f"{out.rstrip('/')}/valid/{name}")
        df.filter(F.col("reason") != "valid").write.mode("overwrite") \
            .parquet(f"{out.rstrip('/')}/quarantine/{name}")
    return validation_report(checked)
