"""Clinical tables stored by person, so that work per person starts without a shuffle.

The rows of a person lie in the same bucket of every clinical table, in order of ``person_id``.  Joins,
windows and aggregations on the person read bucket by bucket.  Prescriptions are merged to their
current rows while they are stored, which every later study then leaves out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.sources.cdm import CatalogCdm, Cdm, current_drug_exposure

CLINICAL_TABLES = ("person", "observation_period", "condition_occurrence", "drug_exposure", "procedure_occurrence")
FIXED_TABLES = ("concept", "concept_ancestor", "concept_set_item", "drug_regimen", "drug_class", "negative_control",
                "comparison")


class PersonCdm(CatalogCdm):
    """The tables of one database that ``store_by_person`` wrote to a schema of the catalog."""

    def current_drugs(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.drug_exposure.select(*columns or ["*"])


def store_by_person(source: Cdm, schema: str, buckets: int = 200,
                    fixed_tables: Sequence[str] = FIXED_TABLES) -> PersonCdm:
    """Store the tables of ``source`` in catalog schema ``schema`` and return them as a database.

    All clinical tables have the same ``buckets``; a bucket of the largest should fit one task, about 200 MB.
    Tables are only ever created: store a new load under a new schema, and switch readers over to it.
    """
    spark: SparkSession = source.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in CLINICAL_TABLES:
        rows = current_drug_exposure(source.drug_exposure) if name == "drug_exposure" else source.table(name)
        # Rows are dealt as buckets are, so each task writes one file.
        (rows.repartition(buckets, F.col("person_id")).write.bucketBy(buckets, "person_id").sortBy("person_id")
         .saveAsTable(f"{schema}.{name}"))
    for name in fixed_tables:
        source.table(name).write.saveAsTable(f"{schema}.{name}")
    return PersonCdm(spark, schema)
