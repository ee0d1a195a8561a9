"""Approximate profiles for very large databases, from mergeable sketches.

Distinct persons are estimated with HyperLogLog++ (``approx_count_distinct``):
each task keeps a fixed-size sketch per key and sketches merge on the shuffle,
so neither a heavy concept nor a heavy person gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
SKETCH_RSD = 0.01


def concept_prevalence(conditions: DataFrame, current_drugs: DataFrame, procedures: DataFrame,
                       rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct persons per domain and concept."""
    parts = [
        conditions.select(F.lit("condition").alias("domain"), F.col("condition_concept_id").alias("concept_id"),
                          "person_id"),
        current_drugs.select(F.lit("drug").alias("domain"), F.col("drug_concept_id").alias("concept_id"),
                             "person_id"),
        procedures.select(F.lit("procedure").alias("domain"), F.col("procedure_concept_id").alias("concept_id"),
                          "person_id"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("domain", "concept_id").agg(
        F.approx_count_distinct("person_id", rsd).cast("long").alias("persons_estimate"))


def monthly_active_users(qualifying: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct persons with an active qualifying prescription per class and month.

    A prescription is active in every month its [start, end] interval touches
    (its start month only when it ends before it starts).
    """
    first = F.trunc("start_date", "month")
    last = F.greatest(F.trunc("end_date", "month"), first)
    months = F.sequence(first, last, F.expr("interval 1 month"))
    active = qualifying.select("class_id", "person_id", F.explode(months).alias("month"))
    return active.groupBy("class_id", "month").agg(
        F.approx_count_distinct("person_id", rsd).cast("long").alias("persons_estimate"))
