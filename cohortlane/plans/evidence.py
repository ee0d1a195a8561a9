"""Stored evidence, looked up by comparison and outcome.

The large result tables are partitioned by comparison, so a lookup reads the files of the chosen one only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.operators import estimation as E
from cohortlane.operators import results as R
from cohortlane.operators import survival as S
from cohortlane.plans.study import Study
from cohortlane.sources.writers import write_parquet

PAIR = ["target_cohort_id", "comparator_cohort_id"]
ARMS = "target_cohort_id long, comparator_cohort_id long"
# Tables partitioned by comparison.  Without any row they have no file to read a schema from.
BY_COMPARISON = {
    "balance": f"covariate_id long, mean_before_target double, mean_before_comparator double, "
               f"mean_after_target double, mean_after_comparator double, {ARMS}",
    "preference_score": f"treatment int, preference_score double, density double, {ARMS}",
    "survival": f"outcome_id long, time int, target_survival double, comparator_survival double, {ARMS}",
}
FOLLOW_UP = {"min": 0, "p10": 10, "p25": 25, "median": 50, "p75": 75, "p90": 90, "max": 100}


def store_evidence(study: Study, out: str) -> str:
    """Write the tables that ``dossier`` reads under ``out``, which is returned."""
    cfg = study.cfg
    by_comparison = {
        "balance": R.balance_export(study.balance, study.arm_sizes, cfg.min_cell_count),
        "preference_score": E.preference_density(study.scores),
        "survival": S.survival_table(study.km, study.day_counts),
    }
    for name, df in by_comparison.items():
        write_parquet(df, f"{out}/{name}", PAIR)
    write_parquet(study.attrition, f"{out}/attrition")
    write_parquet(E.follow_up_distribution(study.day_counts, study.grid, cfg.follow_up_probs), f"{out}/follow_up")
    write_parquet(study.covariate_dimensions, f"{out}/covariate")
    return out


def dossier(spark: SparkSession, stored: str, target: int, comparator: int, outcome: int) -> DataFrame:
    """Everything stored on one comparison and outcome, both arms side by side, one row per section and item.

    Values stand as they are in the result tables, suppressed ones included.  A comparison or outcome that
    was not studied gives no rows.
    """
    def of(name: str, with_outcome: bool = True) -> DataFrame:
        reader = spark.read.schema(BY_COMPARISON[name]) if name in BY_COMPARISON else spark.read
        rows = reader.parquet(f"{stored}/{name}").where(
            (F.col("target_cohort_id") == target) & (F.col("comparator_cohort_id") == comparator))
        return rows.where(F.col("outcome_id") == outcome) if with_outcome else rows

    def section(rows: DataFrame, name: str, item: Column, in_target: Column, in_comparator: Column,
                label: Column | None = None) -> DataFrame:
        return rows.select(F.lit(name).alias("section"), item.cast("long").alias("item"),
                           (F.lit(None) if label is None else label).cast("string").alias("label"),
                           in_target.cast("double").alias("target_value"), in_comparator.cast("double").alias("comparator_value"))

    follow_up, col = of("follow_up"), F.col
    names = spark.read.parquet(f"{stored}/covariate").select("covariate_id", "covariate_name")
    balance = of("balance", with_outcome=False).join(names, "covariate_id", "left")
    parts = [section(balance, f"balance_{when}", col("covariate_id"), col(f"mean_{when}_target"),
                     col(f"mean_{when}_comparator"), col("covariate_name")) for when in ("before", "after")]

    def arm(value: str, treatment: Column) -> Column:
        return F.max(F.when(treatment, col(value)))
    overlap = of("preference_score", with_outcome=False).groupBy(F.round(col("preference_score") * 99).alias("k")).agg(
        arm("density", col("treatment") == 1).alias("t"), arm("density", col("treatment") == 0).alias("c"))
    parts.append(section(overlap, "preference_score", col("k"), col("t"), col("c")))
    parts.append(section(of("survival"), "survival", col("time"), col("target_survival"), col("comparator_survival")))
    left = of("attrition").groupBy("sequence_number", "description").agg(
        arm("subjects", col("exposure_id") == target).alias("t"), arm("subjects", col("exposure_id") == comparator).alias("c"))
    parts.append(section(left, "attrition", col("sequence_number"), col("t"), col("c"), col("description")))
    parts += [section(follow_up, "follow_up", F.lit(percent), col(f"target_{name}_days"), col(f"comparator_{name}_days"))
              for name, percent in FOLLOW_UP.items()]
    # Balance and score overlap belong to the comparison; an unknown outcome must still give nothing.
    known = follow_up.select(F.lit(True).alias("_known")).limit(1)
    return reduce(DataFrame.unionByName, parts).withColumn("_known", F.lit(True)).join(F.broadcast(known), "_known").drop("_known")
