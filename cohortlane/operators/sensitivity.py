"""How results depend on follow-up: other risk windows, washout periods and subgroups.

All models are fitted on per-day counts (``estimation.model_day_counts``), so no table has a row per
person and outcome.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlane.functions.shipping import ship_by_value
from cohortlane.functions.stats import Z_975
from cohortlane.functions.suppression import suppress
from cohortlane.operators.calibration import calibrate_p
from cohortlane.operators.cohorts import attach_period
from cohortlane.operators.estimation import MODEL, PAIR, cox_beta, risk_sets_of
from cohortlane.session import materialize

# Bit of each subgroup in a person's ``stratum_id``.
SUBGROUPS = ("age_75_plus", "long_term_steroid")


def with_period(persons: DataFrame, periods: DataFrame) -> DataFrame:
    """Comparison persons with the observation period that contains their index date."""
    return attach_period(persons.withColumnRenamed("subject_id", "person_id"), periods, "index_date", PAIR) \
        .withColumnRenamed("person_id", "subject_id")


def intent_to_treat(persons: DataFrame) -> DataFrame:
    """Follow persons to the end of their observation period, whether or not they stay on treatment."""
    return persons.withColumn("end_date", F.col("period_end"))


def after_washout(persons: DataFrame, days: int) -> DataFrame:
    """Persons observed for at least ``days`` days before index."""
    return persons.filter(F.datediff("index_date", "period_start") >= days)


def subgroup_members(persons: DataFrame, person: DataFrame, long_term_use: DataFrame, min_age: int = 75) -> DataFrame:
    """Each comparison person's subgroups as bits of ``stratum_id``; unknown ages are outside."""
    born = person.select(F.col("person_id").alias("subject_id"), "year_of_birth")
    users = long_term_use.select(F.col("cohort_definition_id").alias("arm_cohort_id"), "subject_id",
                                 F.lit(2).alias("_steroid"))
    older = F.when(F.year("index_date") - F.col("year_of_birth") >= min_age, 1).otherwise(0)
    return (persons.join(born, "subject_id", "left").join(users, ["arm_cohort_id", "subject_id"], "left")
            .select(*PAIR, "subject_id", (older + F.coalesce("_steroid", F.lit(0))).alias("stratum_id"),
                    F.lit(0.0).alias("propensity_score")))


RATIO_SCHEMA = ("target_cohort_id long, comparator_cohort_id long, outcome_id long, subgroup string, "
                "log_rr double, se_log_rr double, p double")


def _ratio_of_ratios(per_day: pd.DataFrame) -> pd.DataFrame:
    """Log hazard ratio inside the subgroup less the one outside, with its standard error and p-value."""
    row = {k: per_day[k].iloc[0] for k in [*MODEL, "subgroup"]} | {"log_rr": None, "se_log_rr": None, "p": None}
    fits = [cox_beta(risk_sets_of(part)) for _, part in per_day.groupby("inside")]
    if len(fits) == 2 and None not in fits:
        (outside, se_outside), (inside, se_inside) = fits
        difference, se = inside - outside, math.hypot(se_inside, se_outside)
        row |= {"log_rr": difference, "se_log_rr": se, "p": math.erfc(abs(difference / se) / math.sqrt(2))}
    return pd.DataFrame([row])


def subgroup_effects(windows: dict[str, DataFrame], grid: DataFrame, negative_controls: DataFrame,
                     min_controls: int, min_count: int) -> DataFrame:
    """Ratio of hazard ratios inside and outside each subgroup, one set of columns per risk window.

    ``windows`` maps a column prefix to per-day counts by ``subgroup_members`` bits; persons are counted
    in the first.  Every grid row and subgroup gets a row; what cannot be estimated is null.
    """
    def split(per_day: DataFrame) -> DataFrame:
        levels = F.array(*[F.struct(F.lit(name).alias("subgroup"),
                                    (F.col("stratum_id").bitwiseAND(1 << bit) != 0).alias("inside"))
                           for bit, name in enumerate(SUBGROUPS)])
        return (per_day.select(*MODEL, "treatment", "time", "n", "d", F.explode(levels).alias("g"))
                .groupBy(*MODEL, "g.subgroup", "g.inside", "treatment", "time")
                .agg(F.sum("n").alias("n"), F.sum("d").alias("d")))
    counts = {window: split(per_day) for window, per_day in windows.items()}
    keys = [*MODEL, "subgroup"]
    fits = materialize(reduce(DataFrame.unionByName, [
        c.groupBy(*keys).applyInPandas(_ratio_of_ratios, RATIO_SCHEMA).withColumn("risk_window", F.lit(window))
        for window, c in counts.items()]))
    calibrated = calibrate_p(fits, negative_controls, min_controls, ["subgroup", "risk_window"])
    b, se = F.col("log_rr"), F.col("se_log_rr")
    values = {"rrr": F.exp(b), "ci95_lb": F.exp(b - Z_975 * se), "ci95_ub": F.exp(b + Z_975 * se), "p": F.col("p"),
              "calibrated_p": F.col("calibrated_p")}
    wide = (fits.join(calibrated.select(*keys, "risk_window", "calibrated_p"), [*keys, "risk_window"], "left")
            .groupBy(*keys).agg(*[F.max(F.when(F.col("risk_window") == window, value)).alias(f"{window}_{name}")
                                  for window in windows for name, value in values.items()]))
    sizes = next(iter(counts.values())).where("inside").groupBy(*keys).agg(
        *[F.sum(F.when(F.col("treatment") == arm, F.col("n")).otherwise(0)).alias(f"{name}_subjects")
          for arm, name in ((1, "target"), (0, "comparator"))])
    every = grid.select(*MODEL, F.explode(F.array(*[F.lit(name) for name in SUBGROUPS])).alias("subgroup"))
    return every.join(sizes, keys, "left").join(wide, keys, "left").select(
        *keys, *[suppress(F.coalesce(c, F.lit(0)).cast("long"), min_count).cast("long").alias(c)
                 for c in ("target_subjects", "comparator_subjects")],
        *[f"{window}_{name}" for window in windows for name in values])


ship_by_value(sys.modules[__name__])
