"""Shareable result tables and the evidence queries over them.

All inputs here are per comparison and outcome (hundreds of rows per
database), except ``balance_export`` and ``table_one`` which are per
covariate; everything is plain column arithmetic and small joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlane.functions.frames import split_ids
from cohortlane.functions.stats import Z_80, Z_975
from cohortlane.functions.suppression import suppress

PAIR = ["target_cohort_id", "comparator_cohort_id"]
MODEL = PAIR + ["outcome_id"]
COUNTS = ["target_subjects", "comparator_subjects", "target_days", "comparator_days",
          "target_outcomes", "comparator_outcomes"]
SUPPRESSED = ["target_subjects", "comparator_subjects", "target_outcomes", "comparator_outcomes"]
# The covariate family of five-year age groups.
AGE_GROUPS = 3
ESTIMATES = ["rr", "ci95_lb", "ci95_ub", "p", "log_rr", "se_log_rr"]
CALIBRATED = ["calibrated_p", "calibrated_rr", "calibrated_ci95_lb", "calibrated_ci95_ub",
              "calibrated_log_rr", "calibrated_se_log_rr"]


def suppressed_counts(counts: DataFrame, columns: Sequence[str], minimum: int) -> DataFrame:
    """The given count columns with small values replaced by -minimum."""
    return counts.select(*[suppress(F.col(c), minimum).alias(c) if c in columns else F.col(c)
                           for c in counts.columns])


def main_results(estimates: DataFrame, calibrated_p: DataFrame, calibrated_ci: DataFrame,
                 database_id: str, analysis_id: int, minimum: int) -> DataFrame:
    """Estimates, calibrated values and suppressed arm counts per comparison and outcome."""
    j = (estimates.join(calibrated_p.select(*MODEL, "calibrated_p"), MODEL, "left")
         .join(calibrated_ci, MODEL, "left"))
    return j.select(
        F.lit(database_id).alias("database_id"), F.lit(analysis_id).cast("int").alias("analysis_id"),
        *MODEL, "rr", "ci95_lb", "ci95_ub", "p", F.lit(None).cast("double").alias("i2"), "log_rr",
        "se_log_rr",
        *[suppress(F.col(c), minimum).alias(c) if c in SUPPRESSED else F.col(c) for c in COUNTS],
        *CALIBRATED)


def blinded_results(main: DataFrame) -> DataFrame:
    """Main results with every estimate typed null and the counts kept."""
    nulls = ESTIMATES + ["calibrated_p"]
    return main.select(*MODEL, *[F.lit(None).cast("double").alias(c) for c in nulls], *COUNTS)


def power_table(main: DataFrame) -> DataFrame:
    """Person-years, incidence per 1,000 years and minimum detectable hazard ratio."""
    a = {c: F.abs(F.col(c)) for c in COUNTS}
    ty, cy = a["target_days"] / 365.25, a["comparator_days"] / 365.25
    n = a["target_subjects"] + a["comparator_subjects"]
    pa = F.try_divide(a["target_subjects"].cast("double"), n.cast("double"))
    events = a["target_outcomes"] + a["comparator_outcomes"]
    den = events * pa * (F.lit(1.0) - pa)
    mdrr = F.when(den > 0, F.exp(F.sqrt(F.lit((Z_975 + Z_80) ** 2) / den)))
    return main.select(
        *MODEL, a["target_subjects"].alias("target_subjects"),
        a["comparator_subjects"].alias("comparator_subjects"),
        ty.alias("target_years"), cy.alias("comparator_years"),
        a["target_outcomes"].alias("target_outcomes"), a["comparator_outcomes"].alias("comparator_outcomes"),
        F.when(ty > 0, a["target_outcomes"] / ty * 1000).alias("target_ir"),
        F.when(cy > 0, a["comparator_outcomes"] / cy * 1000).alias("comparator_ir"),
        mdrr.alias("mdrr"))


def control_coverage(main: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of negative-control intervals containing the true effect, raw and calibrated."""
    j = (main.join(catalog.select(*PAIR, "outcome_id", "true_effect_size"), MODEL)
         .filter(F.col("ci95_lb").isNotNull() & F.col("ci95_ub").isNotNull()))
    te = F.col("true_effect_size")
    inside = (F.col("ci95_lb") <= te) & (te <= F.col("ci95_ub"))
    has_cal = F.col("calibrated_ci95_lb").isNotNull() & F.col("calibrated_ci95_ub").isNotNull()
    cal_inside = (F.col("calibrated_ci95_lb") <= te) & (te <= F.col("calibrated_ci95_ub"))
    return j.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("long").alias("control_count"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.when(has_cal, cal_inside.cast("double"))).alias("calibrated_coverage"))


def effect_summary(main: DataFrame, minimum: int) -> DataFrame:
    """Readable effect text, direction and counts with suppressed values shown as '<n'."""
    def two(c):
        return F.format_number(F.bround(F.col(c), 2), 2)
    rr_null = F.col("rr").isNull()
    text = F.when(~rr_null, F.concat(F.regexp_replace(two("rr"), ",", ""), F.lit(" ("),
                                     F.regexp_replace(two("ci95_lb"), ",", ""), F.lit(" - "),
                                     F.regexp_replace(two("ci95_ub"), ",", ""), F.lit(")")))
    direction = (F.when(rr_null, F.lit(None)).when(F.col("ci95_ub") < 1, "lower")
                 .when(F.col("ci95_lb") > 1, "higher").otherwise("similar"))

    def count_text(c):
        return F.when(F.col(c) < 0, F.lit(f"<{minimum}")).otherwise(F.col(c).cast("string"))
    return main.select(*MODEL, text.alias("hr_text"), direction.alias("direction"),
                       count_text("target_subjects").alias("target_count_text"),
                       count_text("comparator_subjects").alias("comparator_count_text"))


def balance_export(balance: DataFrame, arm_sizes: DataFrame, minimum: int) -> DataFrame:
    """Rounded balance with small-count means suppressed and all-zero rows dropped.

    ``arm_sizes`` has (target, comparator, n_target, n_comparator).  Null means become 0; a null
    difference stays null.  A non-zero mean that stands for fewer than ``minimum`` persons becomes
    -minimum/n.
    """
    means = ["mean_before_target", "mean_before_comparator", "mean_after_target", "mean_after_comparator"]
    diffs = ["std_diff_before", "std_diff_after"]
    b = balance.join(F.broadcast(arm_sizes), PAIR)
    cols = []
    for m in means:
        n = F.col("n_target") if m.endswith("target") else F.col("n_comparator")
        v = F.coalesce(F.col(m), F.lit(0.0))
        # A mean times n can fall just short of the count it came from.
        v = F.when((v != 0) & (F.round(v * n, 6) < minimum), -F.lit(float(minimum)) / n).otherwise(v)
        cols.append(F.bround(v, 3).alias(m))
    cols += [F.bround(F.col(d), 3).alias(d) for d in diffs]
    out = b.select(*PAIR, "covariate_id", *cols)
    all_zero = F.lit(True)
    for c in means + diffs:
        all_zero = all_zero & F.col(c).eqNullSafe(0.0)
    return out.filter(~all_zero).select(*PAIR, "covariate_id", "mean_before_target",
                                        "mean_before_comparator", "std_diff_before", "mean_after_target",
                                        "mean_after_comparator", "std_diff_after")


def result_dimensions(comparison: DataFrame, negative_control: DataFrame,
                      cohort_names: DataFrame) -> DataFrame:
    """Exposures and outcomes appearing in the comparisons, with kind, control flag and name."""
    exposures = (comparison.select(F.explode(F.array("target_cohort_id", "comparator_cohort_id")).alias("id"))
                 .distinct().select(F.lit("exposure").alias("kind"), "id",
                                    F.lit(False).alias("negative_control_flag")))
    listed = comparison.select(F.explode(split_ids(F.col("outcome_cohort_ids"))).alias("id")).distinct()
    controls = negative_control.groupBy(F.col("outcome_concept_id").alias("id")).agg(
        F.min(F.trim("outcome_name")).alias("nc_name"))
    outcomes = (listed.join(controls, "id", "full")
                .select(F.lit("outcome").alias("kind"), "id",
                        F.col("nc_name").isNotNull().alias("negative_control_flag"), "nc_name"))
    names = cohort_names.select(F.col("cohort_definition_id").alias("id"), F.col("cohort_name"))
    return (exposures.withColumn("nc_name", F.lit(None).cast("string")).unionByName(outcomes)
            .join(F.broadcast(names), "id", "left")
            .select("kind", F.col("id").cast("long"), "negative_control_flag",
                    F.coalesce("nc_name", "cohort_name").alias("name")))


def available_comparisons(comparison: DataFrame, exposure_ids: Sequence[int]) -> DataFrame:
    """Comparisons with a chosen exposure in either arm; an empty choice selects all."""
    c = comparison
    if exposure_ids:
        ids = [int(x) for x in exposure_ids]
        c = c.filter(F.col("target_cohort_id").isin(ids) | F.col("comparator_cohort_id").isin(ids))
    return c.groupBy(*PAIR).agg(
        F.max(F.size(split_ids(F.col("outcome_cohort_ids")))).cast("int").alias("outcomes_of_interest"))


def table_one(balance: DataFrame, concept: DataFrame, families: Sequence[tuple[str, int]]) -> DataFrame:
    """Baseline characteristics per comparison as percentages, in the order given by ``position``.

    ``families`` lists (section label, analysis family) in display order; each
    section gets a header row, then its covariates: age groups by age, others
    by descending target share.
    """
    fam = F.col("covariate_id") % 1000
    names = concept.select(F.col("concept_id").alias("_cid"), "concept_name")
    b = (balance.withColumn("_family", fam.cast("int"))
         .withColumn("_cid", F.floor(F.col("covariate_id") / 1000).cast("long"))
         .join(F.broadcast(names), "_cid", "left"))
    order = F.create_map(*[x for i, (_, f) in enumerate(families) for x in (F.lit(f), F.lit(i))])
    label = F.create_map(*[x for lab, f in families for x in (F.lit(f), F.lit(lab))])
    rows = (b.filter(F.col("_family").isin([f for _, f in families]))
            .select(*PAIR, order[F.col("_family")].alias("section_order"),
                    label[F.col("_family")].alias("section"), "covariate_id",
                    covariate_name(F.trim("concept_name")).alias("characteristic"),
                    F.bround(F.col("mean_before_target") * 100, 1).alias("before_target_pct"),
                    F.bround(F.col("mean_before_comparator") * 100, 1).alias("before_comparator_pct"),
                    F.bround(F.col("std_diff_before"), 2).alias("before_std_diff"),
                    F.bround(F.col("mean_after_target") * 100, 1).alias("after_target_pct"),
                    F.bround(F.col("mean_after_comparator") * 100, 1).alias("after_comparator_pct"),
                    F.bround(F.col("std_diff_after"), 2).alias("after_std_diff"),
                    F.lit(False).alias("is_header")))
    headers = (rows.select(*PAIR, "section_order", "section").distinct()
               .select(*PAIR, "section_order", "section", F.lit(None).cast("long").alias("covariate_id"),
                       F.col("section").alias("characteristic"),
                       *[F.lit(None).cast("double").alias(c) for c in
                         ["before_target_pct", "before_comparator_pct", "before_std_diff",
                          "after_target_pct", "after_comparator_pct", "after_std_diff"]],
                       F.lit(True).alias("is_header")))
    age = F.when(F.col("covariate_id") % 1000 == AGE_GROUPS, F.col("covariate_id"))
    order = Window.partitionBy(*PAIR).orderBy("section_order", F.desc("is_header"), age,
                                              F.desc("before_target_pct"), "covariate_id")
    return (headers.unionByName(rows).withColumn("position", F.row_number().over(order))
            .orderBy(*PAIR, "position"))


COVARIATE_FAMILIES = {1: "Gender", 3: "Age group", 4: "Race", 5: "Ethnicity", 210: "Condition group, prior year",
                      410: "Drug group, prior year"}


def covariate_name(concept_name: Column) -> Column:
    """A covariate's readable name: the five years of an age group, else its concept's name."""
    first = F.floor(F.col("covariate_id") / 1000) * 5
    return F.when(F.col("covariate_id") % 1000 == AGE_GROUPS, F.concat_ws("-", first, first + 4)).otherwise(concept_name)


def covariate_dimensions(covariates: DataFrame, concept: DataFrame, database_id: str, analysis_id: int) -> DataFrame:
    """The covariates that occur, with their family and readable name."""
    names = concept.select(F.col("concept_id").alias("_cid"), "concept_name")
    return (covariates.select("covariate_id").distinct()
            .withColumn("_cid", F.floor(F.col("covariate_id") / 1000).cast("long")).join(names, "_cid", "left")
            .select(F.lit(database_id).alias("database_id"), F.lit(analysis_id).cast("int").alias("analysis_id"),
                    "covariate_id", (F.col("covariate_id") % 1000).cast("int").alias("covariate_analysis_id"),
                    covariate_name(F.col("concept_name")).alias("covariate_name")))


def filtered_results(main: DataFrame, targets: Sequence[int] = (), comparators: Sequence[int] = (),
                     outcomes: Sequence[int] = (), databases: Sequence[str] = (), any_of: bool = False,
                     analysis_id: int = 1) -> DataFrame:
    """Main results of one analysis that meet all given lists, or at least one with ``any_of``.
    An empty list sets no condition."""
    chosen = [(F.col(c).isin(list(ids))) for c, ids in (
        ("target_cohort_id", targets), ("comparator_cohort_id", comparators), ("outcome_id", outcomes),
        ("database_id", databases)) if ids]
    rows = main.where(F.col("analysis_id") == analysis_id)
    if chosen:
        rows = rows.where(reduce(or_ if any_of else and_, chosen))
    return rows.select("database_id", *MODEL, "rr", "ci95_lb", "ci95_ub", "p", "calibrated_p")


def merge_site_results(tables: Sequence[DataFrame], site: str = "database_id", uploaded: str | None = None) -> DataFrame:
    """One result table stacked across databases, duplicates dropped.

    Columns are matched by name; where an export lacks one, its rows have null there.  With ``uploaded``, a
    column that tells when an export was sent, only the newest upload of each database counts, so a row that
    a site has withdrawn or corrected doesn't stay.  An upload without a time is older than all others.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    if uploaded:
        newest = out.groupBy(F.col(site).alias("_site")).agg(F.max(uploaded).alias("_newest"))
        out = out.join(newest, F.col(site).eqNullSafe(F.col("_site")) & F.col(uploaded).eqNullSafe(F.col("_newest")),
                       "left_semi")
    return out.distinct()
