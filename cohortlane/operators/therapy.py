"""Lines of therapy, treatment episodes and persistence summaries.

Pathway steps of the main target become therapy lines anchored on the drug eras
that start on each step's day.  Ledger prescriptions are assigned to lines, an
episode ends at the last refill before a long gap, and the summaries describe
duration, supply, switching and stops.  Everything is grouped by person first;
summaries aggregate over small per-class groups of integer day counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlane.config import StudyConfig
from cohortlane.functions.masks import bit_of
from cohortlane.functions.stats import distribution
from cohortlane.operators.intervals import rank_by_day


def _is_combo(mask: Column) -> Column:
    return F.bit_count(mask) >= 2


def _kind_after(next_mask: Column) -> Column:
    """Transition kind of a line by the next step: 1 none, 2 one class, 3 a combination."""
    return F.when(next_mask.isNull(), 1).when(_is_combo(next_mask), 3).otherwise(2)


def line_specs(sequence: DataFrame) -> DataFrame:
    """Candidate lines per person: (person_id, line, kind, step_mask, step_start, fixed_end)."""
    s1, s2, s3 = F.col("step_1_mask"), F.col("step_2_mask"), F.col("step_3_mask")
    d1, d2, d3 = F.col("step_1_start"), F.col("step_2_start"), F.col("step_3_start")
    null_date = F.lit(None).cast("date")

    def spec(line, kind, mask, start, fixed_end, present):
        return F.when(present, F.struct(F.lit(line).alias("line"), kind.cast("int").alias("kind"),
                                        mask.alias("step_mask"), start.alias("step_start"),
                                        fixed_end.alias("fixed_end")))
    k1, k2 = _kind_after(s2), _kind_after(s3)
    specs = F.array(
        spec(0, F.lit(0), s1, d1, null_date, s1.isNotNull()),
        spec(1, k1, s1, d1, F.when(k1 == 2, d2), s1.isNotNull()),
        spec(2, k2, s2, d2, F.when(k2 == 2, d3), s2.isNotNull()),
        spec(3, F.lit(1), s3, d3, null_date, s3.isNotNull() & _is_combo(s2)),
    )
    return (sequence.select("person_id", F.explode(F.filter(specs, lambda x: x.isNotNull())).alias("l"))
            .select("person_id", "l.*"))


def therapy_lines(sequence: DataFrame, treatment_eras: DataFrame, drug_class: DataFrame,
                  periods: DataFrame) -> DataFrame:
    """Lines anchored to the class eras starting on the step day; one row per person, line, class.

    The line end is the next step's start for kind 2, else the era's end.  The
    last observed date is the end of the observation period containing the
    line start (latest end when several).
    """
    specs = line_specs(sequence)
    eras = (treatment_eras.select(F.col("cohort_definition_id").alias("class_id"),
                                  F.col("subject_id").alias("person_id"),
                                  F.col("cohort_start_date").alias("step_start"),
                                  F.col("cohort_end_date").alias("era_end"))
            .join(F.broadcast(drug_class.select("class_id", "pathway_bit")), "class_id"))
    lines = (specs.join(eras, ["person_id", "step_start"])
             .filter(F.col("step_mask").bitwiseAND(bit_of("pathway_bit")) != 0)
             .select("person_id", "line", "kind", "class_id",
                     F.col("step_start").alias("line_start"),
                     F.coalesce("fixed_end", "era_end").alias("line_end")))
    starts = lines.select("person_id", "line_start").distinct()
    last_visit = (starts.join(periods, "person_id")
                  .filter((F.col("period_start") <= F.col("line_start"))
                          & (F.col("line_start") <= F.col("period_end")))
                  .groupBy("person_id", "line_start").agg(F.max("period_end").alias("last_visit_date")))
    return lines.join(last_visit, ["person_id", "line_start"], "left").select(
        "person_id", "line", "kind", "class_id", "line_start", "line_end", "last_visit_date")


def line_prescriptions(lines: DataFrame, ledger: DataFrame, drug_class: DataFrame) -> DataFrame:
    """Ledger prescriptions of the line's person and class from the line start on.

    Kind 2 lines take prescriptions before the line end, kind 3 up to and
    including it, others have no upper bound.  Coverage is supply times days
    per unit; ``p_rank`` 1 is the latest prescription.  A person has at most
    four lines per class, so the join multiplies prescriptions by at most four.
    """
    ids = F.broadcast(drug_class.select("class_id", F.col("ledger_cohort_id").alias("cohort_definition_id")))
    rx = (ledger.join(ids, "cohort_definition_id")
          .select(F.col("subject_id").alias("person_id"), "class_id", "drug_exposure_id",
                  "drug_concept_id", F.col("cohort_start_date").alias("drug_exposure_date"),
                  "days_supply", (F.col("days_supply") * F.col("duration")).cast("int").alias("coverage")))
    d, start, end, kind = F.col("drug_exposure_date"), F.col("line_start"), F.col("line_end"), F.col("kind")
    bound = (F.when(kind == 2, d < end).when(kind == 3, d <= end).otherwise(F.lit(True)))
    joined = lines.join(rx, ["person_id", "class_id"]).filter((d >= start) & bound)
    ranked = rank_by_day(joined, ["person_id", "line", "class_id"], "drug_exposure_date",
                         [F.col("coverage").desc(), F.col("drug_concept_id").desc(),
                          F.col("drug_exposure_id").desc()], "p_rank", descending=True)
    return ranked.select(
        "person_id", "line", "kind", "class_id", "line_start", "line_end", "last_visit_date",
        "drug_exposure_id", "drug_concept_id", "drug_exposure_date", "days_supply", "coverage",
        F.col("p_rank").cast("int"))


def treatment_episodes(line_rx: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per (person, line, class): the last prescription before a refill gap and the episode it ends.

    Oldest first, the last prescription is the first one followed by a gap of
    more than ``refill_gap_days``; for refill-exempt classes, or when no such
    gap exists, it is the latest (rank 1).  Supply is summed up to and
    including it.  A gap can only follow the last prescription of a day, so
    the search runs over one row per prescription day: that row carries the
    day's supply and the coverage of its rank-first prescription (the largest).
    """
    keys = ["person_id", "line", "class_id"]
    days = line_rx.groupBy(*keys, "kind", "line_start", "last_visit_date", "drug_exposure_date").agg(
        F.sum("days_supply").alias("_supply"), F.max("coverage").alias("_cov"))
    w = Window.partitionBy(*keys).orderBy("drug_exposure_date")
    marked = (days.withColumn("_next", F.lead("drug_exposure_date").over(w))
              .withColumn("_cum", F.sum("_supply").over(w.rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)))
              .withColumn("_gap", F.datediff("_next", "drug_exposure_date") > cfg.refill_gap_days))
    pick = F.struct("drug_exposure_date", F.col("_cov").alias("coverage"), "_cum")
    per = marked.groupBy(*keys, "kind", "line_start", "last_visit_date").agg(
        F.min(F.when(F.col("_gap"), pick)).alias("_gapped"), F.max(pick).alias("_latest"))
    exempt = F.col("class_id").isin(list(cfg.refill_exempt_classes))
    last = F.when(exempt | F.col("_gapped").isNull(), F.col("_latest")).otherwise(F.col("_gapped"))
    end = F.date_add(last["drug_exposure_date"], last["coverage"])
    return per.select(
        "person_id", F.col("line").cast("int"), F.col("kind").cast("int"), "class_id", "line_start",
        last["drug_exposure_date"].alias("last_drug_exposure_date"),
        end.alias("treatment_end_date"),
        F.datediff(end, "line_start").cast("int").alias("treatment_duration"),
        F.datediff("last_visit_date", end).cast("int").alias("treatment_discontinue"),
        last["_cum"].cast("long").alias("supply_sum"))


def overall_treatment_duration(line_rx: DataFrame) -> DataFrame:
    """Distribution of duration from line start to the latest prescription's coverage end, line 0."""
    latest = line_rx.filter((F.col("line") == 0) & (F.col("p_rank") == 1)).withColumn(
        "duration", F.datediff(F.date_add("drug_exposure_date", F.col("coverage")), "line_start"))
    return latest.groupBy(F.col("line").cast("int").alias("line")).agg(
        F.countDistinct("person_id").cast("long").alias("person_count"),
        *distribution("duration", "duration"))


def _eligible(df: DataFrame, cfg: StudyConfig) -> Column:
    return F.datediff(F.lit(cfg.study_end), F.col("line_start")) >= cfg.eligibility_days


def _grace(cfg: StudyConfig) -> Column:
    return F.when(F.col("class_id").isin(list(cfg.long_grace_classes)),
                  F.lit(cfg.long_grace_days)).otherwise(F.lit(cfg.short_grace_days))


def persistence_summary(episodes: DataFrame, cfg: StudyConfig) -> DataFrame:
    """First-line duration and supply per class in five strata (all, under, over, and dropouts)."""
    e = episodes.filter((F.col("line") == 1) & _eligible(episodes, cfg))
    under = F.col("treatment_duration") < cfg.persistence_days
    drop = (F.col("kind") == 1) & (F.col("treatment_discontinue") > _grace(cfg))
    strata = F.array(F.lit("all"),
                     F.when(under, F.lit("under")).otherwise(F.lit("over")),
                     F.when(drop, F.when(under, F.lit("under_drop")).otherwise(F.lit("over_drop"))))
    rows = e.select("person_id", "class_id", "treatment_duration", "supply_sum",
                    F.explode(F.filter(strata, lambda x: x.isNotNull())).alias("stratum"))
    return rows.groupBy("class_id", "stratum").agg(
        F.countDistinct("person_id").cast("long").alias("person_count"),
        *distribution("treatment_duration", "duration"),
        *distribution("supply_sum", "supply"))


def persistent_starts_by_month(episodes: DataFrame, cfg: StudyConfig) -> DataFrame:
    e = episodes.filter((F.col("line") == 1) & _eligible(episodes, cfg)
                        & (F.col("treatment_duration") >= cfg.persistence_days))
    return e.groupBy(F.trunc("line_start", "month").alias("start_month"), "class_id").agg(
        F.countDistinct("person_id").cast("long").alias("person_count"))


def switch_gaps(episodes: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Gap from a line's treatment end to the next line's start when the class changes."""
    cur = episodes.filter(F.col("line").isin(1, 2) & (F.col("kind") != 1)).select(
        "person_id", "line", "class_id", "treatment_end_date")
    nxt = episodes.select("person_id", (F.col("line") - 1).alias("line"),
                          F.col("class_id").alias("next_class_id"),
                          F.col("line_start").alias("next_start"))
    pairs = (cur.join(nxt, ["person_id", "line"])
             .filter(F.col("class_id") != F.col("next_class_id"))
             .withColumn("gap_days", F.datediff("next_start", "treatment_end_date"))
             .withColumn("transition", F.concat(F.col("line").cast("string"), F.lit("_to_"),
                                                (F.col("line") + 1).cast("string"))))
    return pairs.groupBy("transition", "class_id").agg(
        F.count(F.lit(1)).cast("long").alias("pair_count"),
        *distribution("gap_days", "gap"),
        F.count_if(F.col("gap_days") > _grace(cfg)).cast("long").alias("over_grace_count"))


def discontinuations(episodes: DataFrame, cfg: StudyConfig) -> DataFrame:
    """First-line stops: type 1 stops without a next line, type 2 switches after a long gap."""
    grace = _grace(cfg)
    first = episodes.filter((F.col("line") == 1) & F.col("class_id").isin(list(cfg.stop_classes))) \
        .withColumn("grace_days", grace.cast("int"))
    t1 = first.filter((F.col("kind") == 1) & _eligible(first, cfg)
                      & (F.col("treatment_discontinue") > F.col("grace_days"))).select(
        "person_id", "class_id", F.lit(1).alias("stop_type"), "treatment_end_date",
        F.date_add("treatment_end_date", F.col("treatment_discontinue")).alias("observation_end"),
        "grace_days")
    second = episodes.filter(F.col("line") == 2).groupBy("person_id").agg(
        F.min("line_start").alias("next_start"))
    t2 = (first.join(second, "person_id")
          .filter(F.datediff("next_start", "treatment_end_date") > F.col("grace_days"))
          .select("person_id", "class_id", F.lit(2).alias("stop_type"), "treatment_end_date",
                  F.col("next_start").alias("observation_end"), "grace_days"))
    return t1.unionByName(t2).withColumn("stop_type", F.col("stop_type").cast("int"))


def fracture_after_discontinuation(stops: DataFrame, fractures: DataFrame,
                                   cfg: StudyConfig) -> DataFrame:
    """Days from a stop to the person's first-ever fracture, bucketed against the grace period.

    ``fractures`` has (person_id, event_date); the first one at any time is
    used, so a fracture before the stop hides later ones.
    """
    first = fractures.groupBy("person_id").agg(F.min("event_date").alias("first_fracture"))
    groups = F.create_map(*[x for cid, g in cfg.stop_groups for x in (F.lit(cid), F.lit(g))])
    days = F.datediff("first_fracture", "treatment_end_date")
    g = F.col("grace_days")
    bucket = (F.when(days < 0, 0).when(days < g, 1)
              .when(days < g + cfg.stop_bucket_extra_days, 2).otherwise(3))
    rows = stops.join(first, "person_id").select(
        "person_id", groups[F.col("class_id")].alias("group"), "stop_type",
        bucket.cast("int").alias("bucket"), days.alias("days"))
    return rows.groupBy("group", "stop_type", "bucket").agg(
        F.countDistinct("person_id").cast("long").alias("person_count"),
        *distribution("days", "days", with_quartiles=False))
