"""Treatment pathways: which drug classes, in what order and combination.

Era boundaries become a per-person sweep line: each era adds its class bit at
its start and removes it at its exclusive end, so a running sum over the
person's boundary days is the combination mask of every segment.  Windows are
partitioned by (target, person) and hold one row per boundary day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlane.functions.masks import bit_of


def pathway_event_eras(targets: DataFrame, event_cohorts: DataFrame,
                       drug_class: DataFrame) -> DataFrame:
    """Treatment eras starting inside a target interval (inclusive), ends made exclusive.

    A person has one row per target cohort, so joining on person multiplies
    the eras by at most the number of targets the person is in.
    """
    t = targets.select(F.col("cohort_definition_id").alias("target_cohort_id"),
                       F.col("subject_id").alias("person_id"),
                       F.col("cohort_start_date").alias("t_start"),
                       F.col("cohort_end_date").alias("t_end"))
    e = event_cohorts.select(F.col("cohort_definition_id").alias("class_id"),
                             F.col("subject_id").alias("person_id"),
                             F.col("cohort_start_date").alias("era_start"),
                             F.col("cohort_end_date").alias("era_end"))
    bits = F.broadcast(drug_class.select("class_id", "pathway_bit"))
    return (t.join(e, "person_id")
            .filter((F.col("t_start") <= F.col("era_start")) & (F.col("era_start") <= F.col("t_end")))
            .join(bits, "class_id")
            .select("target_cohort_id", "person_id", "class_id", "pathway_bit", "era_start",
                    F.date_add("era_end", 1).alias("era_end_excl")))


def combination_segments(event_eras: DataFrame) -> DataFrame:
    """Half-open segments between consecutive boundary days, labelled by covering classes.

    Requires eras of one class not to overlap per person and target (true for
    collapsed cohorts).  Boundaries whose changes cancel still cut a segment.
    """
    bit = bit_of("pathway_bit")
    deltas = (event_eras.select("target_cohort_id", "person_id", F.col("era_start").alias("d"),
                                bit.alias("delta"))
              .unionByName(event_eras.select("target_cohort_id", "person_id",
                                             F.col("era_end_excl").alias("d"),
                                             (-bit).alias("delta"))))
    per_day = deltas.groupBy("target_cohort_id", "person_id", "d").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("target_cohort_id", "person_id").orderBy("d")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day
            .withColumn("combo_mask", F.sum("delta").over(running))
            .withColumn("seg_end", F.lead("d").over(w))
            .filter((F.col("combo_mask") != 0) & F.col("seg_end").isNotNull())
            .select("target_cohort_id", "person_id", F.col("combo_mask").cast("long"),
                    F.col("d").alias("seg_start"), "seg_end"))


def pathway_steps(segments: DataFrame, max_depth: int = 3) -> DataFrame:
    """Numbered steps: a segment repeating the previous segment's mask is dropped, even across
    a gap; a step keeps its own segment's start and end; steps beyond ``max_depth`` are cut."""
    w = Window.partitionBy("target_cohort_id", "person_id").orderBy("seg_start")
    kept = (segments.withColumn("_prev", F.lag("combo_mask").over(w))
            .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("combo_mask"))))
    return (kept.withColumn("ordinal", F.row_number().over(w))
            .filter(F.col("ordinal") <= max_depth)
            .select("target_cohort_id", "person_id", F.col("ordinal").cast("int"), "combo_mask",
                    F.col("seg_start").alias("step_start"), F.col("seg_end").alias("step_end")))


def person_paths(steps: DataFrame, depth: int = 3) -> DataFrame:
    """One row per (target, person) with step_1..step_depth masks, null where absent."""
    return steps.groupBy("target_cohort_id", "person_id").agg(
        *[F.max(F.when(F.col("ordinal") == k, F.col("combo_mask"))).alias(f"step_{k}")
          for k in range(1, depth + 1)])


def pathway_counts(steps: DataFrame, depth: int = 3) -> DataFrame:
    """Persons per target and distinct path of masks."""
    cols = [f"step_{k}" for k in range(1, depth + 1)]
    return (person_paths(steps, depth).groupBy("target_cohort_id", *cols)
            .agg(F.count(F.lit(1)).cast("long").alias("count_value")))


def pathway_stats(spark: SparkSession, targets: DataFrame, steps: DataFrame,
                  target_ids: Sequence[int]) -> DataFrame:
    """Per target id (empty ones too): target rows and persons with any step."""
    spine = spark.createDataFrame([(int(t),) for t in target_ids], "target_cohort_id long")
    rows = targets.groupBy(F.col("cohort_definition_id").alias("target_cohort_id")) \
        .agg(F.count(F.lit(1)).alias("target_cohort_count"))
    persons = steps.select("target_cohort_id", "person_id").distinct() \
        .groupBy("target_cohort_id").agg(F.count(F.lit(1)).alias("pathways_count"))
    return (spine.join(rows, "target_cohort_id", "left").join(persons, "target_cohort_id", "left")
            .select("target_cohort_id",
                    F.coalesce("target_cohort_count", F.lit(0)).cast("long").alias("target_cohort_count"),
                    F.coalesce("pathways_count", F.lit(0)).cast("long").alias("pathways_count")))


def class_names_by_bit(drug_class: DataFrame) -> dict[int, str]:
    """The class name of each pathway bit, from the class settings table (at most 63 rows)."""
    rows = drug_class.select("pathway_bit", "class_name").limit(64).collect()
    if len(rows) > 63:
        raise ValueError("a combination mask holds at most 63 classes")
    return {int(r.pathway_bit): r.class_name for r in rows}


def mask_label(mask: Column, names: Mapping[int, str], order: Sequence[int]) -> Column:
    """Class names of the set bits joined by '+', in the given bit order; null stays null."""
    bits = list(order) + sorted(b for b in names if b not in order)
    parts = [F.when(mask.bitwiseAND(F.lit(1 << b)) != 0, F.lit(names[b])) for b in bits if b in names]
    return F.when(mask.isNotNull(), F.concat_ws("+", *parts))


def labelled_pathways(counts: DataFrame, names: Mapping[int, str], order: Sequence[int],
                      depth: int = 3) -> DataFrame:
    cols = [f"step_{k}" for k in range(1, depth + 1)]
    return counts.select("target_cohort_id",
                         *[mask_label(F.col(c), names, order).alias(c) for c in cols],
                         "count_value")


def _combined(x: Column) -> Column:
    return F.bit_count(x) >= 2


def _loses(x: Column, y: Column) -> Column:
    """x without y's bits, applied only when y is present and all its bits are in x."""
    return F.when(y.isNotNull() & (x.bitwiseAND(y) == y), x.bitwiseAND(F.bitwise_not(y))).otherwise(x)


def clean_masks(s1: Column, s2: Column, s3: Column) -> tuple[Column, Column, Column]:
    """Overlaps become switches: a combined step loses a neighbour it contains, in order
    s1 (loses s2), s2 (loses s1, else s3), s3 (loses s2); then repeats become null."""
    c1 = F.when(_combined(s1), _loses(s1, s2)).otherwise(s1)
    c2_from_1 = c1.isNotNull() & (s2.bitwiseAND(c1) == c1)
    c2 = F.when(_combined(s2), F.when(c2_from_1, s2.bitwiseAND(F.bitwise_not(c1)))
                .otherwise(_loses(s2, s3))).otherwise(s2)
    c3 = F.when(_combined(s3), _loses(s3, c2)).otherwise(s3)
    f2 = F.when(c2 == c1, F.lit(None)).otherwise(c2)
    f3 = F.when((c3 == c2) | f2.isNull(), F.lit(None)).otherwise(c3)
    return c1, f2, f3


def cleaned_pathways(counts: DataFrame, names: Mapping[int, str], order: Sequence[int]) -> DataFrame:
    """Path counts after treating overlaps as switches, labelled and re-summed."""
    c1, c2, c3 = clean_masks(F.col("step_1"), F.col("step_2"), F.col("step_3"))
    cleaned = counts.select("target_cohort_id",
                            c1.cast("long").alias("step_1"), c2.cast("long").alias("step_2"),
                            c3.cast("long").alias("step_3"), "count_value")
    labelled = labelled_pathways(cleaned, names, order)
    return (labelled.groupBy("target_cohort_id", "step_1", "step_2", "step_3")
            .agg(F.sum("count_value").cast("long").alias("count_value")))


def treatment_sequence(steps: DataFrame, target_id: int, depth: int = 3) -> DataFrame:
    """One row per person of one target with each step's mask and start date."""
    s = steps.filter(F.col("target_cohort_id") == target_id)
    aggs = []
    for k in range(1, depth + 1):
        aggs.append(F.max(F.when(F.col("ordinal") == k, F.col("combo_mask"))).alias(f"step_{k}_mask"))
        aggs.append(F.max(F.when(F.col("ordinal") == k, F.col("step_start"))).alias(f"step_{k}_start"))
    return s.groupBy("person_id").agg(*aggs)


def treatment_switches(cleaned: DataFrame, target_cohort_id: int) -> DataFrame:
    """Persons of a target cohort per pair of first and second line, from cleaned path counts."""
    return (cleaned.where((F.col("target_cohort_id") == target_cohort_id) & F.col("step_2").isNotNull())
            .where(F.col("step_1").isNotNull())
            .groupBy(F.col("step_1").alias("first_line"), F.col("step_2").alias("second_line"))
            .agg(F.sum("count_value").cast("long").alias("person_count")))


def first_line_shares(cleaned: DataFrame, year_of_cohort: Mapping[int, int]) -> DataFrame:
    """Share of each first line among the treated persons of a diagnosis year, from cleaned path counts
    of the cohorts in ``year_of_cohort``."""
    year = F.create_map(*[F.lit(x) for pair in year_of_cohort.items() for x in pair])[F.col("target_cohort_id").cast("int")]
    lines = (cleaned.where(F.col("target_cohort_id").isin(list(year_of_cohort)))
             .groupBy(year.cast("int").alias("diagnosis_year"), F.col("step_1").alias("first_line"))
             .agg(F.sum("count_value").cast("long").alias("person_count")))
    total = F.sum("person_count").over(Window.partitionBy("diagnosis_year"))
    return lines.withColumn("share", F.col("person_count") / total)
