"""Utilization and baseline characterization.

Demographics of treated persons, monthly prescription series, the source
population funnel and sparse baseline covariates ``(cohort, person,
covariate_id, value)``.  Lookback windows have a fixed width, so each cohort
row meets at most one window's worth of a person's events; joins to the cohort
partition by person and later de-duplication reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlane.config import StudyConfig
from cohortlane.functions.frames import split_ids


def treated_demographics(person: DataFrame, periods: DataFrame, ledger: DataFrame,
                         cfg: StudyConfig) -> DataFrame:
    """Gender label and completed birth date of treated persons observed over all study years.

    A missing birth month is 7; a missing or zero day is 15; a day past the
    month's end becomes its last day.
    """
    treated = ledger.select(F.col("subject_id").alias("person_id")).distinct()
    spanning = (periods.filter((F.col("period_start") <= F.lit(cfg.study_start))
                               & (F.col("period_end") >= F.lit(cfg.study_end)))
                .select("person_id").distinct())
    month = F.when(F.col("month_of_birth").between(1, 12), F.col("month_of_birth")).otherwise(7)
    day = F.when(F.col("day_of_birth").isNull() | (F.col("day_of_birth") <= 0), 15) \
        .otherwise(F.col("day_of_birth"))
    first = F.make_date(F.col("year_of_birth"), month, F.lit(1))
    birth = F.date_add(first, F.least(day, F.dayofmonth(F.last_day(first))) - 1)
    gender = (F.when(F.col("gender_concept_id") == cfg.female_concept_id, "F")
              .when(F.col("gender_concept_id") == cfg.male_concept_id, "M").otherwise("U"))
    return (person.filter(F.col("year_of_birth").isNotNull())
            .join(treated, "person_id", "left_semi")
            .join(spanning, "person_id", "left_semi")
            .select("person_id", gender.alias("gender"), birth.alias("birth_date")))


def enriched_prescriptions(ledger: DataFrame, demographics: DataFrame) -> DataFrame:
    """Ledger rows of persons with demographics, with months and age in completed years."""
    d = demographics.withColumnRenamed("person_id", "subject_id")
    s, b = F.col("cohort_start_date"), F.col("birth_date")
    before_birthday = (F.month(s) < F.month(b)) | ((F.month(s) == F.month(b))
                                                   & (F.dayofmonth(s) < F.dayofmonth(b)))
    age = F.year(s) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return ledger.join(d, "subject_id").select(
        "cohort_definition_id", "subject_id", "drug_exposure_id", "gender", "cohort_start_date",
        "cohort_end_date", F.trunc(s, "month").alias("start_month"),
        F.trunc("cohort_end_date", "month").alias("end_month"), age.cast("int").alias("age"),
        "days_supply", "duration")


def monthly_utilization(enriched: DataFrame, ledger_ids: DataFrame,
                        cfg: StudyConfig) -> DataFrame:
    """Per ledger cohort and study month: prescriptions, persons and prescribed days, zeros kept.

    The calendar spine (cohorts x months) is tiny and built by exploding a month
    sequence per cohort id; the
    prescription side is aggregated first and joined to it.
    """
    months = F.sequence(F.lit(cfg.study_start.replace(day=1)), F.lit(cfg.study_end.replace(day=1)),
                        F.expr("interval 1 month"))
    spine = ledger_ids.select("cohort_definition_id").distinct().select(
        "cohort_definition_id", F.explode(months).alias("cal_month"))
    days = F.datediff("cohort_end_date", "cohort_start_date") + 1
    per_person = (enriched.groupBy("cohort_definition_id", F.col("start_month").alias("cal_month"),
                                   "subject_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(days).alias("d")))
    per_month = per_person.groupBy("cohort_definition_id", "cal_month").agg(
        F.sum("n").alias("prescriptions"), F.count(F.lit(1)).alias("persons"),
        F.sum("d").alias("period_sum"))
    return spine.join(per_month, ["cohort_definition_id", "cal_month"], "left").select(
        "cohort_definition_id", "cal_month",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["prescriptions", "persons", "period_sum"]])


def population_funnel(spark: SparkSession, person: DataFrame, diagnoses: DataFrame,
                      cfg: StudyConfig) -> DataFrame:
    """All persons, women, diagnosed women, and women of the minimum age at first diagnosis."""
    first = diagnoses.groupBy("person_id").agg(F.min("event_date").alias("first_dx"))
    p = person.select("person_id", "gender_concept_id", "year_of_birth").join(first, "person_id", "left")
    female = F.col("gender_concept_id") == cfg.female_concept_id
    dxd = female & F.col("first_dx").isNotNull()
    aged = dxd & ((F.year("first_dx") - F.col("year_of_birth")) >= cfg.min_age)
    per = p.groupBy("person_id").agg(F.max(female.cast("int")).alias("f"), F.max(dxd.cast("int")).alias("d"),
                                     F.max(F.coalesce(aged, F.lit(False)).cast("int")).alias("a"))
    totals = per.agg(F.count(F.lit(1)).alias("s1"), F.sum("f").alias("s2"), F.sum("d").alias("s3"),
                     F.sum("a").alias("s4"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit(1).alias("step"), F.lit("all").alias("description"),
                 F.col("s1").cast("long").alias("person_count")),
        *[F.struct(F.lit(k).alias("step"), F.lit(d).alias("description"), F.col(c).cast("long").alias("person_count"))
          for k, d, c in ((2, "female", "s2"), (3, "diagnosed", "s3"), (4, "aged_50_plus", "s4"))])
    ).alias("r")).select(
        F.col("r.step").cast("int").alias("step"), F.col("r.description").alias("description"),
        F.coalesce(F.col("r.person_count"), F.lit(0)).cast("long").alias("person_count"))


def fracture_history_covariates(cohort: DataFrame, conditions: DataFrame, group_members: DataFrame,
                                cfg: StudyConfig) -> DataFrame:
    """Prior-fracture flags per site group and lookback window, index day excluded.

    ``group_members`` is a small (group, concept_id) table.  Conditions become
    distinct (person, group, day) rows first, so a cohort row meets at most
    365 days x groups candidate rows.
    """
    widest = max(w for w, _ in cfg.lookback_windows)
    events = (conditions.select("person_id", F.col("condition_concept_id").alias("concept_id"),
                                F.col("condition_start_date").alias("event_date"))
              .join(F.broadcast(group_members), "concept_id")
              .select("person_id", "group", "event_date").distinct())
    c = cohort.select("cohort_definition_id", F.col("subject_id").alias("person_id"),
                      F.col("cohort_start_date").alias("index_date"))
    hits = c.join(events, "person_id").filter(
        (F.col("event_date") < F.col("index_date"))
        & (F.col("event_date") >= F.date_sub("index_date", widest)))
    ids = F.array(*[F.when(F.col("event_date") >= F.date_sub("index_date", w),
                           F.lit(cfg.fracture_covariate_base) + F.col("group") * 1000 + suffix)
                    for w, suffix in cfg.lookback_windows])
    return (hits.select("cohort_definition_id", F.col("person_id").alias("subject_id"),
                        F.explode(ids).alias("covariate_id"))
            .filter(F.col("covariate_id").isNotNull()).distinct()
            .select("cohort_definition_id", "subject_id", F.col("covariate_id").cast("long"),
                    F.lit(1.0).alias("covariate_value")))


def long_term_drug_use(cohort: DataFrame, exposures: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Cohort members whose prescriptions in the set, overlapping the lookback year, span >= n days.

    ``exposures`` has (person_id, start, end) with ends completed as for eras.
    Prescriptions are reduced to the latest end per (person, start day) first.
    """
    daily = exposures.groupBy("person_id", "start").agg(F.max("end").alias("end"))
    c = cohort.select("cohort_definition_id", F.col("subject_id").alias("person_id"),
                      F.col("cohort_start_date").alias("index_date"))
    hits = c.join(daily, "person_id").filter(
        (F.col("start") < F.col("index_date"))
        & (F.col("end") >= F.date_sub("index_date", cfg.long_term_lookback)))
    span = F.datediff(F.max("end"), F.min("start"))
    return (hits.groupBy("cohort_definition_id", F.col("person_id").alias("subject_id"))
            .agg(span.cast("int").alias("span_days"))
            .filter(F.col("span_days") >= cfg.long_term_min_span))


def prior_conditions(target: DataFrame, conditions: DataFrame, concept: DataFrame,
                     concept_ancestor: DataFrame) -> DataFrame:
    """Earliest date of each deep condition concept in the year before index (index excluded).

    Roots are Condition concepts with no ancestor but themselves; deep concepts
    are their descendants more than two levels down.  Both come from the
    fixed-size vocabulary and are broadcast.
    """
    has_parent = concept_ancestor.filter(F.col("ancestor_concept_id") != F.col("descendant_concept_id")) \
        .select(F.col("descendant_concept_id").alias("concept_id")).distinct()
    roots = (concept.filter(F.col("domain_id") == "Condition").select("concept_id")
             .join(has_parent, "concept_id", "left_anti"))
    deep = (concept_ancestor.filter(F.col("min_levels_of_separation") > 2)
            .join(F.broadcast(roots.withColumnRenamed("concept_id", "ancestor_concept_id")),
                  "ancestor_concept_id")
            .select(F.col("descendant_concept_id").alias("concept_id")).distinct())
    names = concept.select("concept_id", "concept_name")
    t = target.select(F.col("subject_id").alias("person_id"), F.col("cohort_start_date").alias("index_date"))
    cond = (conditions.select("person_id", F.col("condition_concept_id").alias("concept_id"),
                              F.col("condition_start_date").alias("d"))
            .join(F.broadcast(deep), "concept_id"))
    hits = t.join(cond, "person_id").filter(
        (F.col("d") >= F.date_sub("index_date", 365)) & (F.col("d") <= F.date_sub("index_date", 1)))
    return (hits.groupBy(F.col("person_id").alias("subject_id"), "concept_id")
            .agg(F.min("d").alias("first_date"))
            .join(F.broadcast(names), "concept_id", "left")
            .select("subject_id", "concept_id", "concept_name", "first_date"))


def excluded_concepts(comparison: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """Every excluded covariate concept of any comparison, with all its descendants."""
    listed = comparison.select(F.explode(split_ids(F.col("excluded_covariate_concept_ids")))
                               .alias("concept_id")).distinct()
    below = (concept_ancestor.join(F.broadcast(listed.withColumnRenamed("concept_id", "ancestor_concept_id")),
                                   "ancestor_concept_id")
             .select(F.col("descendant_concept_id").alias("concept_id")))
    return listed.unionByName(below).distinct()


def baseline_covariates(cohort: DataFrame, person: DataFrame, conditions: DataFrame,
                        current_drugs: DataFrame, concept_ancestor: DataFrame,
                        excluded: DataFrame) -> DataFrame:
    """Sparse baseline features: demographics and condition / drug groups in the prior year.

    Ids are concept x 1000 + family (1 gender, 3 age group, 4 race,
    5 ethnicity, 210 condition group, 410 drug group).  A group feature is
    raised for every ancestor (itself included) of a concept recorded from
    index - 365 to index, except excluded concepts and their descendants.
    """
    c = cohort.select("cohort_definition_id", F.col("subject_id").alias("person_id"),
                      F.col("cohort_start_date").alias("index_date"))
    p = person.select("person_id", "gender_concept_id", "year_of_birth", "race_concept_id",
                      "ethnicity_concept_id")
    demo_ids = F.array(
        F.when(F.col("gender_concept_id") > 0, F.col("gender_concept_id") * 1000 + 1),
        F.when(F.col("year_of_birth").isNotNull(),
               F.floor((F.year("index_date") - F.col("year_of_birth")) / 5).cast("long") * 1000 + 3),
        F.when(F.col("race_concept_id") > 0, F.col("race_concept_id") * 1000 + 4),
        F.when(F.col("ethnicity_concept_id") > 0, F.col("ethnicity_concept_id") * 1000 + 5))
    demo = (c.join(p, "person_id")
            .select("cohort_definition_id", "person_id", F.explode(demo_ids).alias("covariate_id"))
            .filter(F.col("covariate_id").isNotNull()))

    def groups(events: DataFrame, family: int) -> DataFrame:
        # Join first: the join already partitions by person, so the de-duplication
        # after it needs no further shuffle, and only windowed rows are de-duplicated.
        hits = (c.join(events, "person_id")
                .filter((F.col("d") >= F.date_sub("index_date", 365)) & (F.col("d") <= F.col("index_date")))
                .select("cohort_definition_id", "person_id", "concept_id").distinct())
        anc = concept_ancestor.select(F.col("descendant_concept_id").alias("concept_id"),
                                      F.col("ancestor_concept_id").alias("group_id"))
        return (hits.join(anc, "concept_id")
                .join(F.broadcast(excluded.withColumnRenamed("concept_id", "group_id")), "group_id", "left_anti")
                .select("cohort_definition_id", "person_id",
                        (F.col("group_id") * 1000 + family).alias("covariate_id")))

    cond = conditions.select("person_id", F.col("condition_concept_id").alias("concept_id"),
                             F.col("condition_start_date").alias("d"))
    drug = current_drugs.select("person_id", F.col("drug_concept_id").alias("concept_id"),
                                F.col("drug_exposure_start_date").alias("d"))
    out = demo.unionByName(groups(cond, 210)).unionByName(groups(drug, 410)).distinct()
    return out.select("cohort_definition_id", F.col("person_id").alias("subject_id"),
                      F.col("covariate_id").cast("long"), F.lit(1.0).alias("covariate_value"))


def covariate_prevalence(covariates: DataFrame, cohort: DataFrame) -> DataFrame:
    """Persons with each covariate per cohort and their share of the cohort."""
    sizes = cohort.groupBy("cohort_definition_id").agg(
        F.countDistinct("subject_id").alias("n"))
    counts = covariates.groupBy("cohort_definition_id", "covariate_id").agg(
        F.count(F.lit(1)).cast("long").alias("sum_value"))
    return counts.join(F.broadcast(sizes), "cohort_definition_id").select(
        "cohort_definition_id", "covariate_id", "sum_value",
        (F.col("sum_value") / F.col("n")).alias("average_value"))


def value_distributions(values: DataFrame, cohort: DataFrame, covariate_ids: Sequence[int]) -> DataFrame:
    """Distribution of the given continuous features over all members of each cohort, absent values counting as 0.

    ``values`` has (cohort_definition_id, subject_id, covariate_id, covariate_value), at most one row per
    member and feature.  Zeros are never written out: equal values are counted first, and whoever is missing
    from the counts of a feature is added to its zeros.  Meant for features with a bounded number of
    different values, such as ages, scores and day counts.
    """
    sizes = cohort.select("cohort_definition_id", "subject_id").distinct().groupBy("cohort_definition_id").agg(
        F.count("*").alias("person_count"))
    zeros = sizes.select("cohort_definition_id", F.explode(F.array(*[F.lit(i).cast("long") for i in covariate_ids]))
                         .alias("covariate_id"), F.lit(0.0).alias("v"), F.lit(0).alias("n"))
    counts = values.where("covariate_value <> 0").groupBy(
        "cohort_definition_id", "covariate_id", F.col("covariate_value").cast("double").alias("v")).agg(F.count("*").alias("n"))
    keys = ["cohort_definition_id", "covariate_id"]
    nonzero = F.sum("n").over(Window.partitionBy(*keys))
    weighted = (counts.unionByName(zeros).withColumn("nonzero_count", nonzero).join(sizes, "cohort_definition_id")
                .withColumn("n", F.when(F.col("v") == 0, F.col("person_count") - F.col("nonzero_count")).otherwise(F.col("n")))
                .where("n > 0"))
    shares = (0.1, 0.25, 0.5, 0.75, 0.9)
    found = weighted.groupBy(*keys, "person_count", "nonzero_count").agg(
        (F.sum(F.col("v") * F.col("n")) / F.first("person_count")).alias("average_value"),
        F.sum(F.col("v") * F.col("v") * F.col("n")).alias("squares"), F.min("v").alias("min_value"),
        F.percentile("v", F.array(*[F.lit(p) for p in shares]), F.col("n")).alias("q"), F.max("v").alias("max_value"))
    spread = F.col("squares") - F.col("person_count") * F.col("average_value") * F.col("average_value")
    return found.select(
        *keys, "person_count", "nonzero_count", "average_value",
        F.when(F.col("person_count") > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (F.col("person_count") - 1)))
        .alias("standard_deviation"), "min_value",
        *[F.col("q")[i].alias(f"{n}_value") for i, n in enumerate(("p10", "p25", "median", "p75", "p90"))], "max_value")


def age_and_scores(cohort: DataFrame, person: DataFrame, scores: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Age and comorbidity scores of each member at index, as continuous features.

    ``scores`` are the ``risk_scores`` of the cohort.  The stroke score adds points for women and for age.
    """
    members = cohort.join(person.select(F.col("person_id").alias("subject_id"), "gender_concept_id", "year_of_birth"),
                          "subject_id")
    age = F.year("cohort_start_date") - F.col("year_of_birth")
    points = (F.when(F.col("gender_concept_id") == cfg.female_concept_id, 1).otherwise(0)
              + F.when(age >= 75, 2).when(age >= 65, 1).otherwise(0))
    own = members.select("cohort_definition_id", "subject_id", F.inline(F.array(
        F.struct(F.lit(cfg.age_covariate).cast("long").alias("covariate_id"), age.cast("double").alias("covariate_value")),
        F.struct(F.lit(cfg.score_covariates["cha2ds2_vasc"]).cast("long").alias("covariate_id"),
                 points.cast("double").alias("covariate_value")))))
    ids = F.create_map(*[F.lit(x) for pair in cfg.score_covariates.items() for x in pair])
    summed = scores.select("cohort_definition_id", "subject_id", ids[F.col("score_id")].cast("long").alias("covariate_id"),
                           F.col("score_value").alias("covariate_value"))
    return own.unionByName(summed).groupBy("cohort_definition_id", "subject_id", "covariate_id").agg(
        F.sum("covariate_value").alias("covariate_value"))


def risk_scores(cohort: DataFrame, conditions: DataFrame, concept_ancestor: DataFrame,
                categories: DataFrame) -> DataFrame:
    """Comorbidity scores at index as weighted sums over condition categories.

    ``categories`` is a small input table (score_id, category, concept_id,
    weight): a category is present when a condition on or before the index
    day falls under one of its concepts (the concept itself included); each
    present category counts once, with the highest weight that applies.  Conditions are reduced to each person's
    earliest date per concept before meeting the cohort.
    """
    first = conditions.groupBy("person_id", F.col("condition_concept_id").alias("concept_id")).agg(
        F.min("condition_start_date").alias("first_date"))
    c = cohort.select("cohort_definition_id", F.col("subject_id").alias("person_id"),
                      F.col("cohort_start_date").alias("index_date"))
    present = (c.join(first, "person_id").filter(F.col("first_date") <= F.col("index_date"))
               .select("cohort_definition_id", "person_id", "concept_id"))
    anc = concept_ancestor.select(F.col("descendant_concept_id").alias("concept_id"),
                                  F.col("ancestor_concept_id").alias("category_concept_id"))
    cats = categories.select("score_id", "category", F.col("concept_id").alias("category_concept_id"), "weight")
    hits = (present.join(anc, "concept_id").join(F.broadcast(cats), "category_concept_id")
            .groupBy("cohort_definition_id", "person_id", "score_id", "category").agg(F.max("weight").alias("weight")))
    return hits.groupBy("cohort_definition_id", F.col("person_id").alias("subject_id"), "score_id").agg(
        F.sum("weight").cast("double").alias("score_value"))
