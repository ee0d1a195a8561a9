"""Profiles of the whole database: refill gaps, adherence in the first year, fracture incidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlane.functions.stats import quantiles
from cohortlane.operators.cohorts import concept_set_exposures
from cohortlane.operators.intervals import collapse

DAYS_PER_YEAR = 365.25


def refill_gaps(current_drugs: DataFrame, resolved: DataFrame, drug_class: DataFrame) -> DataFrame:
    """Days between the refills of each person and class: (person_id, class_id, gap_days, era_gap_days).

    Prescriptions that start on one day are one refill.  A gap runs from the largest end of all earlier
    refills to the next start and is negative for an early refill; the gaps above the class's allowed
    gap are those at which its drug eras break.
    """
    specs = drug_class.select(F.col("class_id").alias("era_key"), "codeset_id", F.col("era_gap_days").alias("gap"))
    refills = concept_set_exposures(current_drugs, resolved, specs).groupBy(
        "person_id", F.col("era_key").alias("class_id"), F.col("drug_exposure_start_date").alias("start"),
        F.col("gap").alias("era_gap_days")).agg(F.max("end_date").alias("end"))
    earlier = Window.partitionBy("person_id", "class_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (refills.withColumn("gap_days", F.datediff("start", F.max("end").over(earlier)))
            .where("gap_days is not null").select("person_id", "class_id", "gap_days", "era_gap_days"))


def refill_gap_profile(gaps: DataFrame) -> DataFrame:
    """Distribution of ``refill_gaps`` per class, and the share that today's allowed gap bridges."""
    shares = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    # Persons are counted first, so no task holds all persons of a class.
    persons = gaps.select("person_id", "class_id").distinct().groupBy("class_id").agg(F.count("*").alias("person_count"))
    found = gaps.groupBy("class_id", "era_gap_days").agg(
        F.count("*").alias("gap_count"), F.min("gap_days").alias("gap_min"),
        quantiles("gap_days", list(shares.values())).alias("q"), F.max("gap_days").alias("gap_max"),
        F.avg("gap_days").alias("gap_mean"),
        F.avg((F.col("gap_days") <= F.col("era_gap_days")).cast("int")).alias("bridged_share"))
    return found.join(persons, "class_id").select(
        "class_id", "gap_count", "person_count", "gap_min", *[F.col("q")[i].alias(f"gap_{n}") for i, n in enumerate(shares)],
        "gap_max", "gap_mean", "era_gap_days", "bridged_share")


def first_year_adherence(qualifying: DataFrame, periods: DataFrame, days: int = 365) -> DataFrame:
    """Share of the first ``days`` of treatment covered by prescriptions, per new starter and class.

    A starter counts if one observation period holds the ``days`` before the first prescription and the
    ``days`` from it on.  Overlapping supply counts once and is not carried forward.
    """
    first = Window.partitionBy("person_id", "class_id")
    supply = F.least(F.col("days_supply").cast("long") * F.col("days_per_unit"), F.lit(days)).cast("int")
    covered = (qualifying.select("person_id", "class_id", "start_date", supply.alias("supply"))
               .groupBy("person_id", "class_id", "start_date").agg(F.max("supply").alias("supply"))
               .withColumn("index_date", F.min("start_date").over(first))
               .withColumn("from", F.datediff("start_date", "index_date")).where(F.col("from") < days)
               .withColumn("to", F.least(F.col("from") + F.col("supply"), F.lit(days))))
    upto = F.max("to").over(first.orderBy("from").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("to") - F.greatest(F.col("from"), F.coalesce(upto, F.lit(0))), F.lit(0))
    starters = covered.withColumn("new", new).groupBy("person_id", "class_id", "index_date").agg(
        F.sum("new").cast("int").alias("covered_days"))
    whole = (F.datediff("index_date", "period_start") >= days) & (F.datediff("period_end", "index_date") >= days - 1)
    observed = starters.join(periods, "person_id").where(whole).select(*starters.columns).distinct()
    return observed.withColumn("adherence", F.col("covered_days") / F.lit(float(days)))


def fracture_incidence(person: DataFrame, periods: DataFrame, fractures: DataFrame, outcomes: list[int],
                       washout: int = 365) -> DataFrame:
    """First fractures per 1,000 person-years by outcome, calendar year, gender and ten years of age.

    ``fractures`` has (person_id, outcome_id, event_date).  A day is at risk when its observation period
    also holds the ``washout`` days before it and the person's first fracture is not past.  Days at risk are
    found once per person and year; an outcome only cuts them off at its first fracture.
    """
    people = person.where("year_of_birth is not null").select("person_id", "gender_concept_id", "year_of_birth")
    at_risk = periods.select("person_id", F.date_add("period_start", washout).alias("s"), F.col("period_end").alias("e"))
    year = F.explode(F.sequence(F.year("s"), F.year("e")))
    years = (collapse(at_risk.where("s <= e"), ["person_id"], "s", "e").select("person_id", "s", "e", year.alias("calendar_year"))
             .groupBy("person_id", "calendar_year").agg(F.collect_list(F.struct(
                 F.greatest("s", F.make_date("calendar_year", F.lit(1), F.lit(1))).alias("s"),
                 F.least("e", F.make_date("calendar_year", F.lit(12), F.lit(31))).alias("e"))).alias("stretches")))
    first = fractures.groupBy("person_id", "outcome_id").agg(F.min("event_date").alias("day")).groupBy("person_id").agg(
        F.map_from_entries(F.collect_list(F.struct("outcome_id", "day"))).alias("first_days"))
    outcome = F.explode(F.array(*[F.lit(o).cast("long") for o in outcomes])).alias("outcome_id")
    end = F.coalesce("day", F.lit("9999-12-31").cast("date"))
    days = F.aggregate("stretches", F.lit(0), lambda total, x: total + F.greatest(
        F.datediff(F.least(x["e"], end), x["s"]) + 1, F.lit(0)))
    inside = F.exists("stretches", lambda x: F.col("day").between(x["s"], x["e"]))
    rows = (years.join(people, "person_id").join(first, "person_id", "left").select("*", outcome)
            .withColumn("day", F.try_element_at("first_days", F.col("outcome_id")))
            .select("outcome_id", "calendar_year", "gender_concept_id",
                    (F.floor((F.col("calendar_year") - F.col("year_of_birth")) / 10) * 10).cast("int").alias("age_group"),
                    days.alias("days"), F.coalesce(inside, F.lit(False)).alias("inside")).where("days > 0"))
    return rows.groupBy("outcome_id", "calendar_year", "gender_concept_id", "age_group").agg(
        F.count("*").alias("persons"), F.sum("days").cast("long").alias("person_days"),
        F.count_if("inside").alias("fractures")).withColumn(
        "rate", 1000 * F.col("fractures") / (F.col("person_days") / DAYS_PER_YEAR))
