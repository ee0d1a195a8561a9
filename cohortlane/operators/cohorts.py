"""Cohort construction: entry events, inclusion rules, exits and cohort tables.

A cohort is a table of closed intervals ``(cohort_definition_id, subject_id,
cohort_start_date, cohort_end_date)``.  Every step here joins or aggregates on
``person_id`` (plus small broadcast concept sets and settings), so one hash
partitioning by person carries through the whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlane.config import StudyConfig
from cohortlane.functions.frames import first_per_group
from cohortlane.functions.masks import bit_of
from cohortlane.operators.intervals import as_of, build_eras, collapse, count_between, rank_by_day

COHORT_COLUMNS = ["cohort_definition_id", "subject_id", "cohort_start_date", "cohort_end_date"]


# --------------------------------------------------------------------------- events

def valid_periods(observation_period: DataFrame) -> DataFrame:
    """Observation periods that do not end before they start."""
    return (observation_period
            .filter(F.col("observation_period_start_date") <= F.col("observation_period_end_date"))
            .select("person_id",
                    F.col("observation_period_start_date").alias("period_start"),
                    F.col("observation_period_end_date").alias("period_end")))


def attach_period(events: DataFrame, periods: DataFrame, date_col: str,
                  id_cols: Sequence[str]) -> DataFrame:
    """Keep events whose date lies in an observation period and attach that period.

    When several periods contain the date, the one with the latest end, then
    the earliest start, is taken.  A person has a handful of periods, so the
    join on person multiplies rows by at most that handful before the pick.
    """
    joined = events.join(periods, "person_id").filter(
        (F.col("period_start") <= F.col(date_col)) & (F.col(date_col) <= F.col("period_end")))
    w = Window.partitionBy("person_id", *id_cols).orderBy(F.col("period_end").desc(),
                                                          F.col("period_start"))
    return joined.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def condition_events(condition_occurrence: DataFrame, members: DataFrame) -> DataFrame:
    """Condition rows whose concept is in a resolved set: (codeset_id, person, id, date).

    ``members`` is a small broadcast ``(codeset_id, concept_id)`` table.
    """
    return (condition_occurrence
            .select("condition_occurrence_id", "person_id",
                    F.col("condition_concept_id").alias("concept_id"),
                    F.col("condition_start_date").alias("event_date"))
            .join(F.broadcast(members), "concept_id")
            .drop("concept_id"))


def qualifying_prescriptions(current_drugs: DataFrame, drug_regimen: DataFrame) -> DataFrame:
    """Current prescriptions of a regimen drug meeting its minimum supply.

    A null supply fails.  A missing end becomes start + 1 day.  The regimen
    table is a fixed settings table (one row per clinical drug) and is
    broadcast, so the heavy concepts of the prescription table never cause a
    skewed shuffle.
    """
    return (current_drugs
            .join(F.broadcast(drug_regimen), "drug_concept_id")
            .filter(F.col("days_supply") >= F.col("min_days_supply"))
            .select("drug_exposure_id", "person_id", "class_id", "drug_concept_id",
                    F.col("drug_exposure_start_date").alias("start_date"),
                    F.coalesce("drug_exposure_end_date",
                               F.date_add("drug_exposure_start_date", 1)).alias("end_date"),
                    "days_supply", "days_per_unit"))


def prescription_ledger(current_drugs: DataFrame, drug_regimen: DataFrame,
                        drug_class: DataFrame) -> DataFrame:
    """Every qualifying prescription under its class's ledger cohort id; end kept as recorded."""
    ledger_ids = drug_class.select("class_id", "ledger_cohort_id")
    return (current_drugs
            .join(F.broadcast(drug_regimen), "drug_concept_id")
            .filter(F.col("days_supply") >= F.col("min_days_supply"))
            .join(F.broadcast(ledger_ids), "class_id")
            .select(F.col("ledger_cohort_id").alias("cohort_definition_id"),
                    F.col("person_id").alias("subject_id"), "drug_exposure_id", "drug_concept_id",
                    F.col("drug_exposure_start_date").alias("cohort_start_date"),
                    F.col("drug_exposure_end_date").alias("cohort_end_date"),
                    "days_supply", F.col("days_per_unit").alias("duration")))


def exposure_end(start: str = "drug_exposure_start_date", end: str = "drug_exposure_end_date",
                 supply: str = "days_supply"):
    """Recorded end if present and not before start, else start + supply when positive, else start + 1."""
    return (F.when(F.col(end).isNotNull() & (F.col(end) >= F.col(start)), F.col(end))
            .when(F.col(supply) > 0, F.date_add(F.col(start), F.col(supply)))
            .otherwise(F.date_add(F.col(start), 1)))


# --------------------------------------------------------------------------- eras

def concept_set_exposures(current_drugs: DataFrame, resolved: DataFrame,
                          era_specs: DataFrame) -> DataFrame:
    """Prescriptions matching each era spec's concept set by drug or source concept, any supply.

    ``era_specs`` is a small settings table ``(era_key, codeset_id, gap)``.
    Each concept maps to the list of era keys it belongs to; both concepts of a
    prescription are looked up by broadcast joins and the union of their keys
    exploded, so a prescription matching by both concepts appears once per key
    without a shuffle.
    """
    keys_by_concept = (resolved.join(F.broadcast(era_specs), "codeset_id")
                       .groupBy("concept_id").agg(F.collect_set("era_key").alias("k")))
    by_drug = keys_by_concept.withColumnRenamed("concept_id", "drug_concept_id") \
        .withColumnRenamed("k", "_k1")
    by_source = keys_by_concept.withColumnRenamed("concept_id", "drug_source_concept_id") \
        .withColumnRenamed("k", "_k2")
    empty = F.array().cast("array<long>")
    matched = (current_drugs
               .join(F.broadcast(by_drug), "drug_concept_id", "left")
               .join(F.broadcast(by_source), "drug_source_concept_id", "left")
               .filter(F.col("_k1").isNotNull() | F.col("_k2").isNotNull())
               .select("drug_exposure_id", "person_id", "drug_exposure_start_date",
                       exposure_end().alias("end_date"),
                       F.explode(F.array_union(F.coalesce("_k1", empty),
                                               F.coalesce("_k2", empty))).alias("era_key")))
    return matched.join(F.broadcast(era_specs.select("era_key", "gap")), "era_key")


def concept_set_eras(current_drugs: DataFrame, resolved: DataFrame,
                     era_specs: DataFrame) -> DataFrame:
    """Eras per (person, era_key) of the prescriptions in each spec's set, with its gap."""
    exp = concept_set_exposures(current_drugs, resolved, era_specs)
    return build_eras(exp, ["person_id", "era_key"], "drug_exposure_start_date", "end_date",
                      "gap", salt_on=["drug_exposure_id"])


def drug_eras(current_drugs: DataFrame, resolved: DataFrame, drug_class: DataFrame) -> DataFrame:
    """Eras of each bone-drug class per person, using the class's set and gap."""
    specs = drug_class.select(F.col("class_id").alias("era_key"), "codeset_id",
                              F.col("era_gap_days").alias("gap"))
    return (concept_set_eras(current_drugs, resolved, specs)
            .withColumnRenamed("era_key", "class_id")
            .select("person_id", "class_id", "era_start", "era_end", "exposure_count"))


def exits_by_era(points: DataFrame, eras: DataFrame, key: str, date_col: str) -> DataFrame:
    """Add to points of (person_id, ``key``, date, period_end) the end of the era containing the date, and
    the exit: the earlier of that end and the period's.

    Points are unique.  Eras of one key are disjoint, so the containing era is the last one starting on or
    before the date, provided it has not ended; without one the period end is the exit.
    """
    found = as_of(points, eras, ["person_id", key], date_col, "era_start", ["era_end"], carry=["period_end"])
    return (found.withColumn("era_end", F.when(F.col("era_end") >= F.col(date_col), F.col("era_end")))
            .withColumn("exit_date", F.least("era_end", "period_end")))


def first_events(periods: DataFrame, events: DataFrame) -> DataFrame:
    """Per observation period, the first event of each concept set on or after its start.

    ``events`` has (person_id, codeset_id, event_date).  Returns (person_id, period_start, first_dates),
    the dates in a map by concept set.  A set has an event between period start and some later day exactly
    if its date here is not after that day, so such rules need no further look at the events.  Events are
    reduced to the days of each person first, which bounds a person's rows by the calendar.
    """
    days = events.groupBy("person_id").agg(F.collect_set(F.struct("codeset_id", "event_date")).alias("days"))
    within = (periods.select("person_id", "period_start").join(days, "person_id")
              .select("person_id", "period_start", F.inline("days"))
              .filter(F.col("event_date") >= F.col("period_start"))
              .groupBy("person_id", "period_start", "codeset_id").agg(F.min("event_date").alias("first_date")))
    return within.groupBy("person_id", "period_start").agg(
        F.map_from_entries(F.collect_list(F.struct("codeset_id", "first_date"))).alias("first_dates"))


def seen_by(day: str, codeset) -> Column:
    """Whether a set of ``first_events`` has an event from period start to ``day``, inclusive."""
    return F.coalesce(F.try_element_at("first_dates", codeset) <= F.col(day), F.lit(False))


# --------------------------------------------------------------------------- target cohorts

def incident_diagnosis(conditions: DataFrame, person: DataFrame, diagnosis_members: DataFrame,
                       cfg: StudyConfig) -> DataFrame:
    """First-ever diagnosis per person, kept for women of the minimum age in the study years.

    The first diagnosis is chosen before any filter, so a person whose first
    diagnosis fails is absent even if a later one would pass.
    """
    diag = condition_events(conditions, diagnosis_members.select("codeset_id", "concept_id"))
    first = first_per_group(diag, ["person_id"], ["event_date", "condition_occurrence_id"],
                            ["event_date", "condition_occurrence_id"])
    people = person.select("person_id", "gender_concept_id", "year_of_birth")
    age = (F.year("event_date") - F.col("year_of_birth")).cast("int")
    return (first.join(people, "person_id")
            .filter((F.col("gender_concept_id") == cfg.female_concept_id)
                    & (age >= cfg.min_age)
                    & F.col("event_date").between(F.lit(cfg.study_start), F.lit(cfg.study_end)))
            .select("person_id", "condition_occurrence_id",
                    F.col("event_date").alias("diagnosis_date"), age.alias("age")))


def target_cohort(incident: DataFrame, periods: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Cohort 1: incident diagnoses inside an observation period, followed to its end."""
    inside = attach_period(incident, periods, "diagnosis_date", [])
    return inside.select(F.lit(cfg.target_cohort_id).cast("long").alias("cohort_definition_id"),
                         F.col("person_id").alias("subject_id"),
                         F.col("diagnosis_date").alias("cohort_start_date"),
                         F.col("period_end").alias("cohort_end_date"))


def yearly_cohorts(target: DataFrame, cfg: StudyConfig) -> DataFrame:
    """One sub-cohort per calendar year of entry: id = first id + (year - first year)."""
    cid = F.lit(cfg.first_yearly_cohort_id) + F.year("cohort_start_date") - F.lit(cfg.study_start.year)
    return target.select(cid.cast("long").alias("cohort_definition_id"), "subject_id",
                         "cohort_start_date", "cohort_end_date")


# --------------------------------------------------------------------------- treatment eras

def observed_entries(qualifying: DataFrame, periods: DataFrame) -> DataFrame:
    """Qualifying prescriptions starting inside an observation period, with that period."""
    return attach_period(qualifying.select("drug_exposure_id", "person_id", "class_id", "start_date"),
                         periods, "start_date", ["drug_exposure_id"]).select(
        "drug_exposure_id", "person_id", "class_id", "start_date", "period_start", "period_end")


def observed_entry_events(entries: DataFrame) -> DataFrame:
    """Observed entries numbered per person and class by (start date, prescription id)."""
    ranked = rank_by_day(entries, ["person_id", "class_id"], "start_date", [F.col("drug_exposure_id")], "ordinal")
    return ranked.select(
        "drug_exposure_id", "person_id", "class_id", "start_date", "period_start", "period_end",
        "ordinal")


def index_window_counts(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Per entry: events of the same person from its period start to its start day, inclusive.

    ``events`` has (person_id, event_date); every row counts.  Counted with two
    running counts over the per-person day timeline, so no entry is paired
    with the person's whole event history.
    """
    counts = count_between(entries.select("person_id", "period_start", "start_date"),
                           events.select("person_id", "event_date"), ["person_id"],
                           "period_start", "start_date", "event_date", out="diagnosis_count")
    return entries.join(counts, ["person_id", "period_start", "start_date"], "left") \
        .withColumn("diagnosis_count", F.coalesce("diagnosis_count", F.lit(0)).cast("long"))


def daily_exits(qualifying: DataFrame, periods: DataFrame, diagnoses: DataFrame, eras: DataFrame,
                diagnosis_codeset: int) -> DataFrame:
    """Per person, class and day with an observed entry after a diagnosis: the exit of that entry.

    Entries of one day share period, era and exit, so they are one row here.  The exit is the end of the
    era containing the day, capped at the period end, which is also the exit when no era contains the day.
    """
    days = qualifying.select("person_id", "class_id", "start_date").distinct()
    observed = (attach_period(days, periods, "start_date", ["class_id", "start_date"])
                .join(first_events(periods, diagnoses), ["person_id", "period_start"])
                .filter(seen_by("start_date", F.lit(diagnosis_codeset).cast("long"))))
    return exits_by_era(observed, eras, "class_id", "start_date")


def continuous_exposure_exit(qualifying: DataFrame, exits: DataFrame) -> DataFrame:
    """Each entry event with a prior diagnosis and its exit (``daily_exits``)."""
    return qualifying.join(exits, ["person_id", "class_id", "start_date"]).select(
        "drug_exposure_id", "person_id", "class_id", "start_date", "era_end", "exit_date")


def treatment_era_cohorts(exits: DataFrame) -> DataFrame:
    """Cohorts per class: entry intervals [start, exit] collapsed per person (pad 0)."""
    rows = exits.select(F.col("class_id").alias("cohort_definition_id"),
                        F.col("person_id").alias("subject_id"),
                        F.col("start_date").alias("cohort_start_date"),
                        F.col("exit_date").alias("cohort_end_date"))
    return collapse(rows, ["cohort_definition_id", "subject_id"], "cohort_start_date",
                    "cohort_end_date").select(*COHORT_COLUMNS)


# --------------------------------------------------------------------------- new users

def rule_masks(candidates: DataFrame, first_dates: DataFrame, diagnosis_codeset: int,
               fracture_codeset: int) -> DataFrame:
    """Evaluate the three new-user rules for candidate index events.

    ``candidates`` has (cohort_definition_id, person_id, drug_exposure_id,
    index_date, period_start, other_codeset).  In the window from period start
    to index day inclusive: rule 0 needs an eligible diagnosis, rule 1 no
    fracture, rule 2 no prescription from the cohort's other-drug set.
    ``first_dates`` are the ``first_events`` of these sets.  Bit i of
    ``inclusion_mask`` is set when rule i passes.
    """
    def seen(codeset):
        return seen_by("index_date", F.lit(codeset).cast("long") if isinstance(codeset, int) else codeset)
    mask = (F.when(seen(diagnosis_codeset), 1).otherwise(0)
            + F.when(seen(fracture_codeset), 0).otherwise(2)
            + F.when(seen(F.col("other_codeset")), 0).otherwise(4))
    return (candidates.join(first_dates, ["person_id", "period_start"], "left")
            .withColumn("inclusion_mask", mask.cast("int")).drop("first_dates"))


def new_user_candidates(entry_events: DataFrame, specs: DataFrame) -> DataFrame:
    """Observed entry events of each new-user cohort's classes.

    ``specs`` is a small settings table (cohort_definition_id, class_id, other_codeset).
    """
    return (entry_events.join(F.broadcast(specs), "class_id")
            .select("cohort_definition_id", "person_id", "drug_exposure_id",
                    F.col("start_date").alias("index_date"), "period_start", "period_end",
                    "other_codeset"))


def first_candidates(candidates: DataFrame) -> DataFrame:
    """Each person's earliest candidate per cohort by (index date, prescription id)."""
    return first_per_group(candidates, ["cohort_definition_id", "person_id"],
                           ["index_date", "drug_exposure_id"],
                           ["drug_exposure_id", "index_date", "period_start", "period_end",
                            "other_codeset"])


def best_events(masked: DataFrame) -> DataFrame:
    """Per cohort and person: most rules passed, then smaller mask, earlier start, smaller id."""
    rules = F.bit_count("inclusion_mask").cast("int")
    scored = masked.withColumn("rules_passed", rules).withColumn("_neg", -F.col("rules_passed"))
    best = first_per_group(scored, ["cohort_definition_id", "person_id"],
                           ["_neg", "inclusion_mask", "index_date", "drug_exposure_id"],
                           ["drug_exposure_id", "index_date", "inclusion_mask", "rules_passed"])
    return best.select("cohort_definition_id", "person_id", "drug_exposure_id", "index_date",
                       "inclusion_mask", "rules_passed")


def new_user_cohorts(masks: DataFrame, eras: DataFrame, full_mask: int = 7) -> DataFrame:
    """Persons passing every rule, from index to the end of the era containing it.

    ``eras`` are built per cohort (era_key = cohort id) from its own set and
    gap; the exit is capped at the index's period end, which is the exit when
    no era contains the index day.
    """
    passed = masks.filter(F.col("inclusion_mask") == full_mask)
    exits = exits_by_era(passed, eras.withColumnRenamed("era_key", "cohort_definition_id"),
                         "cohort_definition_id", "index_date")
    return exits.select("cohort_definition_id", F.col("person_id").alias("subject_id"),
                        F.col("index_date").alias("cohort_start_date"), F.col("exit_date").alias("cohort_end_date"))


def inclusion_statistics(masks: DataFrame, rule_count: int = 3) -> DataFrame:
    """Per cohort and rule: passing rows, rows failing only that rule, base and final counts."""
    full = (1 << rule_count) - 1
    rules = F.explode(F.sequence(F.lit(0), F.lit(rule_count - 1))).alias("rule_id")
    per_rule = masks.select("cohort_definition_id", "inclusion_mask", rules)
    bit = bit_of("rule_id")
    stats = per_rule.groupBy("cohort_definition_id", "rule_id").agg(
        F.count_if((F.col("inclusion_mask").bitwiseAND(bit)) != 0).alias("pass_count"),
        F.count_if(F.col("inclusion_mask") == (F.lit(full) - bit)).alias("gain_count"),
        F.count(F.lit(1)).alias("base_count"),
        F.count_if(F.col("inclusion_mask") == full).alias("final_count"))
    return stats.select("cohort_definition_id", F.col("rule_id").cast("int"),
                        *[F.col(c).cast("long") for c in
                          ["pass_count", "gain_count", "base_count", "final_count"]])


def mask_counts(modes: Sequence[DataFrame]) -> DataFrame:
    """Events per cohort, mode (place in ``modes``) and inclusion mask: all that rule reports need."""
    return reduce(DataFrame.unionByName, [
        masks.groupBy("cohort_definition_id", "inclusion_mask").agg(F.count("*").alias("n")).select(
            "cohort_definition_id", F.lit(mode).alias("mode"), "inclusion_mask", "n") for mode, masks in enumerate(modes)])


def rule_combinations(counts: DataFrame, cohorts: DataFrame, modes: int, rule_count: int = 3) -> DataFrame:
    """Events that pass exactly, and at least, the rules of every possible mask, from ``mask_counts``.

    Every cohort of ``cohorts`` has all masks in every mode, with 0 where no event fits.
    """
    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    wanted = (cohorts.select("cohort_definition_id", every(modes).alias("mode"))
              .select("*", every(1 << rule_count).alias("rule_mask")))
    passed, rules = F.col("inclusion_mask"), F.col("rule_mask")

    def total(fits):
        return F.coalesce(F.sum(F.when(fits, F.col("n"))), F.lit(0))
    return (wanted.join(counts, ["cohort_definition_id", "mode"], "left").groupBy("cohort_definition_id", "mode", "rule_mask")
            .agg(total(passed == rules).alias("exact_count"),
                 total(passed.bitwiseAND(rules) == rules).alias("at_least_count")))


def rule_attrition(combinations: DataFrame, rule_count: int = 3) -> tuple[DataFrame, DataFrame]:
    """From ``rule_combinations``: passing and gain count per rule, and base and final count, per cohort and mode.

    A rule's gain are the events that fail it alone, which would be won without it.
    """
    full, keys = (1 << rule_count) - 1, ["cohort_definition_id", "mode"]
    rules = combinations.select("*", F.explode(F.sequence(F.lit(0), F.lit(rule_count - 1))).alias("rule_id"))
    bit, mask = bit_of("rule_id"), F.col("rule_mask")
    per_rule = rules.groupBy(*keys, "rule_id").agg(
        F.max(F.when(mask == bit, F.col("at_least_count"))).alias("pass_count"),
        F.max(F.when(mask == F.lit(full) - bit, F.col("exact_count"))).alias("gain_count"))
    totals = combinations.groupBy(*keys).agg(F.max(F.when(mask == 0, F.col("at_least_count"))).alias("base_count"),
                                             F.max(F.when(mask == full, F.col("exact_count"))).alias("final_count"))
    return per_rule, totals


# --------------------------------------------------------------------------- outcomes

def fracture_outcome_cohorts(conditions: DataFrame, resolved: DataFrame, periods: DataFrame,
                             outcome_specs: DataFrame, follow_days: int) -> DataFrame:
    """Outcome cohorts: each event inside a period, followed ``follow_days`` (capped), collapsed.

    ``outcome_specs`` is a small settings table (cohort_definition_id, codeset_id).
    """
    members = resolved.join(F.broadcast(outcome_specs), "codeset_id") \
        .select("cohort_definition_id", "concept_id")
    events = (conditions.select("condition_occurrence_id", "person_id",
                                F.col("condition_concept_id").alias("concept_id"),
                                F.col("condition_start_date").alias("event_date"))
              .join(F.broadcast(members), "concept_id"))
    inside = attach_period(events, periods, "event_date",
                           ["cohort_definition_id", "condition_occurrence_id"])
    rows = inside.select("cohort_definition_id", F.col("person_id").alias("subject_id"),
                         F.col("event_date").alias("cohort_start_date"),
                         F.least(F.date_add("event_date", follow_days), F.col("period_end"))
                         .alias("cohort_end_date"), "condition_occurrence_id")
    return collapse(rows, ["cohort_definition_id", "subject_id"], "cohort_start_date",
                    "cohort_end_date", salt_on=["condition_occurrence_id"]).select(*COHORT_COLUMNS)


def negative_control_cohorts(negative_control: DataFrame, conditions: DataFrame,
                             procedures: DataFrame, concept_ancestor: DataFrame) -> DataFrame:
    """One zero-length row per condition or procedure record under each control concept.

    No deduplication and no observation-period check.  The concept-to-control
    map comes from the fixed-size vocabulary closure restricted to the control
    concepts and is broadcast.
    """
    roots = negative_control.select(F.col("outcome_concept_id").alias("ancestor_concept_id")).distinct()
    under = (concept_ancestor.join(F.broadcast(roots), "ancestor_concept_id")
             .select(F.col("ancestor_concept_id").alias("cohort_definition_id"),
                     F.col("descendant_concept_id").alias("concept_id")))
    cond = (conditions.select("person_id", F.col("condition_concept_id").alias("concept_id"),
                              F.col("condition_start_date").alias("d"))
            .join(F.broadcast(under), "concept_id"))
    proc = (procedures.select("person_id", F.col("procedure_concept_id").alias("concept_id"),
                              F.col("procedure_date").alias("d"))
            .join(F.broadcast(under), "concept_id"))
    return cond.unionByName(proc).select("cohort_definition_id",
                                         F.col("person_id").alias("subject_id"),
                                         F.col("d").alias("cohort_start_date"),
                                         F.col("d").alias("cohort_end_date"))


def cohort_counts(cohorts: DataFrame, names: DataFrame) -> DataFrame:
    """Rows and distinct persons per cohort id, with a readable name where one is known.

    The distinct count is exact: persons are first reduced per (cohort,
    person) by a mergeable aggregate, then counted per cohort.
    """
    per_person = cohorts.groupBy("cohort_definition_id", "subject_id").agg(
        F.count(F.lit(1)).alias("rows"))
    counts = per_person.groupBy("cohort_definition_id").agg(
        F.sum("rows").cast("long").alias("cohort_entries"),
        F.count(F.lit(1)).cast("long").alias("cohort_subjects"))
    return counts.join(F.broadcast(names), "cohort_definition_id", "left").select(
        "cohort_definition_id", "cohort_entries", "cohort_subjects", "cohort_name")
