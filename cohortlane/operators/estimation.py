"""Comparative estimation: comparison grid, study populations, propensity scores, adjustment
and the Cox outcome model.

Every table carries (target_cohort_id, comparator_cohort_id[, outcome_id]) as
keys, so all comparisons and outcomes run as one job.  The grid itself is a
small settings-derived table and is broadcast; patient-level tables are joined
on person.  Python runs only where no Spark built-in exists, and then on
bounded groups: Cox and calibration fits see per-day counts, matching sees one
score block.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlane.functions.shipping import ship_by_value

from cohortlane.config import StudyConfig
from cohortlane.functions.frames import numbered, split_ids
from cohortlane.functions.stats import Z_975, exact_quantiles
from cohortlane.operators.propensity import PAIR
from cohortlane.session import bounded_broadcast, materialize

MODEL = PAIR + ["outcome_id"]


# --------------------------------------------------------------------------- settings

def settings_ingest(comparison: DataFrame) -> DataFrame:
    """Comparison settings with their ';'-separated id lists as long arrays."""
    return comparison.select(
        *PAIR,
        split_ids(F.col("outcome_cohort_ids")).alias("outcome_ids"),
        split_ids(F.col("excluded_covariate_concept_ids")).alias("excluded_concept_ids"),
        split_ids(F.col("included_covariate_concept_ids")).alias("included_concept_ids"))


def control_catalog(negative_control: DataFrame, positive_controls: DataFrame | None = None) -> DataFrame:
    """Control outcomes per comparison with their true effect size.

    Negative controls have no effect, so theirs is 1.  ``positive_controls``
    (comparison, ``outcome_id``, ``outcome_name``, ``true_effect_size``) may add
    outcomes of a known other size; those are what interval calibration needs.
    """
    negative = (negative_control.groupBy(*PAIR, F.col("outcome_concept_id").alias("outcome_id"))
                .agg(F.min(F.trim("outcome_name")).alias("outcome_name"))
                .withColumn("true_effect_size", F.lit(1.0)))
    if positive_controls is None:
        return negative
    added = positive_controls.select(*negative.columns).dropDuplicates(MODEL)
    return negative.unionByName(added.join(negative, MODEL, "left_anti"))


def known_effects(positive_control: DataFrame) -> DataFrame:
    """Positive controls with a usable effect, in the form the control catalogue takes."""
    return (positive_control.filter(F.col("true_effect_size") > 0)
            .select(*MODEL, F.lit(None).cast("string").alias("outcome_name"), "true_effect_size"))


def comparison_grid(settings: DataFrame, catalog: DataFrame, analysis_id: int = 1) -> DataFrame:
    """Every comparison crossed with its outcomes of interest and its negative controls."""
    interest = settings.select(*PAIR, F.explode("outcome_ids").alias("outcome_id"),
                               F.lit(True).alias("outcome_of_interest"),
                               F.lit(None).cast("double").alias("true_effect_size"))
    controls = (catalog.join(settings.select(*PAIR), PAIR, "left_semi")
                .join(interest.select(*PAIR, "outcome_id"), MODEL, "left_anti")
                .select(*PAIR, "outcome_id", F.lit(False).alias("outcome_of_interest"),
                        "true_effect_size"))
    lists = settings.select(*PAIR, "excluded_concept_ids", "included_concept_ids")
    return (interest.dropDuplicates(MODEL).unionByName(controls).join(lists, PAIR)
            .select(F.lit(analysis_id).cast("int").alias("analysis_id"), *PAIR, "outcome_id",
                    "outcome_of_interest", "true_effect_size", "excluded_concept_ids",
                    "included_concept_ids"))


# --------------------------------------------------------------------------- populations

def comparison_persons(pairs: DataFrame, new_users: DataFrame) -> DataFrame:
    """Persons of each comparison's two arms, those in both arms removed.

    Returns (target, comparator, subject_id, treatment, index_date, end_date, arm_cohort_id).
    """
    p = F.broadcast(pairs.select(*PAIR).distinct())
    nu = new_users.select("cohort_definition_id", "subject_id", "cohort_start_date", "cohort_end_date")
    target = p.join(nu, p.target_cohort_id == nu.cohort_definition_id).select(
        *PAIR, "subject_id", F.lit(1).alias("treatment"), "cohort_start_date", "cohort_end_date",
        "cohort_definition_id")
    comp = p.join(nu, p.comparator_cohort_id == nu.cohort_definition_id).select(
        *PAIR, "subject_id", F.lit(0).alias("treatment"), "cohort_start_date", "cohort_end_date",
        "cohort_definition_id")
    both = target.unionByName(comp)
    w = Window.partitionBy(*PAIR, "subject_id")
    return (both.withColumn("_arms", F.count(F.lit(1)).over(w)).filter("_arms = 1")
            .select(*PAIR, "subject_id", F.col("treatment").cast("int"),
                    F.col("cohort_start_date").alias("index_date"),
                    F.col("cohort_end_date").alias("end_date"),
                    F.col("cohort_definition_id").alias("arm_cohort_id")))


def outcome_events(outcome_cohorts: DataFrame) -> DataFrame:
    """Outcome events as (outcome_id, person_id, event_date, n), counted per day."""
    return (outcome_cohorts.groupBy(F.col("cohort_definition_id").alias("outcome_id"),
                                    F.col("subject_id").alias("person_id"),
                                    F.col("cohort_start_date").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("n")))


def outcome_stats(persons: DataFrame, grid: DataFrame, events: DataFrame) -> DataFrame:
    """Per (comparison, outcome, person) with any event: prior events, events at risk, first one."""
    g = F.broadcast(grid.select(*MODEL))
    p = persons.select(*PAIR, F.col("subject_id").alias("person_id"), "index_date", "end_date")
    joined = events.join(p, "person_id").join(g, MODEL)
    at_risk = (F.col("event_date") > F.col("index_date")) & (F.col("event_date") <= F.col("end_date"))
    return joined.groupBy(*MODEL, F.col("person_id").alias("subject_id")).agg(
        F.max(F.col("event_date") < F.col("index_date")).alias("prior"),
        F.sum(F.when(at_risk, F.col("n")).otherwise(0)).alias("outcome_count"),
        F.min(F.when(at_risk, F.col("event_date"))).alias("first_event"))


def study_population(persons: DataFrame, grid: DataFrame, stats: DataFrame) -> DataFrame:
    """Analysable persons per comparison and outcome, on-treatment risk window from index + 1.

    Persons with an outcome before index or without a day at risk are removed;
    survival time runs to the first event in the window, else to its end.
    """
    g = bounded_broadcast(grid.select(*MODEL))
    base = persons.filter(F.col("end_date") > F.col("index_date")).join(g, PAIR)
    joined = base.join(stats, MODEL + ["subject_id"], "left").filter(~F.coalesce("prior", F.lit(False)))
    tar = F.datediff("end_date", "index_date")
    surv = F.coalesce(F.datediff("first_event", "index_date"), tar)
    return joined.select(*MODEL, "subject_id", "treatment", "index_date",
                         tar.cast("int").alias("time_at_risk"),
                         F.coalesce("outcome_count", F.lit(0)).cast("long").alias("outcome_count"),
                         surv.cast("int").alias("survival_time"))


def model_day_counts(persons: DataFrame, grid: DataFrame, stats: DataFrame,
                     strata: DataFrame | None = None) -> DataFrame:
    """Per (model, arm[, stratum], day): persons whose survival time is that day, those with an
    event, and the sums of their time at risk (and scores, with strata).

    The study population has a row per person and outcome, which is large: a
    person belongs to every outcome model of its comparison.  Most persons have
    no event for most outcomes, and then their row is the same for every
    model.  So the counts start from comparison-level counts of eligible
    persons by time at risk (copied to each model of the comparison, a bounded
    number of rows per model), then persons with outcome events for a model
    are taken out and, unless the event came before index, put back with their
    own survival time.  Work grows with persons plus events, not with persons
    times outcomes.
    """
    extra = ["stratum_id"] if strata is not None else []
    p = (persons.filter(F.col("end_date") > F.col("index_date"))
         .withColumn("tar", F.datediff("end_date", "index_date"))
         .select(*PAIR, "subject_id", "treatment", "index_date", "tar"))
    if strata is not None:
        p = p.join(strata.select(*PAIR, "subject_id", "stratum_id", "propensity_score"), PAIR + ["subject_id"])
    else:
        p = p.withColumn("propensity_score", F.lit(0.0))
    keys = ["treatment", *extra, "time"]
    base = (p.groupBy(*PAIR, "treatment", *extra, F.col("tar").alias("time"))
            .agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("d"),
                 F.sum("tar").alias("tar_sum"), F.sum("propensity_score").alias("ps_sum"))
            .join(bounded_broadcast(grid.select(*MODEL)), PAIR))
    s = stats.join(p, PAIR + ["subject_id"])
    removed = s.select(*MODEL, "treatment", *extra, F.col("tar").alias("time"),
                       F.lit(-1).cast("long").alias("n"), F.lit(0).cast("long").alias("d"),
                       (-F.col("tar")).cast("long").alias("tar_sum"),
                       (-F.col("propensity_score")).alias("ps_sum"))
    added = s.filter(~F.col("prior")).select(
        *MODEL, "treatment", *extra,
        F.coalesce(F.datediff("first_event", "index_date"), F.col("tar")).alias("time"),
        F.lit(1).cast("long").alias("n"),
        F.when(F.col("outcome_count") > 0, 1).otherwise(0).cast("long").alias("d"),
        F.col("tar").cast("long").alias("tar_sum"), F.col("propensity_score").alias("ps_sum"))
    cols = [*MODEL, *keys, "n", "d", "tar_sum", "ps_sum"]
    out = (base.select(*cols).unionByName(removed.select(*cols)).unionByName(added.select(*cols))
           .groupBy(*MODEL, *keys).agg(F.sum("n").cast("long").alias("n"), F.sum("d").cast("long").alias("d"),
                                       F.sum("tar_sum").cast("long").alias("tar_sum"),
                                       F.sum("ps_sum").alias("ps_sum"))
           .filter(F.col("n") != 0))
    out = out.withColumn("time", F.col("time").cast("int"))
    return out if strata is not None else out.drop("ps_sum")


def day_counts(population: DataFrame) -> DataFrame:
    """Per (model, arm, day) counts straight from study-population rows."""
    return population.groupBy(*MODEL, "treatment", F.col("survival_time").cast("int").alias("time")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome_count") > 0).cast("long").alias("d"),
        F.sum("time_at_risk").cast("long").alias("tar_sum"))


def attrition(persons: DataFrame, new_users: DataFrame, grid: DataFrame, stats: DataFrame,
              per_day: DataFrame, minimum: int) -> DataFrame:
    """Persons left per arm after each population step, small counts suppressed."""
    from cohortlane.functions.suppression import suppress
    arms = F.array(F.struct(F.col("target_cohort_id").alias("exposure_id"), F.lit(1).alias("treatment")),
                   F.struct(F.col("comparator_cohort_id").alias("exposure_id"), F.lit(0).alias("treatment")))
    keys = grid.select(*MODEL, F.explode(arms).alias("a")).select(*MODEL, "a.exposure_id", "a.treatment")
    nu = new_users.groupBy(F.col("cohort_definition_id").alias("exposure_id")).agg(
        F.count(F.lit(1)).alias("s1"))
    s2 = persons.groupBy(*PAIR, "treatment").agg(F.count(F.lit(1)).alias("s2"))
    prior = (stats.filter("prior").join(persons.select(*PAIR, "subject_id", "treatment"),
                                        PAIR + ["subject_id"])
             .groupBy(*MODEL, "treatment").agg(F.count(F.lit(1)).alias("n_prior")))
    s4 = per_day.groupBy(*MODEL, "treatment").agg(F.sum("n").alias("s4"))
    wide = (keys.join(nu, "exposure_id", "left").join(s2, PAIR + ["treatment"], "left")
            .join(prior, MODEL + ["treatment"], "left").join(s4, MODEL + ["treatment"], "left")
            .select(*MODEL, "exposure_id",
                    F.coalesce("s1", F.lit(0)).alias("c1"), F.coalesce("s2", F.lit(0)).alias("c2"),
                    (F.coalesce("s2", F.lit(0)) - F.coalesce("n_prior", F.lit(0))).alias("c3"),
                    F.coalesce("s4", F.lit(0)).alias("c4")))
    labels = ((1, "New users", "c1"), (2, "Not in both cohorts", "c2"), (3, "No prior outcome", "c3"),
              (4, "At least one day at risk", "c4"))
    steps = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(d).alias("d"), F.col(c).cast("long").alias("n"))
                      for k, d, c in labels])
    return wide.select(*MODEL, "exposure_id", F.explode(steps).alias("s")).select(
        *MODEL, "exposure_id", F.col("s.k").cast("int").alias("sequence_number"),
        F.col("s.d").alias("description"),
        suppress(F.col("s.n").cast("long"), minimum).alias("subjects"))


# --------------------------------------------------------------------------- propensity

def ranked_coefficients(coefs: DataFrame, concept: DataFrame) -> DataFrame:
    """Non-zero coefficients by descending absolute size, named by their concept."""
    names = concept.select((F.col("concept_id")).alias("_cid"), "concept_name")
    w = Window.partitionBy(*PAIR).orderBy(F.abs("coefficient").desc(), F.col("covariate_id"))
    named = (coefs.filter(F.col("coefficient") != 0)
             .withColumn("_cid", F.floor(F.col("covariate_id") / 1000).cast("long"))
             .join(F.broadcast(names), "_cid", "left")
             .withColumn("covariate_name", F.when(F.col("covariate_id") == 0, F.lit("intercept"))
                         .otherwise(F.col("concept_name"))))
    return named.select(*PAIR, "covariate_id", "covariate_name", "coefficient",
                        F.row_number().over(w).cast("int").alias("rank"))


def stratify(scores: DataFrame, n_strata: int = 5) -> DataFrame:
    """Strata by the comparison's score quantiles: 1 + number of cut points below the score."""
    probs = [k / n_strata for k in range(1, n_strata)]
    cuts = exact_quantiles(scores, PAIR, "propensity_score", probs, out="_cuts")
    below = F.aggregate(F.col("_cuts"), F.lit(0), lambda acc, x: acc + F.when(x < F.col("propensity_score"), 1)
                        .otherwise(0))
    return (scores.join(F.broadcast(cuts), PAIR)
            .select(*PAIR, "subject_id", "treatment", "propensity_score",
                    (F.lit(1) + below).cast("long").alias("stratum_id")))


def trim_by_score(scores: DataFrame, fraction: float = 0.05) -> DataFrame:
    """Drop persons below the comparison's ``fraction`` or above its 1 - ``fraction`` score quantile."""
    b = exact_quantiles(scores, PAIR, "propensity_score", [fraction, 1 - fraction], out="_b")
    return (scores.join(F.broadcast(b), PAIR)
            .filter((F.col("propensity_score") >= F.col("_b")[0])
                    & (F.col("propensity_score") <= F.col("_b")[1])).drop("_b"))


# --------------------------------------------------------------------------- matching

def _matching_pass(left: DataFrame, cell, side, nearness) -> DataFrame:
    """Match, within each ``cell``, the n-th person of one ``side`` with the n-th of the other by
    ``nearness``, where one is a target, the other a comparator and the caliper allows it.

    Returns all rows with ``stratum_id``, the target's id, or null for those not matched.
    """
    place = PAIR + ["_cell", "_place"]
    ranked = numbered(left.withColumns({"_cell": cell, "_side": side, "_near": nearness}), [*PAIR, "_cell", "_side"],
                      ["_near", "subject_id", "_slot"], "_place")
    pairs = ranked.groupBy(*place).agg(
        F.max(F.when(F.col("treatment") == 1, F.col("subject_id"))).alias("_target"),
        ((F.countDistinct("treatment") == 2)
         & (F.max("_logit") - F.min("_logit") <= F.max("_caliper"))).alias("_fits"))
    return materialize(ranked.join(pairs, place).select(
        *left.columns, F.when(F.col("_fits"), F.col("_target")).alias("stratum_id")))


def _match_all(left: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched rows with ``stratum_id``, rows left over); no target and comparator left over are within
    the caliper of each other.

    Scores are cut into cells one caliper wide.  Anyone in a cell may be matched with anyone else there,
    so after the first pass a cell holds targets only or comparators only.  Whoever is still within the
    caliper of the other arm then sits in the next cell: every second border between cells is settled at
    once, from the border outwards, then the borders between.
    """
    # Without any spread all scores of a comparison are equal and share one cell.
    scaled = F.coalesce(F.try_divide(F.col("_logit"), F.col("_caliper")), F.lit(0.0))
    cell = F.floor(scaled)
    passes = [(cell, F.col("treatment"), scaled)]
    for shift in (0, 1):
        passes.append((F.floor((cell + shift) / 2), F.pmod(cell + shift, F.lit(2)).cast("int"),
                       F.abs(scaled - cell - F.pmod(cell + shift + 1, F.lit(2)))))
    matched = None
    for how in passes:
        tried = _matching_pass(left, *how)
        found = tried.where(F.col("stratum_id").isNotNull())
        matched = found if matched is None else matched.unionByName(found)
        left = tried.where(F.col("stratum_id").isNull()).drop("stratum_id")
    return matched, left


def match_on_score(scores: DataFrame, caliper_sd: float = 0.2, max_ratio: int = 1) -> DataFrame:
    """Match each target with up to ``max_ratio`` comparators on the logit score, without replacement.

    The caliper is ``caliper_sd`` standard deviations of the logit score.  Targets first get one
    comparator each; those that did then share out the comparators left over.  No comparator stays
    unmatched within the caliper of a target that has room.  Matches depend on the scores and ids alone,
    not on how rows are stored.  Each output row is a matched person; a set shares its ``stratum_id``,
    the target's id.
    """
    logit = F.log(F.col("propensity_score") / (F.lit(1.0) - F.col("propensity_score")))
    people = scores.select(*PAIR, "subject_id", "treatment", "propensity_score", logit.alias("_logit"),
                           F.lit(1).alias("_slot"))
    sd = people.groupBy(*PAIR).agg((F.coalesce(F.stddev_samp("_logit"), F.lit(0.0)) * caliper_sd).alias("_caliper"))
    matched, left = _match_all(materialize(people.join(F.broadcast(sd), PAIR)))  # one row per comparison
    if max_ratio > 1:
        room = (matched.where(F.col("treatment") == 1).drop("stratum_id", "_slot")
                .withColumn("_slot", F.explode(F.sequence(F.lit(2), F.lit(max_ratio)))))
        more, _ = _match_all(left.where(F.col("treatment") == 0).unionByName(room))
        matched = matched.unionByName(more.where(F.col("treatment") == 0))
    return matched.select(*PAIR, "subject_id", "treatment", "propensity_score", "stratum_id")


# --------------------------------------------------------------------------- outcome model

COX_SCHEMA = ("target_cohort_id long, comparator_cohort_id long, outcome_id long, log_rr double, "
              "se_log_rr double, p double")


def _risk_sets(n1, n0, d1, d0):
    """Per event day, from persons leaving and events by arm and day: persons at risk in either arm, all
    events and the target's.  Days on which only one arm is at risk say nothing about the ratio."""
    r1 = np.cumsum(n1[::-1])[::-1]  # at risk: persons whose time is >= t
    r0 = np.cumsum(n0[::-1])[::-1]
    d = d1 + d0
    keep = (d > 0) & (r1 > 0) & (r0 > 0)
    return np.stack([r1[keep], r0[keep], d[keep], d1[keep]])


def risk_sets_of(per_day: pd.DataFrame) -> np.ndarray:
    """Risk sets of persons compared with each other, from their counts (time, treatment, n, d)."""
    wide = per_day.pivot_table(index="time", columns="treatment", values=["n", "d"], aggfunc="sum",
                               fill_value=0).sort_index()

    def arr(v, arm):
        return wide[v][arm].to_numpy(float) if arm in wide[v] else np.zeros(len(wide))
    return _risk_sets(arr("n", 1), arr("n", 0), arr("d", 1), arr("d", 0))


def cox_beta(sets):
    """(beta, se) of the Breslow partial likelihood for one binary regressor, or None if it has no
    single finite maximum.  ``sets`` are the risk sets of one or more strata."""
    r1, r0, d, d1 = sets
    if d1.sum() == 0 or (d - d1).sum() == 0:
        return None
    beta = 0.0
    for _ in range(100):
        e = math.exp(beta)
        p = r1 * e / (r1 * e + r0)
        score = float(np.sum(d1 - d * p))
        info = float(np.sum(d * p * (1 - p)))
        if info <= 0 or not np.isfinite(info):
            return None
        step = max(min(score / info, 5.0), -5.0)
        beta += step
        if abs(step) < 1e-9:
            e = math.exp(beta)
            p = r1 * e / (r1 * e + r0)
            info = float(np.sum(d * p * (1 - p)))
            if abs(beta) > 20 or info <= 0:
                return None
            return beta, 1.0 / math.sqrt(info)
    return None


def _cox_fitter(keys: list[str], stratum: str | None = None):
    """Per group of per-day counts (time, treatment, n, d): log hazard ratio, SE and Wald p.  With
    ``stratum`` persons are compared only within the same value of that column."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = {k: pdf[k].iloc[0] for k in keys}
        out.update({"log_rr": None, "se_log_rr": None, "p": None})
        parts = [part for _, part in pdf.groupby(stratum)] if stratum else [pdf]
        fit = cox_beta(np.concatenate([risk_sets_of(part) for part in parts], axis=1))
        if fit is not None:
            beta, se = fit
            out.update({"log_rr": beta, "se_log_rr": se,
                        "p": math.erfc(abs(beta / se) / math.sqrt(2.0))})
        return pd.DataFrame([out])
    return run


def cox_outcome_model(per_day: DataFrame) -> DataFrame:
    """Unadjusted hazard ratio of target vs comparator per comparison and outcome, with arm counts.

    Reads per-(model, arm, day) counts (``model_day_counts``), so a model's
    fit sees at most two rows per follow-up day however many persons it covers.
    """
    return _with_counts(per_day, per_day.select(*MODEL, "treatment", "time", "n", "d").groupBy(*MODEL)
                        .applyInPandas(_cox_fitter(MODEL), COX_SCHEMA))


def stratified_outcome_model(per_day: DataFrame, per_day_strata: DataFrame) -> DataFrame:
    """Hazard ratio of target vs comparator per comparison and outcome, adjusted by propensity stratum.

    At each event a person is compared only with persons at risk in the same stratum.
    ``per_day_strata`` holds the counts of ``per_day`` by ``stratum_id``.
    """
    return _with_counts(per_day, per_day_strata.select(*MODEL, "stratum_id", "treatment", "time", "n", "d")
                        .groupBy(*MODEL).applyInPandas(_cox_fitter(MODEL, "stratum_id"), COX_SCHEMA))


def _with_counts(per_day: DataFrame, fits: DataFrame) -> DataFrame:
    """Ratios with intervals from fitted log ratios, beside the arms' persons, days and events."""
    t, c = F.col("treatment") == 1, F.col("treatment") == 0

    def arm_sum(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("long")
    counts = per_day.groupBy(*MODEL).agg(
        arm_sum(t, "n").alias("target_subjects"), arm_sum(c, "n").alias("comparator_subjects"),
        arm_sum(t, "tar_sum").alias("target_days"), arm_sum(c, "tar_sum").alias("comparator_days"),
        arm_sum(t, "d").alias("target_outcomes"), arm_sum(c, "d").alias("comparator_outcomes"))
    b, se = F.col("log_rr"), F.col("se_log_rr")
    return counts.join(fits, MODEL, "left").select(
        *MODEL, F.exp(b).alias("rr"), F.exp(b - F.lit(Z_975) * se).alias("ci95_lb"),
        F.exp(b + F.lit(Z_975) * se).alias("ci95_ub"), "p", "log_rr", "se_log_rr",
        "target_subjects", "comparator_subjects", "target_days", "comparator_days",
        "target_outcomes", "comparator_outcomes")


def complete_grid(model_rows: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per grid row: models with no population get zero counts and null estimates."""
    keys = grid.select(*MODEL)
    out = keys.join(model_rows, MODEL, "left")
    zero_cols = ["target_subjects", "comparator_subjects", "target_days", "comparator_days",
                 "target_outcomes", "comparator_outcomes"]
    return out.select(*[F.coalesce(c, F.lit(0)).cast("long").alias(c) if c in zero_cols else F.col(c)
                        for c in model_rows.columns])


def age_subgroup(population: DataFrame, person: DataFrame, min_age: int = 75) -> DataFrame:
    """Subgroup level per comparison person: 1 when aged ``min_age`` or more at index, else 0."""
    p = person.select(F.col("person_id").alias("subject_id"), "year_of_birth")
    return (population.select(*PAIR, "subject_id", "index_date").distinct().join(p, "subject_id")
            .select(*PAIR, "subject_id",
                    F.when(F.year("index_date") - F.col("year_of_birth") >= min_age, 1).otherwise(0)
                    .cast("int").alias("level")))


SUBGROUP_SCHEMA = ("target_cohort_id long, comparator_cohort_id long, outcome_id long, level int, "
                   "log_rr double, se_log_rr double, p double")


def subgroup_interactions(population: DataFrame, levels: DataFrame | None, subgroup: str) -> DataFrame:
    """Ratio of hazard ratios between subgroup levels 1 and 0, per comparison and outcome.

    ``population`` has a row per person and outcome, and ``levels`` each person's level.  Large populations
    come as their counts by day instead (``model_day_counts`` with the level as ``stratum_id``), without
    ``levels``.  Each level gets its own Cox fit on per-day counts; the interaction is
    exp(b1 - b0) with SE sqrt(se1^2 + se0^2) and a two-sided normal p-value.
    """
    if levels is None:
        per_day = population.select(*MODEL, F.col("stratum_id").cast("int").alias("level"), "treatment", "time", "n", "d")
    else:
        per_day = population.join(levels, PAIR + ["subject_id"]).groupBy(
            *MODEL, "level", "treatment", F.col("survival_time").alias("time")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome_count") > 0).alias("d"))
    fits = per_day.groupBy(*MODEL, "level").applyInPandas(_cox_fitter(MODEL + ["level"]), SUBGROUP_SCHEMA)
    counts = per_day.groupBy(*MODEL).agg(
        *[F.sum(F.when((F.col("level") == lv) & (F.col("treatment") == arm), F.col("n")).otherwise(0)).cast("long").alias(name)
          for lv, arm, name in ((1, 1, "target_subgroup_subjects"), (1, 0, "comparator_subgroup_subjects"),
                                (0, 1, "target_other_subjects"), (0, 0, "comparator_other_subjects"))])
    f1 = fits.filter("level = 1").select(*MODEL, F.col("log_rr").alias("b1"), F.col("se_log_rr").alias("s1"))
    f0 = fits.filter("level = 0").select(*MODEL, F.col("log_rr").alias("b0"), F.col("se_log_rr").alias("s0"))
    d = F.col("b1") - F.col("b0")
    se = F.sqrt(F.col("s1") * F.col("s1") + F.col("s0") * F.col("s0"))
    z = d / se
    return (counts.join(f1, MODEL, "left").join(f0, MODEL, "left")
            .select(*MODEL, F.lit(subgroup).alias("subgroup"),
                    F.exp(d).alias("rrr"), F.exp(d - F.lit(Z_975) * se).alias("ci95_lb"),
                    F.exp(d + F.lit(Z_975) * se).alias("ci95_ub"),
                    (F.lit(2.0) * F.least(_normal_cdf(z), F.lit(1.0) - _normal_cdf(z))).alias("p"),
                    d.alias("log_rrr"), se.alias("se_log_rrr"),
                    "target_subgroup_subjects", "comparator_subgroup_subjects",
                    "target_other_subjects", "comparator_other_subjects"))


def _normal_cdf(x):
    """Standard normal CDF as a column expression (Abramowitz-Stegun 7.1.26 erf, |error| < 1.5e-7)."""
    z = x / F.lit(math.sqrt(2.0))
    a = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * a)
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (
        F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    erf_abs = F.lit(1.0) - poly * F.exp(-a * a)
    erf = F.when(z >= 0, erf_abs).otherwise(-erf_abs)
    return F.lit(0.5) * (F.lit(1.0) + erf)



# --------------------------------------------------------------------------- balance

def covariate_balance(strata: DataFrame, persons: DataFrame, covariates: DataFrame) -> DataFrame:
    """Arm means and standardised differences before and after stratification, per covariate.

    Absent covariates count as 0.  After adjustment each stratum with both
    arms is weighted by its number of targets.
    """
    pop = strata.join(persons.select(*PAIR, "subject_id", "arm_cohort_id"), PAIR + ["subject_id"])
    cov = covariates.select(F.col("cohort_definition_id").alias("arm_cohort_id"), "subject_id",
                            "covariate_id")
    sizes = pop.groupBy(*PAIR, "stratum_id").agg(F.count_if(F.col("treatment") == 1).alias("nt"),
                                                  F.count_if(F.col("treatment") == 0).alias("nc"))
    arm_n = pop.groupBy(*PAIR).agg(F.count_if(F.col("treatment") == 1).alias("n1"),
                                   F.count_if(F.col("treatment") == 0).alias("n0"))
    shared = sizes.filter((F.col("nt") > 0) & (F.col("nc") > 0))
    wt = shared.groupBy(*PAIR).agg(F.sum("nt").alias("wsum"))
    hits = pop.join(cov, ["arm_cohort_id", "subject_id"])
    per_stratum = hits.groupBy(*PAIR, "covariate_id", "stratum_id").agg(
        F.count_if(F.col("treatment") == 1).alias("h1"), F.count_if(F.col("treatment") == 0).alias("h0"))
    after = (per_stratum.join(F.broadcast(shared), PAIR + ["stratum_id"])
             .groupBy(*PAIR, "covariate_id").agg(
                 F.sum(F.col("nt") * F.col("h1") / F.col("nt")).alias("a1"),
                 F.sum(F.col("nt") * F.col("h0") / F.col("nc")).alias("a0")))
    before = per_stratum.groupBy(*PAIR, "covariate_id").agg(F.sum("h1").alias("b1"), F.sum("h0").alias("b0"))

    def sd(m1, m0):
        den = F.sqrt((m1 * (F.lit(1.0) - m1) + m0 * (F.lit(1.0) - m0)) / F.lit(2.0))
        return F.when(den > 0, (m1 - m0) / den)
    m1b = F.try_divide(F.col("b1"), F.col("n1"))
    m0b = F.try_divide(F.col("b0"), F.col("n0"))
    m1a = F.coalesce(F.col("a1"), F.lit(0.0)) / F.col("wsum")
    m0a = F.coalesce(F.col("a0"), F.lit(0.0)) / F.col("wsum")
    return (before.join(F.broadcast(arm_n), PAIR).join(after, PAIR + ["covariate_id"], "left")
            .join(F.broadcast(wt), PAIR, "left")
            .select(*PAIR, "covariate_id",
                    m1b.alias("mean_before_target"), m0b.alias("mean_before_comparator"),
                    sd(m1b, m0b).alias("std_diff_before"),
                    m1a.alias("mean_after_target"), m0a.alias("mean_after_comparator"),
                    sd(m1a, m0a).alias("std_diff_after")))


# --------------------------------------------------------------------------- preference score

def preference_density(scores: DataFrame, bins: int = 4096, points: int = 100) -> DataFrame:
    """Gaussian kernel density of the preference score per arm on ``points`` grid points.

    Scores are first counted into ``bins`` equal bins of [0, 1] per arm, so
    the kernel sum runs over at most bins x points rows per arm whatever the
    population size.  Bandwidth: 0.9 min(sd, IQR / 1.34) n^-0.2.
    """
    share = scores.groupBy(*PAIR).agg(F.avg("treatment").alias("_t"),
                                      (F.max("propensity_score") - F.min("propensity_score")).alias("_range"))
    s = (scores.join(F.broadcast(share), PAIR).filter(F.col("_range") > 0)
         .withColumn("_x", F.log(F.col("propensity_score") / (1 - F.col("propensity_score")))
                     - F.log(F.col("_t") / (1 - F.col("_t"))))
         .withColumn("pref", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_x")))))
    bw = s.groupBy(*PAIR, "treatment").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("pref").alias("sd")) \
        .join(exact_quantiles(s, PAIR + ["treatment"], "pref", [0.25, 0.75]), PAIR + ["treatment"])
    bw = bw.select(*PAIR, "treatment", "n", (F.lit(0.9) * F.least(
        F.col("sd"), F.when((F.col("q")[1] - F.col("q")[0]) > 0, (F.col("q")[1] - F.col("q")[0]) / 1.34)
        .otherwise(F.col("sd"))) * F.pow(F.col("n"), -0.2)).alias("h"))
    binned = s.groupBy(*PAIR, "treatment",
                       F.least(F.floor(F.col("pref") * bins), F.lit(bins - 1)).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"))
    centre = (F.col("_b") + 0.5) / bins
    k = F.exp(-0.5 * F.pow((F.col("preference_score") - centre) / F.col("h"), 2)) / F.lit(math.sqrt(2 * math.pi))
    return (binned.join(F.broadcast(bw), PAIR + ["treatment"]).filter(F.col("h") > 0)
            .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("preference_score", F.col("_k") / F.lit(float(points - 1)))
            .groupBy(*PAIR, "treatment", "preference_score")
            .agg((F.sum(F.col("_c") * k) / F.first("n") / F.first("h")).alias("density"))
            .select(*PAIR, F.col("treatment").cast("int"), "preference_score", "density"))


def exposure_date_ranges(persons: DataFrame) -> DataFrame:
    """First and last index dates per arm and per comparison (last = smaller of the arms' last)."""
    t, c = F.col("treatment") == 1, F.col("treatment") == 0
    r = persons.groupBy(*PAIR).agg(
        F.min(F.when(t, F.col("index_date"))).alias("target_min_date"),
        F.max(F.when(t, F.col("index_date"))).alias("target_max_date"),
        F.min(F.when(c, F.col("index_date"))).alias("comparator_min_date"),
        F.max(F.when(c, F.col("index_date"))).alias("comparator_max_date"))
    return r.select(*PAIR, "target_min_date", "target_max_date", "comparator_min_date",
                    "comparator_max_date",
                    F.least("target_min_date", "comparator_min_date").alias("comparison_min_date"),
                    F.least("target_max_date", "comparator_max_date").alias("comparison_max_date"))


def follow_up_distribution(per_day: DataFrame, grid: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Quantiles of survival time per arm, one row per grid row, nulls for an empty arm.

    Computed from per-day counts, each day weighted by its number of persons.
    """
    names = ["min", "p10", "p25", "median", "p75", "p90", "max"]
    q = per_day.filter(F.col("n") > 0).groupBy(*MODEL, "treatment").agg(
        F.percentile(F.col("time").cast("double"), F.array(*[F.lit(float(p)) for p in probs]),
                     F.col("n")).alias("q"))
    out = grid.select(*MODEL)
    for arm, label in ((1, "target"), (0, "comparator")):
        a = q.filter(F.col("treatment") == arm).select(
            *MODEL, *[F.col("q")[i].alias(f"{label}_{n}_days") for i, n in enumerate(names)])
        out = out.join(a, MODEL, "left")
    return out


def approx_follow_up_quantiles(per_day: DataFrame) -> DataFrame:
    """Follow-up quantiles per arm as values of the data (nearest rank), from per-day counts.

    A model's distribution is its per-day counts (at most one row per day),
    so the rank of every quantile is found by one running count instead of a
    sort of all persons; the ranks are exact, well inside any sketch error.
    """
    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    names = ["p10_days", "p25_days", "median_days", "p75_days", "p90_days"]
    keys = MODEL + ["treatment"]
    w = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    c = (per_day.filter(F.col("n") > 0)
         .withColumn("_cum", F.sum("n").over(w)).withColumn("_tot", F.sum("n").over(total)))
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.lit(p) * F.col("_tot")), F.col("time"))).cast("int").alias(n)
            for p, n in zip(probs, names)]
    return c.groupBy(*keys).agg(*aggs).select(*MODEL, F.col("treatment").cast("int"), *names)

ship_by_value(sys.modules[__name__])
