"""Survival curves: Kaplan-Meier per arm, stratum-weighted curves and the aligned table.

Curves are built from per-(model, arm, day) counts with running sums over the
follow-up days, so a window partition holds at most one row per distinct
follow-up day of one model and arm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlane.functions.stats import Z_975
from cohortlane.session import bounded_broadcast, materialize

PAIR = ["target_cohort_id", "comparator_cohort_id"]
MODEL = PAIR + ["outcome_id"]


def _curve(per_day: DataFrame, keys: list[str], n: str, d: str) -> DataFrame:
    """Product-limit curve from per-day persons leaving (``n``) and events (``d``), weighted or not.

    Adds at_risk (persons with time >= t), the survival and the running
    Greenwood-type sum; keeps days with events.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_risk = per_day.withColumn("_risk", F.sum(n).over(w)).filter(F.col(d) > 0)
    up = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frac = F.col(d) / F.col("_risk")
    zero = F.max(F.when(F.col(d) >= F.col("_risk"), 1).otherwise(0)).over(up)
    log_s = F.sum(F.when(F.col(d) < F.col("_risk"), F.log1p(-frac)).otherwise(F.lit(0.0))).over(up)
    return (with_risk.withColumn("_zero", zero)
            .withColumn("survival", F.when(F.col("_zero") == 1, F.lit(0.0)).otherwise(F.exp(log_s))))


def kaplan_meier(per_day: DataFrame) -> DataFrame:
    """Unadjusted survival per comparison, outcome and arm at each event day, log-scale bounds.

    ``per_day`` holds (model, treatment, time, n, d): persons whose survival
    time is ``time`` and how many of them had the event.
    """
    keys = MODEL + ["treatment"]
    c = _curve(per_day.select(*keys, "time", "n", F.col("d").alias("events")), keys, "n", "events")
    up = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gw = F.sum(F.try_divide(F.col("events"), F.col("_risk") * (F.col("_risk") - F.col("events")))).over(up)
    c = c.withColumn("_v", gw)
    s, se = F.col("survival"), F.sqrt(F.col("_v"))
    ok = (s > 0) & F.col("_v").isNotNull()
    return c.select(*MODEL, F.col("treatment").cast("int"), F.col("time").cast("int"),
                    F.col("_risk").cast("long").alias("at_risk"), F.col("events").cast("long"),
                    s.alias("survival"),
                    F.when(ok, s * F.exp(-F.lit(Z_975) * se)).alias("lower"),
                    F.when(ok, F.least(F.lit(1.0), s * F.exp(F.lit(Z_975) * se))).alias("upper"))


def stratum_weights(per_day_strata: DataFrame) -> DataFrame:
    """Weights per (model, stratum) for stratum-adjusted curves; targets always weigh 1.

    From per-(model, arm, stratum, day) counts with score sums.  If no stratum
    has two targets (matched pairs), the comparator weight is p / (1 - p) with
    p the stratum's mean score; otherwise n_target / n_comparator of the
    stratum, and strata lacking an arm are dropped.  A model with a stratum
    mean above 0.99999 or without a stratum holding both arms gets no weights
    (no curve).
    """
    st = per_day_strata.groupBy(*MODEL, "stratum_id").agg(
        F.sum(F.when(F.col("treatment") == 1, F.col("n")).otherwise(0)).alias("nt"),
        F.sum(F.when(F.col("treatment") == 0, F.col("n")).otherwise(0)).alias("nc"),
        (F.sum("ps_sum") / F.sum("n")).alias("ps"))
    mode = st.groupBy(*MODEL).agg((F.max("nt") <= 1).alias("_pairs"), F.max("ps").alias("_maxps"),
                                  F.count_if((F.col("nt") > 0) & (F.col("nc") > 0)).alias("_shared"))
    st = st.join(mode, MODEL)
    weight = F.when(F.col("_pairs"), F.col("ps") / (1 - F.col("ps"))).otherwise(
        F.try_divide(F.col("nt").cast("double"), F.col("nc").cast("double")))
    return (st.filter(~(F.col("_pairs") & (F.col("_maxps") > 0.99999)) & (F.col("_shared") > 0))
            .filter(F.col("_pairs") | ((F.col("nt") > 0) & (F.col("nc") > 0)))
            .select(*MODEL, "stratum_id", weight.alias("w")))


def adjusted_kaplan_meier(per_day_strata: DataFrame, weights: DataFrame) -> DataFrame:
    """Stratum-weighted survival per arm; ``weights`` apply to comparators, targets weigh 1."""
    j = per_day_strata.join(weights, MODEL + ["stratum_id"])
    w = F.when(F.col("treatment") == 1, F.lit(1.0)).otherwise(F.col("w"))
    per_day = j.groupBy(*MODEL, "treatment", "time").agg(
        F.sum(F.col("n") * w).alias("wn"), F.sum(F.col("n") * w * w).alias("wn2"),
        F.sum(F.col("d") * w).alias("wd"))
    return weighted_curve(per_day).drop("weighted_at_risk", "weighted_events")


def weighted_curve(per_day: DataFrame) -> DataFrame:
    """Weighted survival per arm with the Xie-Liu variance and power-transformed bounds.

    ``per_day`` has the weights (``wn``) and squared weights (``wn2``) of persons leaving and the
    weights of events (``wd``) by model, arm and day.  The variance is S^2 times the running sum of
    d_w / (M (Y_w - d_w)), with Y_w and d_w the weighted numbers at risk and of events and M the
    effective number at risk (Y_w^2 / sum of squared weights at risk); with unit weights it is
    Greenwood's formula.
    """
    keys = MODEL + ["treatment"]
    down = Window.partitionBy(*keys).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_day = per_day.withColumn("_risk2", F.sum("wn2").over(down))
    c = _curve(per_day, keys, "wn", "wd")
    up = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    eff_n = F.col("_risk") * F.col("_risk") / F.col("_risk2")
    term = F.try_divide(F.col("wd"), eff_n * (F.col("_risk") - F.col("wd")))
    c = c.withColumn("_v", F.col("survival") * F.col("survival") * F.sum(term).over(up))
    s = F.col("survival")
    ok = (s > 0) & (s < 1) & F.col("_v").isNotNull()

    def bound(z):
        return F.pow(s, F.exp(F.lit(z) / F.log(s) * F.sqrt(F.col("_v")) / s))
    return c.select(*MODEL, F.col("treatment").cast("int"), F.col("time").cast("int"),
                    F.col("_risk").alias("weighted_at_risk"), F.col("wd").alias("weighted_events"),
                    s.alias("survival"),
                    F.when(s > 0.9999, s).when(ok, bound(-Z_975)).alias("lower"),
                    F.when(ok, bound(Z_975)).alias("upper"))


def matched_day_counts(matched: DataFrame, persons: DataFrame, grid: DataFrame, stats: DataFrame) -> DataFrame:
    """Weights of matched persons leaving and having events, per model, arm and day.

    A pair counts for an outcome when both persons have a day at risk and neither had the outcome before
    index.  Targets weigh 1, comparators p / (1 - p) with p the pair's mean propensity score; a model with
    a p above 0.99999 has no rows.  Most pairs have no event of most outcomes, so the sums start from one
    count per comparison, and pairs with events are taken out and put back per outcome.  Weights are
    summed as decimals, which makes taking out exact.
    """
    pair = PAIR + ["stratum_id"]
    at_risk = F.datediff("end_date", "index_date")
    members = matched.join(persons.select(*PAIR, "subject_id", "index_date", at_risk.alias("tar")),
                           PAIR + ["subject_id"])
    mean = members.groupBy(*pair).agg(F.avg("propensity_score").alias("_p"), F.min("tar").alias("_least"))
    p = F.col("_p")
    weight = F.when(F.col("treatment") == 1, F.lit(1.0)).otherwise(F.try_divide(p, 1 - p))
    members = materialize(members.join(mean.filter("_least > 0"), pair).select(
        *pair, "subject_id", "treatment", "index_date", "tar", (p > 0.99999).cast("int").alias("extreme"),
        F.when(p <= 0.99999, weight).otherwise(0.0).alias("w")))

    touched = stats.join(members.select(*pair, "subject_id"), PAIR + ["subject_id"]).groupBy(
        *MODEL, "stratum_id").agg(F.max("prior").alias("_prior"))
    own = stats.select(*MODEL, "subject_id", "first_event")
    again = touched.join(members, pair).join(own, MODEL + ["subject_id"], "left")

    def sums(rows: DataFrame, keys: list[str], time, sign: int, event) -> DataFrame:
        def total(value):
            return F.sum((value * sign).cast("decimal(28,15)"))
        w = F.col("w")
        return rows.groupBy(*keys, "treatment", time.cast("int").alias("time")).agg(
            total(w).alias("wn"), total(w * w).alias("wn2"), total(F.when(event, w).otherwise(0.0)).alias("wd"),
            F.sum(F.lit(sign)).alias("n"), F.sum(F.col("extreme") * sign).alias("extreme"))
    none, left = F.lit(False), F.col("tar")
    event = F.col("first_event").isNotNull()
    parts = [sums(members, PAIR, left, 1, none).join(bounded_broadcast(grid.select(*MODEL)), PAIR),
             sums(again, MODEL, left, -1, none),
             sums(again.filter(~F.col("_prior")), MODEL,
                  F.coalesce(F.datediff("first_event", "index_date"), left), 1, event)]
    per_day = reduce(DataFrame.unionByName, parts).groupBy(*MODEL, "treatment", "time").agg(
        *[F.sum(c).alias(c) for c in ("wn", "wn2", "wd", "n", "extreme")]).filter("n > 0")
    extreme = F.sum("extreme").over(Window.partitionBy(*MODEL))
    return per_day.withColumn("_extreme", extreme).filter("_extreme = 0").select(
        *MODEL, "treatment", "time", *[F.col(c).cast("double") for c in ("wn", "wn2", "wd")])


def survival_table(curves: DataFrame, per_day: DataFrame) -> DataFrame:
    """Both arms on one time axis up to the 90th percentile of follow-up, with at-risk counts.

    Times are 0, the event days up to the cutoff and the multiples of the step
    (50, 100 or 250 days by cutoff); values carry forward from the last event
    day (1 before the first), are rounded half-even to 4 decimals, and a row
    equal to the previous one is dropped unless it falls on a step.
    """
    cut = per_day.filter(F.col("n") > 0).groupBy(*MODEL).agg(
        F.percentile(F.col("time").cast("double"), F.lit(0.9), F.col("n")).alias("cutoff"))
    cut = cut.withColumn("step", F.when(F.col("cutoff") <= 300, 50).when(F.col("cutoff") <= 600, 100)
                         .otherwise(250))
    ticks = cut.select(*MODEL, F.explode(F.sequence(F.lit(0), F.floor(F.col("cutoff") / F.col("step"))
                                                    .cast("int"))).alias("k"), "step") \
        .select(*MODEL, (F.col("k") * F.col("step")).alias("time"))
    ev = (curves.join(cut, MODEL).filter(F.col("time") <= F.col("cutoff")).select(*MODEL, "time"))
    times = ticks.unionByName(ev).distinct().join(cut, MODEL)
    arms = []
    for arm, label in ((1, "target"), (0, "comparator")):
        c = curves.filter(F.col("treatment") == arm).select(
            *MODEL, "time", F.struct("survival", "lower", "upper").alias(label))
        arms.append((label, c))
    t = times
    for label, c in arms:
        t = t.join(c, MODEL + ["time"], "left")
    w = Window.partitionBy(*MODEL).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for label in ("target", "comparator"):
        at_event = F.last(F.col(label), ignorenulls=True).over(w)  # bounds may be null there
        for part in ("survival", "lower", "upper"):
            value = F.when(at_event.isNull(), F.lit(1.0)).otherwise(at_event[part])
            cols.append(F.bround(value, 4).alias(f"{label}_{part}"))
    t = t.select(*MODEL, "time", "step", *cols)
    on_step = (F.col("time") % F.col("step")) == 0
    steps = t.filter(on_step).select(*MODEL, F.col("time").alias("tick")).distinct()
    risk = (per_day.select(*MODEL, "treatment", "time", "n").join(steps, MODEL)
            .filter(F.col("time") >= F.col("tick"))
            .groupBy(*MODEL, F.col("tick").alias("time")).agg(
                F.sum(F.when(F.col("treatment") == 1, F.col("n")).otherwise(0)).alias("target_at_risk"),
                F.sum(F.when(F.col("treatment") == 0, F.col("n")).otherwise(0)).alias("comparator_at_risk")))
    t = t.join(risk, MODEL + ["time"], "left").withColumn(
        "target_at_risk", F.when(on_step, F.coalesce("target_at_risk", F.lit(0)))).withColumn(
        "comparator_at_risk", F.when(on_step, F.coalesce("comparator_at_risk", F.lit(0))))
    value_cols = [f"{label}_{part}" for label in ("target", "comparator")
                  for part in ("survival", "lower", "upper")]
    o = Window.partitionBy(*MODEL).orderBy("time")
    same = F.lit(True)
    for name in value_cols + ["target_at_risk", "comparator_at_risk"]:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(o))
    return (t.withColumn("_dup", same & ~on_step).filter(~F.col("_dup"))
            .select(*MODEL, F.col("time").cast("int"), *value_cols,
                    F.col("target_at_risk").cast("long"), F.col("comparator_at_risk").cast("long")))
