"""Statistical column expressions.

Quantiles here are exact and linearly interpolated between order statistics
(positions (n - 1) p), which is what Spark's ``percentile`` computes.  It keeps
a count per distinct value, so it is meant for day counts and other values with
a bounded number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% and one-sided 80% standard normal quantiles.
Z_975 = NormalDist().inv_cdf(0.975)
Z_80 = NormalDist().inv_cdf(0.80)


def quantiles(col: str | Column, probs: Sequence[float]) -> Column:
    """Array of exact interpolated quantiles."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def distribution(col: str, prefix: str, with_quartiles: bool = True) -> list[Column]:
    """median, q1, q3, mean and sample sd (null below two values) of a column."""
    c = F.col(col).cast("double")
    out = []
    if with_quartiles:
        q = quantiles(c, [0.5, 0.25, 0.75])
        out += [q[0].alias(f"{prefix}_median"), q[1].alias(f"{prefix}_q1"),
                q[2].alias(f"{prefix}_q3")]
    else:
        out.append(F.percentile(c, F.lit(0.5)).alias(f"{prefix}_median"))
    out += [F.avg(c).alias(f"{prefix}_mean"), F.stddev_samp(c).alias(f"{prefix}_sd")]
    return out


def exact_quantiles(df, keys, value: str, probs, out: str = "q", accuracy: int = 100_000):
    """Exact interpolated quantiles per group without gathering a group's values in one task.

    A mergeable sketch (``percentile_approx``) first brackets each target rank
    within a few ranks per ``accuracy`` of the group size; the rows below each
    bracket are counted and only the rows inside it are sorted to read off the
    exact order statistics.  If a bracket misses its ranks (it should not, by
    the sketch's error bound) the answer falls back to Spark's exact
    ``percentile``.  Returns (keys, out) with ``out`` an array aligned with ``probs``.
    """
    from pyspark.sql import Window

    keys = list(keys)
    probs = [float(p) for p in probs]
    eps = 4.0 / accuracy
    lo_p = [max(0.0, p - eps) for p in probs]
    hi_p = [min(1.0, p + eps) for p in probs]
    v = F.col(value).cast("double")
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, F.array(*[F.lit(x) for x in lo_p]), accuracy).alias("_lo"),
        F.percentile_approx(v, F.array(*[F.lit(x) for x in hi_p]), accuracy).alias("_hi"))
    brackets = (stats.filter(F.col("_n") > 0)
                .select(*keys, "_n", F.posexplode(F.arrays_zip("_lo", "_hi")).alias("_i", "_b"))
                .withColumn("_p", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1))
                .withColumn("_pos", (F.col("_n") - 1) * F.col("_p"))
                .withColumn("_r0", F.floor("_pos").cast("long"))
                .withColumn("_r1", F.ceil("_pos").cast("long"))
                .select(*keys, "_i", "_pos", "_r0", "_r1", F.col("_b._lo").alias("_l"),
                        F.col("_b._hi").alias("_h")))
    rows = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull()).join(F.broadcast(brackets), keys)
    inside = (F.col("_v") >= F.col("_l")) & (F.col("_v") <= F.col("_h"))
    counts = rows.groupBy(*keys, "_i").agg(F.count_if(F.col("_v") < F.col("_l")).alias("_below"),
                                          F.count_if(inside).alias("_in"))
    # Equal values are counted together, so a heavily tied value is one row here.
    per_value = (rows.filter(inside).groupBy(*keys, "_i", "_pos", "_r0", "_r1", "_v")
                 .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_value.withColumn("_rn", F.coalesce(F.sum("_c").over(w), F.lit(0)))
              .join(counts, [*keys, "_i"])
              .withColumn("_first", F.col("_below") + F.col("_rn"))
              .withColumn("_last", F.col("_first") + F.col("_c") - 1))

    def covers(r):
        return (F.col("_first") <= F.col(r)) & (F.col(r) <= F.col("_last"))
    picked = ranked.groupBy(*keys, "_i", "_pos", "_r0", "_r1", "_below", "_in").agg(
        F.max(F.when(covers("_r0"), F.col("_v"))).alias("_v0"),
        F.max(F.when(covers("_r1"), F.col("_v"))).alias("_v1"))
    valid = picked.filter((F.col("_below") <= F.col("_r0")) & (F.col("_r1") < F.col("_below") + F.col("_in")))
    expected = brackets.count()
    if valid.count() != expected:
        return df.groupBy(*keys).agg(F.percentile(v, F.array(*[F.lit(p) for p in probs])).alias(out))
    q = valid.select(*keys, "_i", (F.col("_v0") + (F.col("_pos") - F.col("_r0")) * (F.col("_v1") - F.col("_v0")))
                     .alias("_q"))
    return q.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_q"))).alias("_s")).select(
        *keys, F.transform("_s", lambda x: x["_q"]).alias(out))
