"""Exact quantiles by sketch bracketing agree with Spark's exact percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortlane.functions.stats import exact_quantiles


def test_bracketed_quantiles_equal_exact_percentile(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.choice([rng.random(), round(rng.random(), 2)]))) for g in range(3) for _ in range(3000)]
    rows += [(3, 0.5)] * 50 + [(4, 1.0)]  # a constant group and a single value
    df = spark.createDataFrame(rows, "g long, x double")
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "x", probs, accuracy=2000).collect()}
    want = {r.g: r.q for r in df.groupBy("g").agg(
        F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g], abs=1e-12)


def test_bracket_path_is_taken(spark, monkeypatch):
    """With a sound sketch the exact fallback is never needed."""
    import cohortlane.functions.stats as S
    calls = []
    real = S.F.percentile
    monkeypatch.setattr(S.F, "percentile", lambda *a, **k: calls.append(1) or real(*a, **k))
    df = spark.createDataFrame([(1, float(i % 97)) for i in range(5000)], "g long, x double")
    S.exact_quantiles(df, ["g"], "x", [0.2, 0.5, 0.8], accuracy=1000).collect()
    assert not calls
