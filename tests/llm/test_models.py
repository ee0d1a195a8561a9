"""Classifiers on held-out rows and exact vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlane.llm import maxscore, quality, toxicity

SYLLABLES = "ka lo mi tur ne zo ra sen vu pel dar ish".split()
# Made-up insults; the tests plant them in invented text.
INSULTS = "grubnik vorplax snazzard".split()


def salad(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def accuracy(pairs: list[tuple[float, int]], cut: float) -> float:
    return float(np.mean([(score >= cut) == bool(label) for score, label in pairs]))


@pytest.fixture(scope="module")
def insulting(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        words, toxic = salad(rng, rng.randint(20, 200)), int(i % 5 == 0)
        if toxic:
            for _ in range(max(1, len(words) // 30)):
                words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_rows_and_misspellings(spark, insulting):
    labels = insulting.select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(insulting.drop("toxic"), labels, F.col("doc_id") % 3 != 0)
    held = scores.join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    assert accuracy([(r.score, r.toxic) for r in held], 0.3) > 0.93
    misspelt = insulting.where("toxic = 1").withColumn("text", F.regexp_replace(
        "text", "grubnik|vorplax|snazzard", "$0x"))
    model = toxicity.train(*toxicity.subword_bags(insulting.withColumn("_label", F.col("toxic"))))
    found = [r.score >= 0.3 for r in toxicity.score(misspelt, model).collect()]
    assert np.mean(found) > 0.6


def test_toxicity_of_odd_texts(spark, insulting):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?!"), (4, "ka " * 50_000), (None, "lo")],
                                "doc_id long, text string")
    model = toxicity.train(*toxicity.subword_bags(insulting.withColumn("_label", F.col("toxic")).limit(50)))
    scores = toxicity.score(odd, model).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    none = insulting.limit(0)
    untrained = toxicity.toxicity_scores(odd, none.select("doc_id", "toxic")).collect()
    assert all(0 <= r.score <= 1 for r in untrained)
    assert toxicity.score(none, model).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    """Good pages are prose; bad ones (made up for the test) shout, repeat a word or are full of symbols."""
    rng, rows = random.Random(4), []
    for i in range(500):
        words, good = salad(rng, rng.randint(20, 150)), int(i % 4 != 0)
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [words[0]] * len(words), [w + "###" for w in words]])
        rows.append((i, " ".join(words), "en", "forum" if not good and i % 3 else f"site{i % 5}", len(words) * 6, good))
    rows += [(1000, None, None, None, None, None), (1001, "", "", "", 0, None), (1002, " ", "en", "x", -5, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label int")


def test_co_trained_quality_on_held_out_rows(pages):
    docs = pages.withColumnRenamed("label", "quality_label")
    labels = pages.where("doc_id % 2 = 0").select("doc_id", F.col("label").alias("quality"))
    model = quality.fit_quality(docs, labels)
    scored = quality.quality_scores(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.quality <= 1 for r in scored)
    assert accuracy([(r.quality, r.quality_label) for r in scored
                     if r.quality_label is not None and r.doc_id % 2], 0.5) > 0.95


def test_quality_without_labels_or_rows(pages):
    model = quality.fit_quality(pages, pages.limit(0).select("doc_id", F.col("label").alias("quality")))
    assert {r.quality for r in quality.quality_scores(pages, model).collect()} <= {0.5}
    assert quality.quality_scores(pages.limit(0), model).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.2, (700, 12)).round(1))]
    rows += [(700 + i, rows[i][1]) for i in range(40)]  # ties
    rows += [(900, None), (901, [float("nan")] * 12), (902, [None] + [0.0] * 11), (903, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = maxscore.integer_vectors(table)
    got = {tuple(r) for r in maxscore.top_k(vectors, vectors.where("vec_id % 10 = 0"), 10).collect()}
    kept = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in rows[:740]]
    ids, matrix = np.array([i for i, _ in kept]), np.array([v for _, v in kept])
    want = set()
    for q in range(0, 740, 10):
        scores = matrix @ matrix[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:10]
        want |= {(q, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert got == want


def test_top_k_with_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (5, [0.5, -1.0])], "vec_id long, embedding array<float>")
    vectors = maxscore.integer_vectors(table)
    got = maxscore.top_k(vectors, vectors.where("vec_id = 0"), 10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 3 * 1024 * 1024), (5, 512 * 1024 - 2 * 1024 * 1024)]
    assert maxscore.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_quality_does_not_depend_on_row_order_or_clashing_names(pages):
    docs = pages.drop("label")
    labels = pages.where("doc_id % 2 = 0").select("doc_id", F.col("label").alias("quality"))
    named = docs.repartition(7, "text").withColumns({c: F.lit("mine") for c in ("quality", "_label", "_doc", "_text", "x")})
    found = [{r.doc_id: r.quality for r in quality.quality_scores(d, quality.fit_quality(d, labels)).collect()}
             for d in (docs, named)]
    assert found[0].keys() == found[1].keys()
    assert max(abs(found[0][k] - found[1][k]) for k in found[0]) < 1e-4


def test_equal_documents_share_the_weight_of_those_handed_on():
    counts = np.zeros(quality.CLASSES, dtype=int)
    counts[[100, 600, 1100]] = 500, 100, 400  # logits of -25, 0 and 25
    handed = quality.handed_on(counts, share=0.1, good=0.5)
    labels, weights = handed.labels(np.array([-25.0, 0.0, 25.0]))
    assert labels.tolist() == [0, 0, 1] and np.allclose(weights, [50 / 500, 0, 50 / 400])


def test_a_view_passes_on_no_labels_that_the_other_knows_better():
    y = np.array([0, 0, 1, 1])
    handed, right = quality.Handed(-2, 2, 1.0, 1.0), np.array([-9.0, -9.0, 9.0, 9.0])
    weak = np.array([-3.0, 3.0, 3.0, 0.0])  # sure of a bad document that it is good
    assert quality.trusted(handed, weak, right, y) == handed._replace(high_weight=0)
    assert quality.trusted(handed, right, weak, y) == handed
