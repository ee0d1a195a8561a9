"""Language identification on held-out documents and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlane.llm import languages


def test_languages_of_documents_not_learnt_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = languages.fit_languages(docs, remainder != 2)
    found = languages.predicted_languages(docs, model).join(docs.where(remainder == 2).select("doc_id", "lang"), "doc_id")
    right = [r["lang"] == r["lang_pred"] for r in found.where("lang is not null").collect()]
    assert np.mean(right) > 0.97
    again = languages.fit_languages(docs.repartition(7, "n_chars"), remainder != 2)
    assert again.languages == model.languages and np.allclose(again.prototypes, model.prototypes, atol=1e-5)


def test_texts_without_letters_and_tables_without_languages(spark):
    texts = [None, "", " \n 12 -- !", "a", "Der Hund und die Katze", "der HUND und die katze", "the dog and the cat " * 9000, "漢字"]
    rows = [(i, t, "de" if "und" in (t or "") else "en" if "dog" in (t or "") else None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("_lang", F.lit(1))
    found = {r["doc_id"]: r for r in languages.predicted_languages(docs, languages.fit_languages(docs)).collect()}
    assert [found[i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert [found[i]["lang_pred"] for i in (4, 5, 6)] == ["de", "de", "en"]
    assert found[4]["score"] == found[5]["score"] > 0.5 and all(0 <= r["score"] <= 1 for r in found.values())
    none = languages.fit_languages(docs.where("lang is null"))
    assert {r["lang_pred"] for r in languages.predicted_languages(docs, none).collect()} == {"und"}
    assert languages.predicted_languages(docs.limit(0), none).collect() == []


def test_vectors_of_a_text_add_up_from_its_letter_groups():
    one, other, both = languages.text_vectors(["abc", "bcd", "abc bcd"])
    sums = one * np.linalg.norm(one) + other
    assert both @ (sums / np.linalg.norm(sums)) > 0.999
    assert abs(one @ languages.text_vectors(["xyz"])[0]) < 0.2
