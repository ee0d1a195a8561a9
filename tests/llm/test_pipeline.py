"""The pipeline from documents to packed sequences, and the cases its stages have in common, on made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlane.llm import packing, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents() -> list[tuple]:
    rng = random.Random(4)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "zo") for b in ("ra", "t", "sen", "vu", "x")]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 300))) for _ in range(120)] + [None, "", " \n "]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), None if i % 11 == 0 else len(t or ""))
            for i, t in enumerate(texts)]
    return rows + rows[:20]


def test_pipeline_runs_with_nulls_and_repeated_rows_and_without_rows(spark, tmp_path):
    for name, rows in (("some", made_up_documents()), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        labels = [(r[0], r[0] % 10 > 0, 0) for r in rows[:60]]
        (spark.createDataFrame(labels, "doc_id long, good boolean, toxic int")
         .select("doc_id", F.col("good").cast("int").alias("quality"), "toxic").write.parquet(f"{folder}/labels.parquet"))
        packed = corpus_pipeline.run(spark, folder)
        lengths = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
        assert (packed.count() > 0) == bool(rows)
        assert lengths.where("n > 1024 or n <> end").count() == 0


def test_stages_keep_columns_whose_names_they_use_themselves(spark, tmp_path):
    names = ["quality", "n_words", "n_removed", "size", "taken", "_text", "_doc", "_row", "_key"]
    docs = spark.createDataFrame(made_up_documents(), SCHEMA).withColumns({c: F.lit(c) for c in names})
    (docs.where("doc_id < 60").groupBy("doc_id").agg((F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
     .write.parquet(f"{tmp_path}/labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert [tuple(r) for r in kept.select(*names).distinct().collect()] == [tuple(names)], name


def test_of_repeated_rows_one_stays(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)
    shared_id = docs.unionByName(docs.where("doc_id = 5").withColumn("text", F.lit("another text with the same id as before")))
    kept = simhash.without_near_duplicates(shared_id).collect()
    groups = simhash.simhash_groups(shared_id).select("component_id").distinct().count()
    assert len(kept) == len({(r.doc_id, r.text) for r in kept}) >= groups
    assert sum(r.doc_id == 5 for r in kept) == 2


def test_very_long_blanks_get_the_ids_of_the_library(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(vocabulary)
    blank = " " * 1_200_000
    texts = [f"one{blank}two", f"one{blank}", f"{blank}\n<|endoftext|>two", f"a{blank[:5000]}\tb  c{blank[:4096]}　d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, vocabulary).orderBy("doc_id", "piece").collect()
    for doc, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces if p.doc_id == doc])
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
