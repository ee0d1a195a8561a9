"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written out
before the next one starts, so a run that stops can go on from the last table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.llm import mixing, packing, quality, simhash, substrings
from cohortlane.llm.columns import row_of, spread_out
from cohortlane.llm.queries import GOOD_FROM, vocabulary_file
from cohortlane.session import checkpoint_dir


def documents_in_small_batches(docs: DataFrame) -> DataFrame:
    """The documents, for Python workers that take a thousand at a time: ten thousand whole texts, Spark's
    usual batch, would stand several times in an executor's memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = documents_in_small_batches(docs)
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.quality_scores(docs.select(*quality.INPUTS, row_of(docs, "text")), model)
    return scored.where(F.col("quality") >= GOOD_FROM).select(*spread_out(docs, {"text": F.col("text")}, {}))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(documents_in_small_batches(docs)).select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    docs = documents_in_small_batches(docs)
    kept = substrings.without_repeats(docs.select("doc_id", "text", row_of(docs, "text")))
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("_doc.n_chars"))
    return kept.select(*spread_out(docs, {
        "text": F.col("text"), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}, {}))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of the documents in the proportions of the source weights, repeats as rows of their own."""
    return mixing.mixed_documents(documents_in_small_batches(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 1024 tokens."""
    return packing.pack_documents(documents_in_small_batches(docs), vocabulary_file())


STAGES = [
    ("good_documents", good_documents),
    ("distinct_documents", distinct_documents),
    ("new_passages", new_passages),
    ("mixed_sources", mixed_sources),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.  Their tables are written to a new folder under
    ``spark.checkpoint.dir``, or under the warehouse where that is not set."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
