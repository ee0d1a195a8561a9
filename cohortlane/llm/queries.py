"""The corpus operators as jobs over a folder with ``documents``, ``labels`` and ``embeddings``.

Each job applies one operator to the whole table and returns compact columns
(sizes, checksums, ids) from which its result can be compared or reported.  The
vocabulary file is looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.llm import (languages, maxscore, mixing, packing, quality, sharding, simhash, substrings,
                            token_counts, toxicity, winnowing)

TOXIC_FROM = 0.3
GOOD_FROM = 0.5
TOKEN_LIMIT = 512


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal size in bytes, cut from their Hilbert-curve order."""
    placed = sharding.hilbert_shards(_table(spark, folder, "documents"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    scored = quality.quality_scores(docs, quality.fit_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", "quality", (F.col("quality") >= GOOD_FROM).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage of 13 words."""
    kept = substrings.without_repeats(_table(spark, folder, "documents"), k=13, keep_layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def winnowed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint against that of an edited copy and of the next document."""
    compared = winnowing.edited_fingerprints(_table(spark, folder, "documents"))
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return compared.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"),
                           F.sha2("edited", 256).alias("edited_sha256"),
                           winnowing.written(own).alias("fingerprint"),
                           winnowing.written(edited).alias("edited_fingerprint"),
                           winnowing.likeness(own["hash"], edited["hash"]).alias("near_edited"),
                           winnowing.likeness(own["hash"], F.col("next_hashes")).alias("near_next"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 3, 1, 2 takes from each document."""
    return mixing.words_taken(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file(),
                                    content=F.crc32("ids").alias("ids_crc32"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the smallest document of its group."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    vectors = maxscore.integer_vectors(_table(spark, folder, "embeddings"))
    return maxscore.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a fixed quarter of them."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), remainder != 2)
    return scores.select("doc_id", (remainder == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model that never saw a fixed quarter of them."""
    docs = _table(spark, folder, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    found = languages.predicted_languages(docs, languages.fit_languages(docs, remainder != 2))
    return found.select("doc_id", (remainder == 2).alias("held_out"), "lang_pred", "score")
