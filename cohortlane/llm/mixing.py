"""Mixing sources to target weights in blocks of words.

Each source's documents form one long stream that is cut into blocks of equal
length.  The mix is a number of output shards; how many blocks of each source a
shard holds is drawn at random in proportion to what the sources still owe to
their targets.  The slots of a source, counted over all shards, run through a
pseudorandom permutation of its blocks, and through another one when they start
over, so no block comes a third time before all came twice.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.columns import row_of, spread_out
from cohortlane.llm.ordering import with_running_totals
from cohortlane.llm.textbatch import mix as scramble
from cohortlane.llm.textbatch import row_parts

ship_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"
# Slots that one row stands for before they are spread out.
SLOT_RUN = 1 << 16


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Divide ``share`` times all sizes by weight, but give no source over ``most`` times its size;
    what it can't take is divided among the others by weight, until none is above."""
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    limit, target = most * size, np.zeros(len(size))
    free, left = np.ones(len(size), dtype=bool), share * size.sum()
    while free.any():
        part = left * weight / weight[free].sum()
        full = free & (part >= limit)
        if not full.any():
            target[free] = part[free]
            break
        target[full] = limit[full]
        left -= limit[full].sum()
        free &= ~full
    return target


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks per shard and source: a multinomial draw for every shard, with chances in proportion to
    the slots each source has left.  A source that has none left is drawn no more, so the columns
    add up to ``slots``."""
    random, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    counts = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        wanted = -(-int(left.sum()) // (shards - shard))
        while wanted:
            drawn = np.minimum(random.multinomial(wanted, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            wanted -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each ``index`` below ``n`` under the pseudorandom permutation of 0 to ``n - 1`` named by ``key``:
    a four-round Feistel network on the next even number of bits, repeated while the result is too large."""
    half = (np.ceil(np.log2(np.maximum(n, 2))) / 2 + 0.5).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = value[todo] >> h, value[todo] & m
        for turn in range(4):
            left, right = right, left ^ (scramble(right + k * np.uint64(4) + np.uint64(turn + 1)) & m)
        value[todo] = left << h | right
        todo = todo[value[todo] >= n[todo].astype(np.uint64)]
    return value.astype(np.int64)


def mixed_spans(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block: int = 256, shards: int = 64, seed: int = 7, key: str = "doc_id", text: str = "text",
                source: str = "source", with_text: bool = True) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it was drawn from.

    The first table has a row per piece of a document in the mix: ``shard`` and ``slot`` in it,
    ``copy`` (how often the source had been used up before), ``_row`` (the document) and its words
    ``first`` to ``last``.  The second has all rows of ``docs`` as ``_doc`` with ``_row``, ``size`` in
    words, ``source_size`` and the source's ``target``; without ``with_text`` it leaves the texts out.

    Sources are ordered by name, null last, and take ``weights`` in turn.  One row per source is
    held on the driver.  A null or empty text has size 0 and is in no block; without any words the
    mix is empty.  Equal arguments give equal mixes.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    ordered = with_running_totals(
        docs.select(row_of(docs, *[] if with_text else [text]), F.col(source).alias("_name"), F.col(key).alias("_key"),
                    F.xxhash64(text).alias("_tie"), size.alias("size")),
        [F.col("_name").isNull(), F.col("_name"), F.col("_key"), F.col("_tie")], "size")
    sources = (ordered.groupBy("_name").agg(F.sum("size").alias("size"), F.min("_before").alias("begin"))
               .orderBy(F.col("_name").isNull(), "_name").collect())
    size = np.array([s["size"] for s in sources], dtype=np.int64)
    targets = target_sizes(size, [weights[i % len(weights)] for i in range(len(size))], share, most)
    blocks = -(-size // block)
    slots = np.rint(np.divide(targets * blocks, size, out=np.zeros(len(size)), where=size > 0)).astype(np.int64)
    slots = np.minimum(slots, np.floor(most * blocks).astype(np.int64))
    counts = draw_counts(slots, shards, seed)

    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(i, s["_name"], int(s["size"]), s["begin"], float(t), int(b))
         for i, (s, t, b) in enumerate(zip(sources, targets, blocks))],
        f"_source int, _named {docs.schema[source].dataType.simpleString()}, source_size long, _begin long, "
        "target double, _blocks long")
    known = ordered.join(F.broadcast(table), F.col("_name").eqNullSafe(F.col("_named")))  # one row per source

    begins = np.cumsum(counts, axis=0) - counts
    places = np.cumsum(counts, axis=1) - counts
    drawn = [(int(h), int(s), int(begins[h, s]), int(places[h, s]), int(counts[h, s]), int(blocks[s]))
             for h, s in zip(*np.nonzero(counts))]

    @F.pandas_udf("long")
    def chosen_block(turn: pd.Series, n: pd.Series, which: pd.Series) -> pd.Series:
        turn, n = turn.to_numpy(), n.to_numpy()
        names = scramble(which.to_numpy().astype(np.uint64) << np.uint64(32) | (turn // n).astype(np.uint64))
        return pd.Series(permuted(turn % n, n, names ^ np.uint64(seed)))

    runs = (spark.createDataFrame(drawn, "shard int, _source int, _turn long, _place long, _count long, _blocks long")
            .withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_count") - 1, F.lit(SLOT_RUN))))
            .repartition("shard", "_source", "_run")
            .withColumn("_i", F.explode(F.sequence("_run", F.least(F.col("_run") + SLOT_RUN, "_count") - 1))))
    taken = (runs.withColumn("_turn", F.col("_turn") + F.col("_i"))
             .select("shard", (F.col("_place") + F.col("_i")).alias("slot"), "_source",
                     F.floor(F.col("_turn") / F.col("_blocks")).cast("int").alias("copy"),
                     chosen_block("_turn", "_blocks", "_source").alias("_block")))

    at = F.col("_before") - F.col("_begin")
    pieces = (known.where("size > 0").select("_row", "_source", "size", at.alias("_at"))
              .withColumn("_block", F.explode(F.sequence(F.floor(F.col("_at") / block),
                                                         F.floor((F.col("_at") + F.col("size") - 1) / block))))
              .select("_source", "_block", "_row",
                      F.greatest(F.col("_block") * block - F.col("_at"), F.lit(0)).alias("first"),
                      (F.least((F.col("_block") + 1) * block - F.col("_at"), "size") - 1).alias("last")))
    # Both sides grow with the documents, though the slots start from a short table.
    spans = taken.hint("merge").join(pieces, ["_source", "_block"]).drop("_source", "_block")
    return spans, known.select("_row", "_doc", "size", "source_size", "target")


def words_taken(docs: DataFrame, **settings) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix
    takes from it, repeats counted, in place of columns with these names.  Takes the settings of ``mixed_spans``."""
    spans, known = mixed_spans(docs, with_text=False, **settings)
    taken = spans.groupBy("_row").agg(F.sum(F.col("last") - F.col("first") + 1).alias("taken"))
    added = {c: F.col(c) for c in ("size", "source_size", "target")} | {"taken": F.coalesce("taken", F.lit(0))}
    return known.join(taken, "_row", "left").select(
        *spread_out(docs.drop(settings.get("text", "text")), {}, added))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as rows with the columns of ``docs``: each run of words it takes from a document is a row
    with that passage as its text, white space inside it unchanged, once per copy.  Documents the mix
    doesn't take are gone, and ``n_chars`` follows the text where there is such a column.  Takes the
    settings of ``mixed_spans``."""
    text = settings.get("text", "text")
    spans, known = mixed_spans(docs, **settings)
    spans = (spans.groupBy("_row", "copy").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("s"))
             .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("copy", "s"))).alias("_copies")))
    others = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches, 256):
            rows, passages = [], []
            for row, (passage, copies) in enumerate(zip(batch.column(0).cast(pa.binary()).to_pylist(),
                                                        batch.column(1).to_pylist())):
                words = word_ranges(passage)
                for copy in copies:
                    joined: list[list[int]] = []
                    for span in copy["s"]:
                        if joined and span["first"] == joined[-1][1] + 1:
                            joined[-1][1] = span["last"]
                        else:
                            joined.append([span["first"], span["last"]])
                    for first, last in joined:
                        # A whole document keeps its outer white space too.
                        a = words[first][0] if first else 0
                        b = words[last][1] if last < len(words) - 1 else len(passage)
                        rows.append(row)
                        passages.append(passage[a:b])
            picked = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(passages, pa.binary()).cast(pa.string()),
                                              batch.column(2).take(picked)], names=["_passage", "_doc"])

    rows = known.join(spans, "_row").select(F.col("_doc").getField(text).alias("_text"), "_copies", F.struct(
        *[F.col("_doc").getField(c).alias(c) for c in others]).alias("_doc"))
    out = rows.mapInArrow(run, T.StructType([T.StructField("_passage", T.StringType()), rows.schema["_doc"]]))
    out = out.select(*spread_out(docs, {text: F.col("_passage")}, {}))
    if "n_chars" in others:
        out = out.withColumn("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return out


def word_ranges(text: bytes) -> list[tuple[int, int]]:
    """Byte ranges of the words of a text."""
    ranges, at = [], 0
    for word in text.split():
        at = text.index(word, at)
        ranges.append((at, at + len(word)))
        at += len(word)
    return ranges
