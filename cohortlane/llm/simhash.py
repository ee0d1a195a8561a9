"""Near-duplicate groups by SimHash fingerprints within a few differing bits.

Fingerprints are compared in a space of bit counts: the 64 bits are cut into 32
segments of two, and a fingerprint becomes the vector of its segments' counts.
The Manhattan distance of two such vectors is never larger than the number of
differing bits, so a range join in that space misses no pair, and what it finds
is verified on the fingerprints themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.textbatch import TextBlock, single_spaced, split_words, text_blocks
from cohortlane.session import bounded_broadcast, materialize

ship_by_value(sys.modules[__name__])

HASH_SEED = 42
EVEN_BITS = 0x5555555555555555
SEGMENTS = 32
# Cells with more fingerprints than this are split into pairs of blocks.
CELL_ROWS = 4096
LINK_ROWS = 1 << 20


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of ``counts`` hashes: the bits set in over half of each group.

    Eight one-byte counters travel in each 64-bit lane, so groups are summed in parts of at most
    255 hashes before the counters are widened.
    """
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    parts = -(-counts // 255)
    part_first = np.concatenate([[0], np.cumsum(parts)[:-1]])
    within = np.arange(parts.sum()) - np.repeat(part_first, parts)
    part_starts = np.repeat(firsts, parts) + within * 255
    result = np.zeros(len(counts), dtype=np.uint64)
    for low in range(8):
        lanes = hashes >> np.uint64(low) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, part_starts).view(np.uint8).reshape(-1, 8)
        sums = np.add.reduceat(sums.astype(np.int64), part_first, axis=0)
        for byte in range(8):
            over = 2 * sums[:, byte] > counts
            result |= over.astype(np.uint64) << np.uint64(8 * byte + low)
    return result


def _block_fingerprints(block: TextBlock, shingle: int) -> np.ndarray:
    data = block.data
    upper = (data >= 65) & (data <= 90)
    block = block._replace(data=data + upper.astype(np.uint8) * np.uint8(32))
    words = split_words(block)
    out = np.zeros(len(block.offsets) - 1, dtype=np.uint64)
    if not len(words.starts):
        return out
    text = single_spaced(block, words)
    n_words = np.bincount(words.doc, minlength=len(out))
    first_word = np.cumsum(n_words) - n_words
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    docs = np.flatnonzero(n_words)
    begin = np.arange(n_shingles.sum()) + np.repeat(first_word - np.cumsum(n_shingles) + n_shingles, n_shingles)
    last = begin + np.repeat(np.minimum(n_words, shingle) - 1, n_shingles)
    digest, buffer = xxhash.xxh64_intdigest, text.data
    hashes = np.fromiter((digest(buffer[a:b], HASH_SEED)
                          for a, b in zip(text.starts[begin].tolist(), text.ends[last].tolist())),
                         dtype=np.uint64, count=len(begin))
    out[docs] = majority_bits(hashes, n_shingles[docs])
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the SimHash of every whole text as a signed long.

    Words are split at white space after lower-casing A-Z; a text shorter than a shingle is one
    shingle, and a text without words (or a null) has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_block_fingerprints(b, shingle) for b in text_blocks(batch.column(1))]
            values = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=[key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """The counts of the 32 two-bit segments, each written in its own two bits as 00, 01 or 11:
    in this code the Manhattan distance of two vectors is the number of differing bits."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(EVEN_BITS))
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(EVEN_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(radius: int) -> list[int]:
    """Which segments make up each grid cell.  The segments form ``radius + 2`` bands; vectors
    within ``radius`` of each other differ in at most ``radius`` bands and so agree on two."""
    bands = np.array_split(np.arange(SEGMENTS), radius + 2)
    masks = [sum(3 << 2 * int(s) for s in band) for band in bands]
    signed = [a | b for a, b in combinations(masks, 2)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in signed]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's connected component."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(jump := root[root], root):
            root = jump


def _cell_links(cell: np.ndarray, prints: np.ndarray, counts: np.ndarray,
                radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of each cell that are within ``radius``, directly or through
    others: a forest, at most one link per member.  Members of a cell are consecutive."""
    a = b = np.empty(0, dtype=np.int64)
    left, step = np.arange(len(cell)), 0
    while len(left):
        step += 1
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        near = left[np.bitwise_count(counts[left] ^ counts[left + step]) <= radius]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= radius]
        a, b = np.concatenate([a, near]), np.concatenate([b, near + step])
        if len(a) > LINK_ROWS or not len(left):
            root = _roots(len(cell), a, b)
            a = np.flatnonzero(root != np.arange(len(cell)))
            b = root[a]
    return a, b


def _link_cells(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = None
        for batch in _with_end(batches):
            if batch is not None:
                fresh = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]
                columns = fresh if columns is None else [np.concatenate(x) for x in zip(columns, fresh)]
            if columns is None or not len(columns[0]):
                continue
            changes = np.zeros(len(columns[0]), dtype=bool)
            for c in columns[:4]:
                changes[1:] |= c[1:] != c[:-1]
            # The last cell may go on in the next batch.
            done = len(changes) if batch is None else int(np.flatnonzero(changes)[-1]) if changes.any() else 0
            prints, counts = (columns[i][:done].view(np.uint64) for i in (4, 5))
            a, b = _cell_links(np.cumsum(changes[:done]), prints, counts, radius)
            yield pa.RecordBatch.from_arrays([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))],
                                             names=["a", "b"])
            columns = [c[done:] for c in columns]
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints at most ``radius`` bits apart that connect
    every pair within that distance, directly or through other such pairs.

    Each fingerprint goes to one grid cell per pair of bands.  A crowded cell is dealt out in pairs
    of blocks, so that a task compares a bounded number of rows at a time however many
    fingerprints lie close together.
    """
    cells = (prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
             .select("*", F.posexplode(F.array(*[F.lit(m) for m in _cell_masks(radius)])).alias("grid", "mask"))
             .withColumn("cell", F.col("counts").bitwiseAND(F.col("mask"))))
    crowded = materialize(cells.groupBy("grid", "cell").agg(F.count("*").alias("members"))
                          .where(F.col("members") > CELL_ROWS))
    blocks = F.ceil(F.coalesce("members", F.lit(1)) / CELL_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda j: (j != F.col("own")) | (F.col("blocks") == 1))
    dealt = (cells.join(bounded_broadcast(crowded), ["grid", "cell"], "left")
             .withColumn("blocks", blocks).withColumn("own", own)
             .select("grid", "cell", "own", F.explode(others).alias("other"), "fingerprint", "counts")
             .select("grid", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint", "counts"))
    group = ["grid", "cell", "low", "high"]
    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(_link_cells(radius), "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """Each linked node (``a``) with the smallest node of its component (``b``).

    Alternates two steps until nothing changes: every node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones.  The number of links never grows, and each round
    is written out, so lineage stays short.
    """
    def star(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return edges.join(smallest, "a")

    def digest(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = star(large)
        edges = materialize(small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
                            .select("col.*").where("a <> b").distinct())
        after = digest(edges)
        if after == before:
            break
        before = after
    return edges


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``: the smallest key among the documents
    it reaches over fingerprints at most ``radius`` bits apart, itself included.

    Documents with equal fingerprints are one node, so a large group of copies costs one row.
    Texts without words share fingerprint 0 and are linked like any other.  A row without a key
    keeps a null key and takes its group's smallest key, or null if the group has none.
    """
    prints = materialize(fingerprints(docs, shingle, key, text))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = connected(near_links(nodes, radius))
    rooted = materialize(nodes.join(roots.select(F.col("a").alias("fingerprint"), F.col("b").alias("root")),
                                    "fingerprint", "left")
                         .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """``docs`` with one row per near-duplicate group: the one with the smallest key.

    Rows are told apart by numbers of their own, so of a repeated row one stays, and of different texts
    with the same key each is judged by itself.  A row without a key stays only if its group has none with one.
    """
    numbered = materialize(docs.withColumn("_number", F.monotonically_increasing_id()))
    groups = simhash_groups(numbered, shingle, radius, "_number", text).select("_number", "component_id")
    order = F.struct(F.col(key).isNull(), F.col(key), F.col("_number").alias("number"))
    kept = (groups.join(numbered.select("_number", F.col(key)), "_number").groupBy("component_id")
            .agg(F.min(order)["number"].alias("_number")))
    return numbered.join(kept, "_number", "left_semi").drop("_number")
