"""Removal of word passages that an earlier document already has.

Every window of ``k`` consecutive words is compared with all windows of the
corpus.  Sending each window on its own would multiply the text ``k`` times, so
consecutive windows that share a minimiser (the smallest hash among their short
word groups) travel together as one packed string to the minimiser's bucket.
Equal windows have equal minimisers and therefore meet there, in sorted order.
Which minimisers more than one document has is found out first, from their
hashes alone: text travels only where a window can have a partner.

A small sample of the documents steers the traffic, never the result: word
groups that are common in it are avoided as minimisers, and windows that are
common in it are settled beforehand by one pre-aggregated minimum each.  So
neither a stock phrase nor a text copied into a third of all documents can fill
one bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.columns import row_of, spread_out
from cohortlane.llm.textbatch import (SpacedText, SpanHasher, TextBlock, Words, mix, row_parts, single_spaced,
                                      split_words, text_blocks, word_hashes)

ship_by_value(sys.modules[__name__])

# Words per minimiser candidate.
GROUP_WORDS = 3
# Documents sampled to find common word groups and windows, and in how many of them one is common.
SAMPLE_DOCS = 2000
COMMON_IN = 10
# Buckets travel in this many lots for each partition that receives them.
LOTS_PER_PARTITION = 8
# Keys of documents without one: larger than every key.
NO_KEY = (1 << 63) - 1


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class _Windows:
    """The windows of a block: first words, minimisers and hashes of their word sequences."""

    def __init__(self, block: TextBlock, k: int, common_groups: np.ndarray):
        words: Words = split_words(block)
        self.words = words
        self.text: SpacedText = single_spaced(block, words)
        n = len(words.starts)
        if n < k:
            self.first = np.empty(0, dtype=np.int64)
            self.minimiser = self.hashes = self.groups = np.empty(0, dtype=np.uint64)
            return
        hasher = SpanHasher(word_hashes(block, words))
        self.first = np.flatnonzero(words.doc[:n - k + 1] == words.doc[k - 1:])
        self.hashes = hasher(self.first, self.first + k)
        begin = np.arange(n - GROUP_WORDS + 1)
        self.groups = hasher(begin, begin + GROUP_WORDS) >> np.uint64(1)
        rank = self.groups
        if len(common_groups):
            rank = rank | (_member(rank, common_groups).astype(np.uint64) << np.uint64(63))
        self.minimiser = _window_min(rank, k - GROUP_WORDS + 1)[self.first]

    def string(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` of the block, joined by single spaces."""
        return self.text.data[self.text.starts[first]:self.text.ends[last]]


def _member(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)
    return sorted_set[at] == values


def _common(docs: DataFrame, k: int) -> tuple[np.ndarray, dict[int, bytes]]:
    """Hashes of the word groups, and the windows, found in many sampled documents."""
    n = docs.count()
    share = min(1.0, SAMPLE_DOCS / max(n, 1))
    picked = docs.where(F.pmod(F.xxhash64("_key", F.lit("sample")), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(batch.schema.get_field_index("_text"))):
                found = _Windows(block, k, np.empty(0, dtype=np.uint64))
                if not len(found.first):
                    continue
                doc = found.words.doc
                groups = np.unique(np.stack([doc[:len(found.groups)].astype(np.uint64), found.groups]), axis=1)[1]
                _, at = np.unique(np.stack([doc[found.first].astype(np.uint64), found.hashes]), axis=1,
                                  return_index=True)
                strings = [found.string(i, i + k - 1) for i in found.first[at].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([groups, found.hashes[at]]).view(np.int64)),
                     pa.array([None] * len(groups) + strings, pa.binary())], names=["hash", "string"])

    rows = (picked.mapInArrow(run, "hash long, string binary").groupBy("hash", "string").count()
            .where(F.col("count") >= COMMON_IN).collect())  # at most all word groups of the sample / COMMON_IN
    groups = np.array([r["hash"] for r in rows if r["string"] is None], dtype=np.int64).view(np.uint64)
    return np.sort(groups), {r["hash"] % (1 << 64): bytes(r["string"]) for r in rows if r["string"] is not None}


class _Settled:
    """Common windows with the smallest key of a document that has them."""

    def __init__(self, strings: dict[int, bytes]):
        self.hashes = np.array(sorted(strings), dtype=np.uint64)
        self.strings = [strings[int(h)] for h in self.hashes]

    def find(self, windows: _Windows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``windows.first`` of common windows, and which one each is."""
        if not len(self.hashes) or not len(windows.first):
            none = np.empty(0, dtype=np.int64)
            return none, none
        at = np.flatnonzero(_member(windows.hashes, self.hashes))
        which = np.searchsorted(self.hashes, windows.hashes[at])
        same = np.fromiter((windows.string(i, i + k - 1) == self.strings[w]
                            for i, w in zip(windows.first[at].tolist(), which.tolist())), dtype=bool, count=len(at))
        return at[same], which[same]


def _first_keys(docs: DataFrame, settled: _Settled, k: int) -> np.ndarray:
    """For each common window the smallest document key over the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(len(settled.hashes), NO_KEY, dtype=np.int64)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                windows = _Windows(block, k, np.empty(0, dtype=np.uint64))
                at, which = settled.find(windows, k)
                np.minimum.at(least, which, keys[block.first + windows.words.doc[windows.first[at]]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(least))), pa.array(least)], names=["which", "least"])

    rows = (docs.select("_key", "_text").mapInArrow(run, "which long, least long")
            .groupBy("which").agg(F.min("least").alias("least")).orderBy("which").collect())
    return np.array([r["least"] for r in rows], dtype=np.int64)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of equal values."""
    change = np.flatnonzero(flags[1:] != flags[:-1]) + 1
    return np.concatenate([[0], change]), np.concatenate([change, [len(flags)]]) - 1


PACK = pa.schema([("bucket", pa.int64()), ("key", pa.int64()), ("mark", pa.int64()), ("first", pa.int32()),
                  ("last", pa.int32()), ("packed", pa.binary())])


def _pairs(doc: np.ndarray, minimiser: np.ndarray) -> np.ndarray:
    """One number for a document and a minimiser."""
    return mix(minimiser ^ mix(doc.astype(np.uint64)))


def _minimisers(settled: _Settled, common_groups: np.ndarray, k: int):
    """The distinct minimisers of each document's windows, common windows aside."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                windows = _Windows(block, k, common_groups)
                sent = np.ones(len(windows.first), dtype=bool)
                sent[settled.find(windows, k)[0]] = False
                doc, minimiser = windows.words.doc[windows.first[sent]], windows.minimiser[sent]
                _, at = np.unique(_pairs(doc, minimiser), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(minimiser[at].view(np.int64)),
                                                  pa.array(keys[block.first + doc[at]])], names=["minimiser", "_key"])
    return run


def _pack(windows: _Windows, settled: _Settled, least: np.ndarray, keys: np.ndarray, marks: np.ndarray,
          shared: pa.ListArray, k: int) -> pa.RecordBatch:
    """Packed runs of windows by minimiser, and, with a null string, runs of common windows that an
    earlier document has.  ``keys``, ``marks`` and ``shared`` (the minimisers that other documents have
    too) are those of the block's documents."""
    first, doc = windows.first, windows.words.doc[windows.first]
    owner = np.repeat(np.arange(len(shared)), shared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    partners = np.sort(_pairs(owner, shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)))
    # 0: to compare, 1: nothing to do, 2: common and repeated
    state = (~_member(_pairs(doc, windows.minimiser), partners)).astype(np.int64)
    at, which = settled.find(windows, k)
    state[at] = 1 + (least[which] < keys[doc[at]])
    new = np.ones(len(first), dtype=bool)
    new[1:] = ((doc[1:] != doc[:-1]) | (state[1:] != state[:-1])
               | ((windows.minimiser[1:] != windows.minimiser[:-1]) & (state[1:] == 0)))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(first))[:len(begin)] - 1
    kept = state[begin] != 1
    begin, end = begin[kept], end[kept]
    a, b, sent = first[begin], first[end] + k - 1, state[begin] == 0
    data, lo, hi = windows.text.data, windows.text.starts[a].tolist(), windows.text.ends[b].tolist()
    doc = doc[begin]
    doc_first = np.searchsorted(windows.words.doc, doc)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(sent, windows.minimiser[begin], mix(keys[doc].astype(np.uint64))).view(np.int64)),
         pa.array(keys[doc]), pa.array(marks[doc]), pa.array((a - doc_first).astype(np.int32)),
         pa.array((b - doc_first).astype(np.int32)),
         pa.array([data[x:y] if s else None for x, y, s in zip(lo, hi, sent.tolist())], pa.binary())], schema=PACK)


def _parcels(settled: _Settled, least: np.ndarray, common_groups: np.ndarray, k: int, lots: int):
    """The packs of a batch of documents, dealt into lots by bucket; each lot travels compressed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches, 4096):
            text, shared = (batch.column(batch.schema.get_field_index(c)) for c in ("_text", "_shared"))
            keys, marks = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False)
                           for c in ("_key", "_mark"))
            packs = []
            for block in text_blocks(text):
                rows = slice(block.first, block.first + len(block.offsets) - 1)
                packs.append(_pack(_Windows(block, k, common_groups), settled, least, keys[rows], marks[rows],
                                   shared[rows], k))
            table = pa.Table.from_batches(packs, schema=PACK).combine_chunks()
            lot = mix(table["bucket"].to_numpy().view(np.uint64)) % np.uint64(lots)
            order = np.argsort(lot, kind="stable")
            table, lot = table.take(pa.array(order)).combine_chunks(), lot[order]
            used, begin = np.unique(lot, return_index=True)
            parcels = []
            for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(lot)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, PACK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_table(table.slice(a, b - a))
                parcels.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(parcels, pa.binary())],
                                             names=["lot", "parcel"])
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parcel in batch.column(1):
            yield from pa.ipc.open_stream(parcel.as_buffer())


def _repeated(k: int):
    """Word ranges covered by windows that an earlier document has.  Rows come sorted by bucket and
    key, so the first sight of a window is its earliest document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen, packs, waiting = None, {}, {}, None

        def repeats(key: int, packed: bytes) -> list[bool]:
            earlier = packs.setdefault(packed, key)
            if earlier != key:
                return None
            spaces = [-1]
            at = packed.find(b" ")
            while at >= 0:
                spaces.append(at)
                at = packed.find(b" ", at + 1)
            spaces.append(len(packed))
            return [seen.setdefault(packed[spaces[i] + 1:spaces[i + k]], key) != key for i in range(len(spaces) - k)]

        for batch in batches:
            buckets, keys, marks, firsts, lasts = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            packed = batch.column(5)
            out: list[tuple[int, int, int, int]] = []
            alone = np.zeros(len(buckets), dtype=bool)  # sole row of its bucket in the middle of a batch
            alone[1:-1] = (buckets[1:-1] != buckets[:-2]) & (buckets[1:-1] != buckets[2:])
            settled = packed.is_null().to_numpy(zero_copy_only=False)
            for r in np.flatnonzero(settled).tolist():
                out.append((keys[r], marks[r], firsts[r], lasts[r]))
            for r in np.flatnonzero(~alone & ~settled).tolist():
                if buckets[r] != bucket:
                    bucket, seen, packs, waiting = buckets[r], {}, {}, (keys[r], packed[r].as_py())
                    continue
                key, string = keys[r], packed[r].as_py()
                if waiting:  # the first row of a bucket is only cut up when a second one comes
                    repeats(*waiting)
                    waiting = None
                found = repeats(key, string)
                if found is None:
                    out.append((key, marks[r], firsts[r], lasts[r]))
                elif any(found):
                    for a, b in zip(*_runs(np.array(found))):
                        if found[a]:
                            out.append((key, marks[r], firsts[r] + a, firsts[r] + b + k - 1))
            key, mark, first, last = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), pa.array(mark, pa.int64()), pa.array(first, pa.int32()),
                 pa.array(last, pa.int32())], names=["key", "mark", "first", "last"])
    return run


def repeated_ranges(docs: DataFrame, k: int) -> DataFrame:
    """Word ranges (``first`` to ``last``, from 0) that repeat an earlier document, by ``key`` and
    ``mark``; ranges of one document may overlap."""
    texts = docs.select("_key", "_text")
    groups, strings = _common(texts, k)
    settled = _Settled(strings)
    least = _first_keys(texts, settled, k) if strings else np.empty(0, dtype=np.int64)
    same = Window.partitionBy("minimiser")
    shared = (texts.mapInArrow(_minimisers(settled, groups, k), "minimiser long, _key long")
              .withColumn("_others", F.min("_key").over(same) != F.max("_key").over(same)).where("_others")
              .groupBy("_key").agg(F.collect_set("minimiser").alias("_shared")))
    lots = LOTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All columns go along, so that this join and the one that cuts the texts share one exchange.
    return (docs.join(shared, "_key", "left")
            .mapInArrow(_parcels(settled, least, groups, k, lots), "lot long, parcel binary").repartition("lot")
            .mapInArrow(_unpacked, "bucket long, key long, mark long, first int, last int, packed binary")
            .sortWithinPartitions("bucket", "key")
            .mapInArrow(_repeated(k), "key long, mark long, first int, last int"))


def _cut(keep_layout: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches, 512):
            column = pa.array(batch.column(0)).cast(pa.large_binary())
            texts, counts, removed = [], [], []
            for text, mark, ranges in zip(column.to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or b"").split()
                kept = np.ones(len(words), dtype=bool)
                for r in ranges or ():
                    if r["mark"] == mark:  # else it belongs to another row with the same key
                        kept[r["first"]:r["last"] + 1] = False
                gone = len(words) - int(kept.sum())
                if keep_layout and not gone:
                    texts.append(text)
                else:
                    texts.append(b" ".join(w for w, k in zip(words, kept.tolist()) if k) if gone else b" ".join(words))
                counts.append(len(words))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), *batch.columns[3:]],
                names=["_kept", "_n_words", "_n_removed", *batch.schema.names[3:]])
    return run


def without_repeats(docs: DataFrame, k: int = 13, keep_layout: bool = True, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """All documents without the words covered by a ``k``-word window whose word sequence also starts
    in a document with a smaller key, with ``n_words`` before and ``n_removed``.

    Windows are judged on the input, so what is removed does not depend on any order of work.  The
    remaining words are joined by single spaces; with ``keep_layout`` a text that loses nothing
    stays as it is, a null included (else it becomes empty).  Texts under ``k`` words never change.
    Rows with equal keys keep their common windows, and a row without a key comes last.  Columns of ``docs``
    named ``n_words`` or ``n_removed`` are replaced.
    """
    keyed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("_key"),
                        F.xxhash64(text).alias("_mark"), F.col(text).alias("_text"), row_of(docs, text))
    ranges = (repeated_ranges(keyed, k).groupBy(F.col("key").alias("_key"))
              .agg(F.collect_list(F.struct("mark", "first", "last")).alias("_ranges")))
    joined = keyed.join(ranges, "_key", "left").select("_text", "_mark", "_ranges", "_doc")
    cut = joined.mapInArrow(_cut(keep_layout), T.StructType([
        T.StructField("_kept", T.StringType()), T.StructField("_n_words", T.LongType()),
        T.StructField("_n_removed", T.LongType()), joined.schema["_doc"]]))
    return cut.select(*spread_out(docs, {text: F.col("_kept")},
                                  {"n_words": F.col("_n_words"), "n_removed": F.col("_n_removed")}))
