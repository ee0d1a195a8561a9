"""Document fingerprints by winnowing.

Every run of ``k`` characters is hashed, and from each window of consecutive
hashes the smallest is kept with its position, the rightmost of equal ones.  Two
texts that share a passage of at least ``window + k - 1`` characters therefore
share a kept hash, wherever the passage stands in either text.  White space
counts as one space between words, so layout alone changes nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.textbatch import row_parts, single_spaced, split_words, text_blocks

ship_by_value(sys.modules[__name__])

FINGERPRINT = T.ArrayType(T.StructType().add("position", "integer").add("hash", "long"))
# Hashes are compared by their upper bits; the lower ones give way to the place.
PLACES = np.int64((1 << 31) - 1)
# Documents that are neighbours in key order are put together, on average this many at a time.
NEIGHBOURS = 1024
# Texts fingerprinted at a time: a fingerprint takes several times the room of its text.
TEXTS = 500
BLOCK_BYTES = 1 << 16

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_SEED = np.uint64(42)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _run_hashes(code: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` characters: XXH64 of its UTF-32 form, as Spark's ``xxhash64`` gives it."""
    count = len(code) - n + 1
    single = code.astype(np.uint64)
    pairs = single[:-1] | (single[1:] << np.uint64(32))
    stirred = pairs * _P2
    if n >= 8:
        with np.errstate(over="ignore"):
            lanes = [_SEED + _P1 + _P2, _SEED + _P2, _SEED, _SEED - _P1]
        for at in range(0, n - 7, 8):
            lanes = [_turned(stirred[at + 2 * i:at + 2 * i + count] + lane, 31) * _P1 for i, lane in enumerate(lanes)]
        found = sum(_turned(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
        for lane in lanes:
            found = (found ^ (_turned(lane * _P2, 31) * _P1)) * _P1 + _P4
    else:
        found = np.full(count, _SEED + _P5)
    found = found + np.uint64(4 * n)
    for at in range(n - n % 8, n - 1, 2):
        found = _turned(found ^ (_turned(stirred[at:at + count], 31) * _P1), 27) * _P1 + _P4
    if n % 2:
        found = _turned(found ^ (single[n - 1:] * _P1), 23) * _P2 + _P3
    found = (found ^ (found >> np.uint64(33))) * _P2
    found = (found ^ (found >> np.uint64(29))) * _P3
    return (found ^ (found >> np.uint64(32))).view(np.int64)


def _kept(code: np.ndarray, starts: np.ndarray, sizes: np.ndarray, k: int,
          window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position and hash of all kept runs; text ``i`` has ``sizes[i] > 0`` characters from ``starts[i]``."""
    runs = np.maximum(sizes - k + 1, 1)
    text = np.repeat(np.arange(len(runs)), runs)
    position = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    hashes = np.empty(len(text), dtype=np.int64)
    long = np.repeat(sizes >= k, runs)
    if long.any():
        hashes[long] = _run_hashes(code, k)[(starts[text] + position)[long]]
    for n in np.unique(sizes[sizes < k]):
        short = starts[sizes == n]
        hashes[np.repeat(sizes == n, runs)] = _run_hashes(code[(short[:, None] + np.arange(n)).ravel()], int(n))[::n]
    # Each text is followed by places without a run, so that no window reaches into the next one.
    place = np.arange(len(text)) + text * (window - 1)
    keys = np.full(len(text) + len(runs) * (window - 1), np.iinfo(np.int64).max)
    keys[place] = (hashes | PLACES) - place
    least = keys[:len(keys) - window + 1].copy()
    for i in range(1, window):
        np.minimum(least, keys[i:i + len(least)], out=least)
    opens = position < np.maximum(runs - window + 1, 1)[text]
    least, text = least[place[opens]], text[opens]
    new = np.flatnonzero(np.diff(least, prepend=np.iinfo(np.int64).max))
    text = text[new]
    run = PLACES - (least[new] & PLACES) - text * (window - 1)
    return text, position[run], hashes[run]


def _fingerprints(texts: pa.Array, k: int, window: int) -> pa.Array:
    sizes, positions, hashes = np.zeros(len(texts) + 1, dtype=np.int32), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for block in text_blocks(texts, BLOCK_BYTES):
        words = split_words(block)
        if not len(words.starts):
            continue
        spaced = single_spaced(block, words)
        code = np.frombuffer(spaced.data.decode().encode("utf-32-be"), dtype="<u4")
        upto = np.cumsum((np.frombuffer(spaced.data, dtype=np.uint8) & 0xC0) != 0x80)
        filled, first = np.unique(words.doc, return_index=True)
        starts = upto[spaced.starts[first]] - 1
        ends = upto[spaced.ends[np.append(first[1:], len(words.doc)) - 1] - 1]
        text, position, found = _kept(code, starts, ends - starts, k, window)
        sizes[1 + block.first + filled] = np.bincount(text, minlength=len(filled))
        positions.append(position)
        hashes.append(found)
    kept = pa.StructArray.from_arrays([pa.array(np.concatenate(positions).astype(np.int32)), pa.array(np.concatenate(hashes))],
                                      names=["position", "hash"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), kept)


def winnow(text: Column, k: int = 8, window: int = 4) -> Column:
    """The fingerprint of a text: an array of (``position``, ``hash``), positions counted from 0 in characters
    of the single-spaced text.

    A text under ``k`` characters has one hash of all of them, and one with fewer hashes than a window
    is a single window.  A text without words, or a null, has an empty fingerprint.
    """
    @F.arrow_udf(FINGERPRINT)
    def fingerprint(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, k, window)

    return fingerprint(F.make_valid_utf8(text))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints (arrays of their hashes) as a share of all their hashes: 1 for equal ones, two
    empty ones included, 0 for those that have nothing in common."""
    shared, every = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / F.greatest(every, F.lit(1)))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: position and hash in hexadecimal, joined by ':' and separated by ','."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.hex(x["position"]), F.lit(":"), F.hex(x["hash"]))), ","))


def with_next_text(docs: DataFrame, key: str) -> DataFrame:
    """Each row of ``key`` and ``_text`` with ``_next``, the text with the next smaller key; the smallest is followed by
    the largest.

    About one key in ``NEIGHBOURS`` opens a group of the keys from it down to the next such key.  These
    keys are all that the driver sees.  Their rows also go to the end of the group before, so each
    row meets the next one in its group and texts are moved once.  Rows that share a key are paired with all
    rows of the key that follows, as a join on keys would pair them.
    """
    keys = docs.select(key)
    opening = keys.where(F.pmod(F.xxhash64(key), F.lit(NEIGHBOURS)) == 0).union(keys.agg(F.max(key))).distinct()
    heads = np.sort(opening.dropna().toArrow()[key].to_numpy())

    @F.arrow_udf("array<int>")
    def groups(keys: pa.Array) -> pa.Array:
        """A key's own group, and the one before if it opens its own."""
        values = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(heads, values)
        copied = heads[own] == values
        ends = np.cumsum(1 + copied)
        both = np.repeat(own, 1 + copied)
        both[ends[copied] - 1] = (own[copied] + 1) % len(heads)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(both.astype(np.int32)))

    order = Window.partitionBy("_group").orderBy("_copy", F.desc(key))
    return (docs.select(key, "_text", F.posexplode(groups(F.col(key))).alias("_copy", "_group"))
            .withColumn("_same", F.collect_list("_text").over(order.rangeBetween(Window.currentRow, Window.currentRow)))
            .withColumn("_after", F.lead("_same").over(order)).where(F.col("_copy") == 0)
            .select(key, F.explode("_same").alias("_text"), "_after").select(key, "_text", F.explode("_after").alias("_next")))


def edited_fingerprints(docs: DataFrame, k: int = 8, window: int = 4, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """How fingerprints react to an edit: every document's fingerprint beside that of its text with the
    last third replaced by the beginning of the next document.

    Returns ``key``, ``n_chars``, ``edited`` (the text), ``fingerprint``, ``edited_fingerprint`` and
    ``next_hashes`` (those of the next document).  The next document has the next smaller key, and the last one is followed by
    the first.  Keys must be unique and not null; a null text counts as empty.
    """
    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches, TEXTS):
            own, edited, following = (_fingerprints(batch[c], k, window) for c in ("_text", "_edited", "_next"))
            hashes = pa.ListArray.from_arrays(following.offsets, following.values.field("hash"))
            yield pa.RecordBatch.from_arrays([batch[key], batch["n_chars"], batch["edited"], own, edited, hashes],
                                             names=[f.name for f in schema])

    whole = docs.where(F.col(key).isNotNull()).select(key, F.coalesce(text, F.lit("")).alias("_text"))
    kept = F.expr("substring(_text, 1, cast(n_chars - floor(n_chars / 3) as int))")
    end = F.expr("substring(_next, 1, cast(floor(n_chars / 3) as int))")
    pairs = (with_next_text(whole, key).withColumn("n_chars", F.char_length("_text"))
             .withColumn("edited", F.concat(kept, end)).withColumn("_edited", F.col("edited"))
             .withColumns({c: F.make_valid_utf8(c) for c in ("_text", "_edited", "_next")}))
    schema = T.StructType([pairs.schema[key], pairs.schema["n_chars"], pairs.schema["edited"]])
    for name, kind in (("fingerprint", FINGERPRINT), ("edited_fingerprint", FINGERPRINT), ("next_hashes", T.ArrayType(T.LongType()))):
        schema = schema.add(name, kind)
    return pairs.mapInArrow(fingerprinted, schema)
