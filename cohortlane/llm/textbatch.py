"""Vectorised word handling for Arrow batches of texts.

A word is a maximal run of bytes outside ``\\x09-\\x0D`` and ``\\x20``.  Texts are
handled as one UTF-8 byte buffer per block of documents, so splitting and
hashing cost a few array passes instead of a Python loop per word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlane.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

# Texts are worked on in blocks of about this many bytes, which bounds the working arrays.
BLOCK_BYTES = 1 << 18
WHITESPACE = (9, 10, 11, 12, 13, 32)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class TextBlock(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch as one byte buffer."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words of a block and the document each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def row_parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that what is made of one stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """A text column as byte blocks; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = (np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None
            else np.empty(0, dtype=np.uint8))
    first = 0
    while first < n:
        stop = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        stop = min(max(stop, first + 1), n)
        part = offsets[first:stop + 1]
        yield TextBlock(first, data[part[0]:part[-1]], part - part[0])
        first = stop


def split_words(block: TextBlock) -> Words:
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.empty(0, dtype=np.int64)
        return Words(none, none, none)
    solid = np.ones(256, dtype=bool)
    solid[list(WHITESPACE)] = False
    solid = solid[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1,
                 np.searchsorted(offsets, starts, side="right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class SpanHasher:
    """64-bit hashes of slices of one sequence, from a single pass over its prefix sums."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        self.inverse = _powers(_BASE_INVERSE, n)
        self.prefix = np.zeros(n, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:-1],
                  out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])


def word_hashes(block: TextBlock, words: Words) -> np.ndarray:
    if not len(words.starts):
        return np.empty(0, dtype=np.uint64)
    return SpanHasher(block.data)(words.starts, words.ends)


class SpacedText(NamedTuple):
    """The words of a block joined by single spaces, with their byte ranges in ``data``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray


def single_spaced(block: TextBlock, words: Words) -> SpacedText:
    """Rewrite every run of white space inside a text as one space, so that equal word
    sequences are equal byte slices."""
    if not len(words.starts):
        return SpacedText(b"", words.starts, words.ends)
    blank = np.zeros(256, dtype=bool)
    blank[list(WHITESPACE)] = True
    blank = blank[block.data]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    place = np.cumsum(keep) - 1
    return SpacedText(np.where(blank, np.uint8(32), block.data)[keep].tobytes(),
                      place[words.starts], place[words.ends - 1] + 1)
