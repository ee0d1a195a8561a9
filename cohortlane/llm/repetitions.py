"""Runs of repeated words: stretches of a text in which a phrase follows itself over and over.

Squares, a phrase twice in a row, are caught as words are appended.  Every completed block of a
power of two of words is a catcher: it waits for its own words to come again two to four block
lengths later.  A square of such a period holds a whole block in its first half, and that block
comes again one period on, so each square is caught.  Each appended word completes one suffix per
block length, and only two catchers can be waiting for it there.  From a catch, comparisons to both
sides give the whole stretch that keeps the period, and squares of one stretch merge into one run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.textbatch import Words, mix, row_parts, single_spaced, split_words, text_blocks, word_hashes

ship_by_value(sys.modules[__name__])

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Runs(NamedTuple):
    """First word, end and smallest period of each run, in order of start and period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class Appended:
    """Words appended so far, with a name for the block of each power of two that begins at each word.

    Blocks have equal names if their words are equal.  Texts stand one after another; ``low`` and
    ``high`` bound the text of each word.
    """

    def __init__(self, words: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.low, self.high, self.names = low, high, [words]
        longest = int((high - low).max(initial=0))
        while 1 << len(self.names) <= longest:
            names, size = self.names[-1], 1 << len(self.names) - 1
            second = np.concatenate([names[size:], np.zeros(min(size, len(names)), dtype=np.uint64)])
            self.names.append(mix(names * np.uint64(0x9E3779B97F4A7C15) + mix(second)))

    def _agreeing(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on (``step`` 1) or before them (-1), within the text."""
        low, high = self.low[b], self.high[b]
        a, b, begin = a.copy(), b.copy(), b
        for level in reversed(range(len(self.names))):
            names, size = self.names[level], 1 << level
            if step > 0:
                room = np.flatnonzero(b + size <= high)
                met = room[names[a[room]] == names[b[room]]]
            else:
                room = np.flatnonzero(a - size >= low)
                met = room[names[a[room] - size] == names[b[room] - size]]
            a[met] += step * size
            b[met] += step * size
        return np.abs(b - begin)

    def _catches(self, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Suffixes that meet a catcher of ``1 << level`` words, and the distance; one for each stretch."""
        names, size = self.names[level], 1 << level
        rows = len(names) // size
        suffixes, catchers = names[:rows * size].reshape(rows, size), names[:rows * size:size]
        for back in (2, 3):
            at = np.flatnonzero(suffixes[back:] == catchers[:max(rows - back, 0), None]) + back * size
            catcher = (at // size - back) * size
            at = at[(catcher >= self.low[at]) & (at + size <= self.high[at])]
            at = at[~np.isin(at - size, at, assume_unique=True)]
            yield at, at - (at // size - back) * size

    def runs(self, least_words: int, least_powers: int) -> Runs:
        """All runs of at least ``least_words`` words and ``least_powers`` periods (2 or more)."""
        words, found = self.names[0], []
        twice = np.flatnonzero(words[1:] == words[:-1]) + 1
        twice = twice[twice > self.low[twice]]
        catches = [(1, twice[~np.isin(twice - 1, twice, assume_unique=True)], None)]
        catches += [(1 << level, *catch) for level in range(len(self.names) - 2) for catch in self._catches(level)]
        for size, at, period in catches:
            if not len(at):
                continue
            period = np.ones(len(at), dtype=np.int64) if period is None else period
            start = at - period - self._agreeing(at - period, at, -1)
            inside = at + size < self.high[at]
            end = at + size
            end[inside] += self._agreeing((end - period)[inside], end[inside], 1)
            keep = end - start >= np.maximum(least_words, least_powers * period)
            found.append(np.stack([start, end, period])[:, keep])
        start, end, period = np.concatenate([np.zeros((3, 0), dtype=np.int64), *found], axis=1)
        # A stretch also has the multiples of its period; the smallest comes first.
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        new = np.ones(len(start), dtype=bool)
        new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
        start, end, period = start[new], end[new], period[new]
        order = np.lexsort((period, start))
        return Runs(start[order], end[order], period[order])


def find_runs(hashes: np.ndarray, words: Words, texts: int, least_words: int, least_powers: int) -> Runs:
    bounds = np.searchsorted(words.doc, np.arange(texts + 1))
    return Appended(hashes, bounds[words.doc], bounds[words.doc + 1]).runs(least_words, least_powers)


def _collapsed(spaced, first: int, last: int, gone: np.ndarray) -> str:
    """The words ``first`` to ``last - 1`` without those marked in ``gone``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[first:last], [True]]).astype(np.int8))) + first
    return b" ".join(spaced.data[spaced.starts[a]:spaced.ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])).decode()


def collapsed_repetitions(docs: DataFrame, least_words: int = 6, least_powers: int = 4, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Every document's runs of repeated words, and its text with each run cut down to its first period.

    Returns ``key``, ``runs`` (first word from 0, words and smallest period of each, by start and then
    period) and ``text`` (the kept words, joined by one space).  A run has at least ``least_words``
    words and ``least_powers`` periods, and no neighbouring word continues it.  A null or empty text
    has no runs and an empty text; repeated rows are handled one by one, and other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_parts(batches, 1024):
            for block in text_blocks(part.column(1)):
                words, n = split_words(block), len(block.offsets) - 1
                runs = find_runs(word_hashes(block, words), words, n, least_words, least_powers)
                first = np.searchsorted(words.doc, np.arange(n + 1))
                change = np.zeros(len(words.doc) + 1, dtype=np.int64)
                np.add.at(change, runs.start + runs.period, 1)
                np.add.at(change, runs.end, -1)
                gone, spaced = np.cumsum(change)[:-1] > 0, single_spaced(block, words)
                texts = [_collapsed(spaced, a, b, gone) for a, b in zip(first, first[1:])]
                fields = [runs.start - first[words.doc[runs.start]], runs.end - runs.start, runs.period]
                listed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(runs.start, first), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column(0).slice(block.first, n), listed, pa.array(texts, pa.string())],
                                                 names=[key, "runs", "text"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, runs {RUNS}, text string")
