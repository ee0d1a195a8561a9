"""Packing of tokenized documents into fixed-length sequences by the sum-of-squares rule."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.textbatch import row_parts
from cohortlane.llm.vocabulary import encoder, read_byte_pairs

ship_by_value(sys.modules[__name__])

# Documents that one task packs together: enough for tight sequences, few enough for one task.
DOCS_PER_PACKER = 16384

# Runs of white space too long for the look-ahead of the split pattern.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text.  A very long run of white space is encoded apart, as the one piece that the split
    pattern makes of it: all of it at the end of a text, else all but its last character."""
    ids: list[int] = []
    at = 0
    for run in LONG_BLANK.finditer(text):
        ends = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() if ends else run.end() - 1
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


class SumOfSquares:
    """Open sequences by the gap they have left.

    Of the open sequences with room, a piece goes to the one after which the sum over all gaps of
    (open sequences with that gap) squared is smallest.  That keeps many different gaps open, so
    later pieces find one they fill exactly.  A new sequence is opened only when none has room.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the piece, and the piece's offset in it."""
        count = self.count
        gaps = length + np.flatnonzero(count[length:self.capacity])
        if len(gaps):
            # Moving a sequence from gap g to g - length changes the sum by 2 (N[g - length] - N[g] + 1),
            # or by 1 - 2 N[g] if it is then full.
            change = np.where(gaps > length, 2 * (count[gaps - length] - count[gaps] + 1), 1 - 2 * count[gaps])
            gap = int(gaps[change.argmin()])
            sequence = self.open[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence = self.capacity, self.sequences
            self.sequences += 1
        left = gap - length
        if left:
            self.open[left].append(sequence)
            count[left] += 1
        return sequence, self.capacity - gap


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``: ``key``,
    ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).  Only a document that is
    longer is cut; then all pieces but the first are full."""
    # An encoder pickles as its vocabulary and is rebuilt once in each worker process.
    shared = docs.sparkSession.sparkContext.broadcast(encoder(read_byte_pairs(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_parts(batches, 256):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(part.column(1).to_pylist()):
                tokens = np.array([*token_ids(shared.value, text or ""), end_id], dtype="<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=[key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, packers: int, capacity: int = 1024, key: str = "doc_id") -> DataFrame:
    """The pieces with ``sequence_id`` and their gapless ``offset`` in that sequence.

    Pieces are dealt to ``packers`` tasks at random; each packs its share, longest first, and keeps
    only the open sequences' numbers by gap.  The order within a task is fixed, so a task that runs
    again packs the same way.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
        for batch in row_parts(batches, 1024):
            lengths = batch.column(batch.schema.get_field_index("length")).to_pylist()
            places = [packer.place(n) for n in lengths]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in places], pa.int64()),
                 pa.array([o for _, o in places], pa.int64())], names=[*batch.schema.names, "sequence_id", "offset"])

    dealt = (pieces.withColumn("_share", F.xxhash64(*pieces.columns)).repartition(packers, "_share")
             .sortWithinPartitions(F.desc("length"), "_share", key, "piece").drop("_share"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id",
                   text: str = "text", content: Column | None = None) -> DataFrame:
    """Every document's pieces with their token ids and place in the packed sequences.

    Where ``content``, an expression over ``ids``, is all that is wanted of them, it travels in their place.

    A null or empty text is one piece that holds only the end id.  Repeated rows are packed as
    documents of their own.  An empty table gives no sequences.
    """
    packers = max(1, -(-docs.count() // DOCS_PER_PACKER))
    pieces = token_pieces(docs, vocabulary, capacity, end_id, key, text)
    if content is not None:
        pieces = pieces.select(key, "piece", "start", "length", content)
    return pack(pieces, packers, capacity, key)
