"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the average of the vectors of its character n-grams, a text the
average of its words, and a linear softmax reads the text's vector.  Vectors and
softmax are trained together.  A misspelt word still shares most n-grams with
the word it stands for, and so most of its vector.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.labelled import labelled_sample
from cohortlane.llm.textbatch import SpanHasher, TextBlock, split_words, text_blocks, word_hashes

ship_by_value(sys.modules[__name__])

BUCKET_BITS = 18
NGRAMS = (3, 4, 5)


class Bags(NamedTuple):
    """Sparse texts: the n-gram buckets of row i are at ``splits[i]`` to ``splits[i + 1]``; each text's
    weights add up to 1."""

    splits: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray


class SubwordModel(NamedTuple):
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def subword_scores(self) -> np.ndarray:
        """What each bucket adds to the log-odds of label 1: averaging and the softmax's inputs are linear."""
        return (self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)


def _letters() -> np.ndarray:
    """Bytes as they count for words: A-Z in lower case, digits and non-ASCII as they are, the rest blank."""
    table = np.full(256, 32, dtype=np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalnum():
            table[b] = ord(chr(b).lower()) if b < 128 else b
    return table


def distinct_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The document and the number of the distinct word of every word, and the n-gram buckets of the
    distinct words with the word each belongs to."""
    block = block._replace(data=_letters()[block.data])
    words = split_words(block)
    _, first, which = np.unique(word_hashes(block, words), return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    lengths = ends - starts + 2
    begin = np.cumsum(lengths) - lengths
    marked = np.full(lengths.sum(), ord("<"), dtype=np.uint8)  # every distinct word as <word>
    inside = np.arange(len(marked)) - np.repeat(begin, lengths)
    middle = (inside > 0) & (inside < np.repeat(lengths, lengths) - 1)
    marked[middle] = block.data[(np.repeat(starts, lengths) + inside - 1)[middle]]
    marked[begin + lengths - 1] = ord(">")
    hasher, word = SpanHasher(marked), np.repeat(np.arange(len(first)), lengths)
    buckets, owners = [hasher(begin, begin + lengths)], [np.arange(len(first))]
    for n in NGRAMS:
        at = np.arange(max(len(marked) - n + 1, 0))
        at = at[word[at] == word[at + n - 1]]
        buckets.append(hasher(at, at + n))
        owners.append(word[at])
    hashed = np.concatenate(buckets) >> np.uint64(64 - BUCKET_BITS)
    return words.doc, which, hashed.astype(np.int64), np.concatenate(owners)


def _bags(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    doc, which, buckets, owner = distinct_words(block)
    order = np.argsort(owner, kind="stable")
    buckets, per_word = buckets[order], np.bincount(owner)
    begin = np.cumsum(per_word) - per_word
    splits = np.searchsorted(doc, np.arange(len(block.offsets)))
    for a, b in zip(splits, splits[1:]):
        words, counts = np.unique(which[a:b], return_counts=True)
        n = per_word[words]
        at = np.arange(n.sum()) + np.repeat(begin[words] - np.cumsum(n) + n, n)
        found, place = np.unique(buckets[at], return_inverse=True)
        yield found, np.bincount(place, weights=np.repeat(counts / n, n) / max(b - a, 1), minlength=len(found))


def subword_bags(docs: DataFrame, text: str = "text", label: str = "_label") -> tuple[Bags, np.ndarray]:
    """Texts of a bounded sample as sparse bags, with their labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [p for block in text_blocks(batch.column(0)) for p in _bags(block)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0].astype(np.int32) for p in pairs], pa.list_(pa.int32())),
                 pa.array([p[1].astype(np.float32) for p in pairs], pa.list_(pa.float32())), batch.column(1)],
                names=["buckets", "weights", "label"])

    rows = (docs.select(text, label).mapInArrow(run, "buckets array<int>, weights array<float>, label int")
            .toArrow().combine_chunks())
    if not rows.num_rows:
        empty = np.empty(0)
        return Bags(np.zeros(1, dtype=np.int64), empty.astype(np.int64), empty), empty.astype(np.int64)
    buckets, weights = rows["buckets"].combine_chunks(), rows["weights"].combine_chunks()
    lengths = buckets.value_lengths().to_numpy(zero_copy_only=False)
    return (Bags(np.concatenate([[0], np.cumsum(lengths)]), buckets.flatten().to_numpy(), weights.flatten().to_numpy()),
            rows["label"].to_numpy())


def train(bags: Bags, labels: np.ndarray, size: int = 4, epochs: int = 50, rate: float = 0.2, scale: float = 30.0,
          decay: float = 1e-4, fewest: int = 5, seed: int = 11) -> SubwordModel:
    """Fit vectors and softmax together on all texts by momentum steps on the cross-entropy.

    ``scale`` multiplies the averages, since a few words decide about a long text.  N-grams count by
    the squared logarithm of their rarity, and those in under ``fewest`` texts not at all: what many
    texts share and what only one has say little about a label.  One step size holds for all vectors,
    so an n-gram moves as far as the texts agree on it.  Without texts the model finds both labels
    equally likely.
    """
    random = np.random.default_rng(seed)
    used, column, texts = np.unique(bags.buckets, return_inverse=True, return_counts=True)
    n, filled = len(labels), np.flatnonzero(np.diff(bags.splits))
    rarity = np.where(texts >= fewest, scale * np.log(max(n, 1) / np.maximum(texts, 1)) ** 2, 0)
    vectors = random.normal(0, 0.01, (size, len(used))).astype(np.float32)
    softmax = random.normal(0, 0.3, (size, 2))
    bias = np.zeros(2)
    if len(filled):
        row = np.repeat(np.arange(n, dtype=np.int32), np.diff(bags.splits))
        weight = (rarity[column] * bags.weights).astype(np.float32)
        by_bucket = np.argsort(column, kind="stable")
        firsts = np.searchsorted(column[by_bucket], np.arange(len(used)))
        row_in_order, weight_in_order = row[by_bucket], weight[by_bucket]
        column, starts, wanted = column.astype(np.int32), bags.splits[:-1][filled], np.eye(2)[labels]
        del by_bucket, row
        values = (vectors, softmax, bias)
        mean, square = [np.zeros_like(v) for v in values], [0.0] * 3
        for epoch in range(1, epochs + 1):
            hidden = np.zeros((n, size))
            for part, vector in enumerate(vectors):
                hidden[filled, part] = np.add.reduceat(vector[column] * weight, starts)
            logits = hidden @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - wanted) / n
            back = (error @ softmax.T).T.astype(np.float32)
            slope = np.stack([np.add.reduceat(part[row_in_order] * weight_in_order, firsts) for part in back])
            for i, slope in enumerate((slope + np.float32(decay) * vectors, hidden.T @ error, error.sum(axis=0))):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (float((slope ** 2).max()) - square[i])
                step = rate / (1 - 0.9 ** epoch) / (np.sqrt(square[i] / (1 - 0.999 ** epoch)) + 1e-12)
                values[i][...] -= step * mean[i]
    every = np.zeros((1 << BUCKET_BITS, size))
    every[used] = vectors.T * rarity[:, None]
    return SubwordModel(every, softmax, bias)


def score(docs: DataFrame, model: SubwordModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the chance of label 1, of every whole text.  A text without words, or a
    null, is scored by the softmax's bias alone."""
    parts, bias = model.subword_scores(), float(model.bias[1] - model.bias[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = []
            for block in text_blocks(batch.column(1)):
                doc, which, buckets, owner = distinct_words(block)
                n = len(block.offsets) - 1
                words = np.bincount(owner, weights=parts[buckets]) / np.bincount(owner) if len(owner) else np.empty(0)
                logits.append(np.bincount(doc, weights=words[which], minlength=n)
                              / np.maximum(np.bincount(doc, minlength=n), 1) + bias)
            logit = np.clip(np.concatenate(logits) if logits else np.empty(0), -500, 500)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-logit)))],
                                             names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, where=None, rows: int = 2000, key: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> DataFrame:
    """Train on at most ``rows`` labelled documents (those of ``labels`` that meet ``where``) and score
    all documents."""
    bags, known = subword_bags(labelled_sample(docs, labels, label, rows, where, key), text)
    return score(docs, train(bags, known), key, text)
