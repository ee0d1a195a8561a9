"""Document quality by co-training two views of a document.

One classifier sees what a text consists of, the other what is known about the
page around it: source, language, length and lines.  Each labels unlabelled
documents it is sure about, and the other learns from them in the next round.
At the end both are calibrated on labelled documents that neither learnt from,
and the calibrated views together score every document.

All unlabelled documents take part.  Their features are written once; each step
of a fit is one pass over them in which the tasks add up gradients, so only sums
reach the driver.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.columns import row_of, spread_out
from cohortlane.llm.labelled import labelled_sample
from cohortlane.llm.textbatch import TextBlock, mix, split_words, text_blocks, word_hashes
from cohortlane.session import materialize

ship_by_value(sys.modules[__name__])

SOURCE_SLOTS = 32
LANG_SLOTS = 8
CONTENT_FEATURES = 13
PAGE_FEATURES = SOURCE_SLOTS + LANG_SLOTS + 5
INPUTS = ("text", "source", "lang", "n_chars")
LEAST_SURE = 0.9
# All unlabelled documents together weigh this many times as much as the labelled ones, but none more than one of those.
UNLABELLED_WEIGHT = 3.0
# Classes of 0.05 in which logits between -30 and 30 are counted.
CLASSES = 1201


def _per_doc(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[offsets]).astype(float)


def content_features(block: TextBlock) -> np.ndarray:
    """What each text consists of: shares of capitals, digits, signs and symbols, word lengths, and how
    much its words and pairs of words repeat."""
    data, offsets = block.data, block.offsets
    words, n = split_words(block), len(offsets) - 1
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.bincount(words.doc, minlength=n), 1)
    kinds = np.zeros(256, dtype=np.uint8)
    for kind, signs in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?",
                                  b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
        kinds[list(signs)] = kind
    kinds = kinds[data]
    columns = [_per_doc(kinds == k, offsets) / size for k in range(1, 6)]
    letters = (data | 32) - 97 < 26
    bare = _per_doc(np.diff(np.concatenate([[0], np.cumsum(letters | (data >= 128))])[
        np.stack([words.starts, words.ends])], axis=0)[0] == 0, np.searchsorted(words.doc, np.arange(n + 1)))
    columns += [bare / count, np.log1p(_per_doc((data & 0xC0) != 0x80, offsets) / count)]
    hashes = word_hashes(block, words)
    pairs = mix(hashes[:-1] + np.uint64(3) * hashes[1:])[words.doc[:-1] == words.doc[1:]] if len(hashes) else hashes
    pair_doc = words.doc[:-1][words.doc[:-1] == words.doc[1:]] if len(hashes) else words.doc
    for values, doc in ((hashes, words.doc), (pairs, pair_doc)):
        total = np.maximum(np.bincount(doc, minlength=n), 1)
        _, first, times = np.unique(mix(values ^ mix(doc.astype(np.uint64))), return_index=True, return_counts=True)
        most = np.zeros(n)
        np.maximum.at(most, doc[first], times)
        columns += [np.bincount(doc[first], minlength=n) / total, most / total, np.log1p(total) / 10]
    return np.stack(columns, axis=1)


def page_features(source: list[str | None], lang: list[str | None], n_chars: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Source and language by hashed slot, the length the page states, and its lines."""
    out = np.zeros((len(source), PAGE_FEATURES))
    rows = np.arange(len(source))
    out[rows, [zlib.crc32((s or "").encode()) % SOURCE_SLOTS for s in source]] = 1
    out[rows, [SOURCE_SLOTS + zlib.crc32((s or "").encode()) % LANG_SLOTS for s in lang]] = 1
    size = np.log1p(np.maximum(np.nan_to_num(n_chars.astype(float)), 0))
    out[:, -5:] = np.stack([size / 10, (size / 10) ** 2, np.isnan(n_chars.astype(float)), np.log1p(lines) / 5,
                            (np.log1p(lines) - size) / 10], axis=1)
    return out


class Logistic(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread @ self.weights[1:] + self.weights[0], -30, 30)

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))

    def sums(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Hessian of the rows' log-likelihood, with the gradient as its last column."""
        z, p = np.column_stack([np.ones(len(x)), (x - self.centre) / self.spread]), self.chance(x)
        return np.column_stack([(z * (weight * p * (1 - p))[:, None]).T @ z, z.T @ (weight * (y - p))])

    def step(self, sums: np.ndarray, penalty: float) -> tuple[Logistic, float]:
        """The model after a Newton step, and the largest change.  The intercept is hardly penalised, so
        without any rows the chance is one half."""
        ridge = np.full(len(self.weights), penalty)
        ridge[0] = 1e-2
        step = np.linalg.solve(sums[:, :-1] + np.diag(ridge), sums[:, -1] - ridge * self.weights)
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        return self._replace(weights=self.weights + step), float(np.abs(step).max())


def untrained(n: float, total: np.ndarray, squares: np.ndarray) -> Logistic:
    """A model without weights that knows the mean and spread of ``n`` rows from their sums."""
    centre = total / max(n, 1)
    spread = np.sqrt(np.maximum(squares / max(n, 1) - centre ** 2, 1e-6)) if n else np.ones(len(total))
    return Logistic(centre, spread, np.zeros(len(total) + 1))


def fit_logistic(model: Logistic, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
    """Ridge logistic regression on rows at hand."""
    for _ in range(30):
        model, change = model.step(model.sums(x, y, np.ones(len(x))), penalty)
        if change < 1e-6:
            break
    return model


class QualityModel(NamedTuple):
    content: Logistic
    page: Logistic
    joint: Logistic

    def chance(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return self.joint.chance(np.column_stack([self.content.logit(content), self.page.logit(page)]))


def _views(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, :CONTENT_FEATURES], x[:, CONTENT_FEATURES:]


def _added_up(features: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the ``size`` numbers that ``of_rows`` finds for a block of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
                total += of_rows(x.reshape(batch.num_rows, -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)],
                                         names=["place", "value"])

    sums = (features.select("x").mapInArrow(run, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())  # ``size`` rows
    out = np.zeros(size)
    out[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out


class Handed(NamedTuple):
    """What a view hands on: label 0 up to one logit and label 1 from another, with a weight for each."""
    low: float
    high: float
    low_weight: float
    high_weight: float

    def labels(self, logit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((logit >= self.high).astype(float),
                np.where(logit >= self.high, self.high_weight, np.where(logit < self.low, self.low_weight, 0.0)))


def handed_on(counts: np.ndarray, share: float, good: float) -> Handed:
    """The surest documents by their number per class of logits: ``share`` of all, in proportion to the
    labels' frequency, if their chance is at least ``LEAST_SURE``.  Documents in the class at the border
    all count, with less weight, so it makes no difference how many are equal."""
    edges, sure = np.linspace(-30, 30, CLASSES) - 0.025, np.log(LEAST_SURE / (1 - LEAST_SURE))

    def border(ordered: np.ndarray, allowed: np.ndarray, quota: float) -> tuple[int, float]:
        upto = np.cumsum(ordered)[:int(allowed.sum())]
        taken = min(int(np.searchsorted(upto, quota)) + 1, len(upto))
        return taken, min(1.0, quota / max(upto[taken - 1], 1e-12))

    total = share * counts.sum()
    low, low_weight = border(counts, edges + 0.05 <= -sure, total * (1 - good))
    high, high_weight = border(counts[::-1], edges[::-1] >= sure, total * good)
    return Handed(edges[low], edges[CLASSES - high], low_weight, high_weight)


def trusted(handed: Handed, teacher: np.ndarray, student: np.ndarray, y: np.ndarray) -> Handed:
    """Without the labels on which the teacher is wrong more often than the student, judged by both views'
    logits for labelled rows that neither learnt from.  A weak view could else spoil a strong one."""
    label, weight = handed.labels(teacher)
    wrong = [[((said != y) & (weight > 0) & (label == side)).sum() for said in (label, student >= 0)] for side in (0, 1)]
    return handed._replace(low_weight=handed.low_weight * bool(wrong[0][0] <= wrong[0][1]),
                           high_weight=handed.high_weight * bool(wrong[1][0] <= wrong[1][1]))


def co_train(x: np.ndarray, labels: np.ndarray, held: np.ndarray, unlabelled: DataFrame, rounds: int = 5,
             share: float = 0.05) -> QualityModel:
    """Fit both views on labelled rows and on each other's confident labels for all unlabelled ones.

    In every round each view labels the rows it is surest about, a further ``share`` of all of them.
    Rows that are ``held`` back decide which labels are passed on, and serve for calibration.
    """
    width = x.shape[1]
    moments = _added_up(unlabelled, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)]),
                        2 * width + 1)
    everything = moments + np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)])
    models = [untrained(everything[0], *view) for view in _views(everything[1:].reshape(2, width))]
    known, y = _views(x[~held]), labels[~held].astype(float)
    models = [fit_logistic(m, v, y) for m, v in zip(models, known)]
    if moments[0] and len(y):
        weight = min(1.0, UNLABELLED_WEIGHT * len(y) / moments[0])
        for turn in range(1, rounds + 1):
            models = _taught(models, known, y, _views(x[held]), labels[held], unlabelled, share * turn, weight)
    logits = np.column_stack([m.logit(v) for m, v in zip(models, _views(x[held]))])
    joint = untrained(len(logits), logits.sum(axis=0), (logits ** 2).sum(axis=0))
    return QualityModel(*models, fit_logistic(joint, logits, labels[held].astype(float), 0.1))


def _taught(models: list[Logistic], known: tuple[np.ndarray, np.ndarray], y: np.ndarray,
            held: tuple[np.ndarray, np.ndarray], held_y: np.ndarray, unlabelled: DataFrame, share: float,
            weight: float) -> list[Logistic]:
    """Both views after one exchange of labels."""
    teachers = list(models)

    def classes(x: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(np.rint((m.logit(v) + 30) * 20).astype(int), minlength=CLASSES)
                               for m, v in zip(teachers, _views(x))])

    counts = _added_up(unlabelled, classes, 2 * CLASSES).reshape(2, CLASSES)
    logits = [m.logit(v) for m, v in zip(teachers, held)]
    handed = [trusted(handed_on(c, share, y.mean()), own, other, held_y)
              for c, own, other in zip(counts, logits, logits[::-1])]
    sizes = [len(m.weights) * (len(m.weights) + 1) for m in models]
    for _ in range(8):
        def learnt(x: np.ndarray, models: list[Logistic] = models) -> np.ndarray:
            views = _views(x)
            given = [h.labels(t.logit(v)) for h, t, v in zip(handed, teachers, views)]
            return np.concatenate([m.sums(v, label, weight * sure).ravel()
                                   for m, v, (label, sure) in zip(models, views, given[::-1])])

        parts = np.split(_added_up(unlabelled, learnt, sum(sizes)), [sizes[0]])
        moved = [m.step(m.sums(v, y, np.ones(len(y))) + part.reshape(len(m.weights), -1), 1.0)
                 for m, v, part in zip(models, known, parts)]
        models = [m for m, _ in moved]
        if max(change for _, change in moved) < 1e-2:
            break
    return models


def _batch_features(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, lines = [np.zeros((0, CONTENT_FEATURES))], [np.zeros(0)]
    for block in text_blocks(text):
        content.append(content_features(block))
        lines.append(_per_doc(block.data == 10, block.offsets))
    return np.concatenate(content), page_features(source.to_pylist(), lang.to_pylist(),
                                                  n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False),
                                                  np.concatenate(lines))


def _features(docs: DataFrame, *others: str) -> DataFrame:
    """Both views of each document in one array ``x``, and the columns ``others``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.column_stack(_batch_features(*batch.columns[:4])).astype(np.float32)
            rows = pa.ListArray.from_arrays(np.arange(len(both) + 1, dtype=np.int32) * both.shape[1], both.ravel())
            yield pa.RecordBatch.from_arrays([rows, *batch.columns[4:]], names=["x", *others])

    picked = docs.select(*INPUTS, *others)
    return picked.mapInArrow(run, T.StructType([T.StructField("x", T.ArrayType(T.FloatType())), *picked.schema.fields[4:]]))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = 3000) -> QualityModel:
    """Co-train on at most ``labelled`` rows of ``labels`` (column ``quality``, 0 or 1) and on all documents
    that have no label.  A third of the labelled rows, chosen by a hash of their key, is kept back for calibration."""
    docs = docs.select("doc_id", *INPUTS)
    sample = labelled_sample(docs, labels, "quality", labelled).withColumn("_place", F.xxhash64("doc_id", F.lit("place")))
    rows = _features(sample, "_label", "_place").toArrow().sort_by("_place")
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, CONTENT_FEATURES + PAGE_FEATURES).astype(float)
    marked = labels.where(F.col("quality").isNotNull()).select("doc_id")
    unlabelled = materialize(_features(docs, "doc_id").join(marked, "doc_id", "left_anti").select("x"))
    return co_train(x, rows["_label"].to_numpy(), rows["_place"].to_numpy() % 3 == 2, unlabelled)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All documents with ``quality``, the chance that they are good, in place of a column of that name.  Needs
    the columns ``text``, ``source``, ``lang`` and ``n_chars``; a null text counts as empty, other nulls are
    a value of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = _batch_features(*batch.columns[:4])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), pa.array(model.chance(*views))],
                                             names=["_text", "_doc", "_quality"])

    # The text travels once, beside the row of all other columns.
    rows = docs.select(F.col("text").alias("_text"), *INPUTS[1:], row_of(docs, "text"))
    scored = rows.mapInArrow(run, T.StructType([rows.schema["_text"], rows.schema["_doc"],
                                                T.StructField("_quality", T.DoubleType())]))
    return scored.select(*spread_out(docs, {"text": F.col("_text")}, {"quality": F.col("_quality")}))
