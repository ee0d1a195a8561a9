"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1 in a thousand dimensions.  Three letters in a row are
bound into one vector: the letters' vectors, rotated by their place, are multiplied.  The vectors of
all groups of three in a text are added up to the text's vector, those of known texts to one
prototype per language, and a text has the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.textbatch import mix, row_parts, text_blocks

ship_by_value(sys.modules[__name__])

DIMENSIONS = 1024
UNKNOWN = "und"
LETTER_BITS = 21
# Groups of three letters whose vectors are held at a time.
GROUPS_AT_A_TIME = 4096


class LanguageModel(NamedTuple):
    languages: list[str]
    prototypes: np.ndarray


def _letter_bits(letters: np.ndarray, rotation: int) -> np.ndarray:
    """One packed random vector per letter, rotated by whole bytes.  The blank between words has one too."""
    lanes = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    values = mix(mix(letters.astype(np.uint64) + np.uint64(1))[:, None] + lanes * np.uint64(0x9E3779B97F4A7C15))
    return np.roll(values.view(np.uint8).reshape(len(letters), -1), rotation, axis=1)


def _bound(groups: np.ndarray) -> np.ndarray:
    """The vectors of groups of three letters.  For packed signs, multiplying is exclusive or."""
    mask, bits = (1 << LETTER_BITS) - 1, 0
    for place in range(3):
        letters, where = np.unique(groups >> (2 - place) * LETTER_BITS & mask, return_inverse=True)
        bits = bits ^ _letter_bits(letters, 2 - place)[where]
    return np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1


def _letter_groups(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each group of three around a letter as a number, and the text it stands in.

    Case does not count, and whatever is no letter is a blank between words.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le"), dtype="<u4").astype(np.int64)
    present = np.bincount(codes)
    for code in np.flatnonzero(present):
        present[code] = code if chr(code).isalpha() else 0
    letters = present[codes]
    middle = np.flatnonzero(letters)
    groups = letters[middle - 1] << 2 * LETTER_BITS | letters[middle] << LETTER_BITS | letters[middle + 1]
    return groups, np.searchsorted(np.cumsum([len(t) + 1 for t in lowered]), middle, side="left")


def text_vectors(texts: list[str]) -> np.ndarray:
    """The bundled vector of each text, of length one; all zeros where a text has no letter."""
    groups, doc = _letter_groups(texts)
    distinct, where = np.unique(groups, return_inverse=True)
    out, order = np.zeros((len(texts), DIMENSIONS), dtype=np.float32), np.argsort(where, kind="stable")
    edges = np.searchsorted(where[order], np.arange(0, len(distinct) + GROUPS_AT_A_TIME, GROUPS_AT_A_TIME))
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        first = i * GROUPS_AT_A_TIME
        vectors = _bound(distinct[first:first + GROUPS_AT_A_TIME])
        cells = doc[order[a:b]] * len(vectors) + where[order[a:b]] - first
        times = np.bincount(cells, minlength=len(texts) * len(vectors)).reshape(len(texts), -1)
        out += times.astype(np.float32) @ vectors
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    for block in text_blocks(column):
        data = block.data.tobytes()
        yield block.first, [data[a:b].decode() for a, b in zip(block.offsets, block.offsets[1:])]


def fit_languages(docs: DataFrame, where: Column | None = None, per_language: int = 2000, languages: int = 200,
                  key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Prototypes from about ``per_language`` texts of each of the ``languages`` most frequent values of ``lang``.

    Only rows that meet ``where`` and have a language are learnt from.  They are chosen by a hash of
    their key, so the model does not depend on how the rows are stored.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.lit(True) if where is None else where))
    counts = (known.groupBy(F.col(lang).alias("_lang")).count().orderBy(F.desc("count"), "_lang").limit(languages).collect())
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS), dtype=np.float32))
    names = sorted(row["_lang"] for row in counts)
    share = docs.sparkSession.createDataFrame([(row["_lang"], per_language / row["count"]) for row in counts],
                                              "_lang string, _share double")
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    sample = (known.select(F.col(lang).alias("_lang"), F.col(text).alias("_text"), chance.alias("_chance"))
              .join(F.broadcast(share), "_lang").where("_chance < _share").select("_lang", "_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), DIMENSIONS))
        for part in row_parts(batches, 256):
            place = np.searchsorted(names, part.column(0).to_pylist())
            for first, texts in _blocks(part.column(1)):
                np.add.at(sums, place[first:first + len(texts)], text_vectors(texts))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], names=["sums"])

    # The sample is small by construction, so few tasks add it up and each returns one array.
    parts = sample.repartition(8, F.xxhash64("_text")).mapInArrow(run, "sums binary").collect()
    sums = np.sum([np.frombuffer(p["sums"]).reshape(len(names), -1) for p in parts], axis=0)
    return LanguageModel(names, (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32))


def predicted_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``, the cosine with that language's prototype (negative: 0), for every document.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows no
    language.  Of equal cosines the alphabetically first language wins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_parts(batches, 256):
            names, scores = [], []
            for _, texts in _blocks(part.column(1)):
                vectors = text_vectors(texts)
                cosines = vectors @ model.prototypes.T if model.languages else np.zeros((len(texts), 1))
                best, known = cosines.argmax(axis=1), vectors.any(axis=1) & bool(model.languages)
                names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0).astype(float))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))],
                names=[key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")
