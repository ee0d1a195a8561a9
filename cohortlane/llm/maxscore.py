"""Exact top-k search by inner product with MaxScore pruning.

A vector is a document whose terms are its components; the posting list of a
term holds the component of every vector.  All components are shifted so that
each term can only add to a query's score, which bounds what a term is worth.
For a query the terms with the highest bounds are essential: their postings are
traversed in full.  The others can't lift a vector over the current k-th best
score on their own, so they are only probed for vectors that are still
competitive.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlane.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

SHARD_ROWS = 8192
QUERY_ROWS = 1024
# Vectors scored in full to start with, which gives the first k-th best score.
OPENING = 256
# Non-essential terms probed between two looks at which vectors are still competitive.
PROBES = 4


def integer_vectors(table: DataFrame, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``vector`` with every component x as floor(scale * x).  Vectors that are null or hold
    a null or non-finite component are left out, as are rows without a key."""
    def usable(x):
        x = x.cast("double")
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, usable))
            .select(key, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias(vector)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; components that a shorter vector lacks are 0."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def search_shard(ids: np.ndarray, postings: np.ndarray, query_id: int, query: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best vectors of one shard for one query, other than the query itself: ids and scores,
    ties to the smaller id.  ``postings`` has a row per term, and ``ids`` ascend."""
    low, high = postings.min(axis=1), postings.max(axis=1)
    # Each term counts from the end of its range at which it adds least.
    floor = np.minimum(query * low, query * high)
    bound = np.maximum(query * low, query * high) - floor
    order = np.argsort(-bound, kind="stable")
    rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])  # what the terms from here on can add
    base = int(floor.sum())

    opening = np.arange(min(len(ids), OPENING))
    opening = opening[ids[opening] != query_id]
    scores = query @ postings[:, opening]
    worst = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else None

    # Terms are essential up to the point where the others together can't reach the k-th best score.
    essential = len(order) if worst is None else int(np.argmax(base + rest < worst)) if base < worst else len(order)
    alive = np.flatnonzero(ids != query_id)
    terms = order[:essential]
    partial = base + query[terms] @ postings[terms][:, alive] - int(floor[terms].sum())
    for i in range(essential, len(order)):
        if (i - essential) % PROBES == 0:
            competitive = partial + rest[i] >= worst
            alive, partial = alive[competitive], partial[competitive]
        partial += query[order[i]] * postings[order[i], alive] - floor[order[i]]
    if len(alive) > k:
        cut = np.partition(partial, len(partial) - k)[len(partial) - k]
        alive, partial = alive[partial >= cut], partial[partial >= cut]
    best = np.lexsort((ids[alive], -partial))[:k]
    return ids[alive][best], partial[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """For every query its ``k`` vectors with the largest integer inner products: ``query_id``, ``rank``
    (from 1), ``key``, ``score``.  Ties go to the smaller key; a query never finds its own key; with
    fewer candidates all are returned.  Both tables come from ``integer_vectors``.

    Vectors are dealt into shards and queries into blocks.  Each pair of them is searched by one task
    group of bounded size, and the shards' best are merged per query.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    width = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.select(F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("_shard"),
                          every(blocks).alias("_block"), F.col(key).alias("id"), F.col(vector).alias("v"))
    asked = queries.select(every(shards).alias("_shard"),
                           F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_block"),
                           F.col(key).alias("id"), F.col(vector).alias("v"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(held) and len(asked):
            held = held.sort_values("id")
            ids, postings = held["id"].to_numpy(), np.ascontiguousarray(_matrix(held["v"], width).T)
            for query_id, query in zip(asked["id"], _matrix(asked["v"], width)):
                found.append((query_id, *search_shard(ids, postings, query_id, query, k)))
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype("int64"),
                             "id": np.concatenate([f[1] for f in found] or [[]]).astype("int64"),
                             "score": np.concatenate([f[2] for f in found] or [[]]).astype("int64")})

    pair = ["_shard", "_block"]
    local = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInPandas(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
