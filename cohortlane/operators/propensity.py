"""Propensity models of all comparisons, fitted together.

Every comparison needs a logistic model with an L1 penalty, whose strength is chosen by
cross-validation: one fit per fold and penalty.  All these fits share their data, so they advance in
step: one pass over the persons adds up the loss and gradient of every model at its own coefficients,
and each model then takes its own next step on the driver.  The number of passes is that of the
slowest fit, however many comparisons, folds and penalties there are.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlane.config import StudyConfig
from cohortlane.functions.shipping import ship_by_value
from cohortlane.session import materialize

ship_by_value(sys.modules[__name__])

PAIR = ["target_cohort_id", "comparator_cohort_id"]
# Persons whose coefficients are looked up at a time, and tasks whose sums another task adds up.
BLOCK_PERSONS = 2048
ADDED_TASKS = 16
MOST_PASSES = 60
# A descent ends when a step lowers its loss by no more than this share.
TOLERANCE, FINAL_TOLERANCE = 1e-4, 1e-7
# Stands for the fold that a model on all persons leaves out.
NO_FOLD = 255
BLOCKS = "comparison int, treated binary, fold binary, sizes binary, ids binary"


def propensity_features(persons: DataFrame, covariates: DataFrame) -> DataFrame:
    """Per comparison and person: treatment and the list of baseline covariate ids."""
    per = covariates.groupBy(F.col("cohort_definition_id").alias("arm_cohort_id"), "subject_id").agg(
        F.collect_list("covariate_id").alias("covs"))
    return (persons.select(*PAIR, "subject_id", "treatment", "arm_cohort_id")
            .join(per, ["arm_cohort_id", "subject_id"], "left")
            .select(*PAIR, "subject_id", "treatment", F.coalesce("covs", F.array().cast("array<long>")).alias("covs")))


class Descent:
    """One L1-penalised fit by limited-memory quasi-Newton steps that stay within an orthant.

    ``trial`` holds the coefficients to be tried next, the intercept first; ``learn`` takes loss and
    gradient there.  The intercept is not penalised.
    """

    def __init__(self, size: int, penalty: float, tolerance: float = TOLERANCE):
        self.penalty = np.full(size, penalty)
        self.penalty[0] = 0
        self.tolerance, self.done, self.step = tolerance, False, 1.0
        self.best, self.value = np.zeros(size), np.inf
        self.trial, self.gradient, self.slope = self.best, self.best, self.best
        self.moves: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)

    def learn(self, loss: float, gradient: np.ndarray) -> None:
        value = loss + float(self.penalty @ np.abs(self.trial))
        if np.isfinite(self.value) and value > self.value + 1e-4 * float(self.slope @ (self.trial - self.best)):
            self.step /= 4
            self.done = self.step < 1e-9
        else:
            if np.isfinite(self.value):
                move, change = self.trial - self.best, gradient - self.gradient
                if move @ change > 1e-14:
                    self.moves.append((move, change))
            self.done = self.value - value <= self.tolerance * value
            self.best, self.value, self.gradient = self.trial, value, gradient
            self._turn()
        self.trial = self.best + self.step * self.direction
        self.trial = np.where(np.sign(self.trial) == self.orthant, self.trial, np.where(self.penalty == 0, self.trial, 0))

    def _turn(self) -> None:
        up, down = self.gradient + self.penalty, self.gradient - self.penalty
        at_zero = np.where(up < 0, up, np.where(down > 0, down, 0))
        self.slope = np.where(self.best > 0, up, np.where(self.best < 0, down, at_zero))
        self.orthant = np.where(self.best != 0, np.sign(self.best), -np.sign(self.slope))
        direction, shares = -self.slope, []
        for move, change in reversed(self.moves):
            shares.append(move @ direction / (move @ change))
            direction = direction - shares[-1] * change
        if self.moves:
            move, change = self.moves[-1]
            direction = direction * (move @ change) / (change @ change)
        for (move, change), share in zip(self.moves, reversed(shares)):
            direction = direction + (share - change @ direction / (move @ change)) * move
        self.direction = np.where(direction * self.slope < 0, direction, 0)
        self.step = 1.0 if self.moves else 1 / max(1.0, float(np.linalg.norm(self.slope)))


class Comparison(NamedTuple):
    """A comparison's covariates in ascending order, and its persons by fold."""

    pair: tuple[int, int]
    ids: np.ndarray
    folds: dict[int, int]
    treated: int


def _of(batch: pa.RecordBatch, pair: tuple[int, int]) -> np.ndarray:
    return np.flatnonzero((batch["target_cohort_id"].to_numpy() == pair[0])
                          & (batch["comparator_cohort_id"].to_numpy() == pair[1]))


def _blocks(persons: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Persons packed by comparison, covariates as places in its list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, comparison in enumerate(comparisons):
                rows = _of(batch, comparison.pair)
                for part in np.split(rows, range(BLOCK_PERSONS, len(rows), BLOCK_PERSONS)):
                    own = batch.take(pa.array(part))
                    covs = pc.list_flatten(own["covs"]).to_numpy(zero_copy_only=False)
                    arrays = [own["treatment"].to_numpy().astype(np.uint8), own["fold"].to_numpy().astype(np.uint8),
                              pc.list_value_length(own["covs"]).to_numpy(zero_copy_only=False).astype(np.int32),
                              np.searchsorted(comparison.ids, covs).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *[pa.array([a.tobytes()]) for a in arrays]],
                                                     names=["comparison", "treated", "fold", "sizes", "ids"])

    return persons.mapInArrow(run, BLOCKS)


def _block_sums(treated: np.ndarray, counted: np.ndarray, sizes: np.ndarray, ids: np.ndarray,
                weights: np.ndarray) -> np.ndarray:
    """Loss (first row) and gradient of each model, a column of ``weights``, over the persons it counts."""
    logit = np.repeat(weights[:1], len(sizes), axis=0)
    some, starts = sizes > 0, np.cumsum(sizes) - sizes
    if len(ids):
        logit[some] += np.add.reduceat(weights[1 + ids], starts[some])
    wrong = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - treated[:, None]) * counted
    sums = np.zeros((len(weights) + 1, weights.shape[1]))
    sums[0] = ((np.logaddexp(0, logit) - treated[:, None] * logit) * counted).sum(axis=0)
    sums[1] = wrong.sum(axis=0)
    if len(ids):
        order = np.argsort(ids, kind="stable")
        firsts = np.flatnonzero(np.diff(ids[order], prepend=-1))
        sums[2 + ids[order][firsts]] = np.add.reduceat(wrong[np.repeat(np.arange(len(sizes)), sizes)[order]], firsts)
    return sums


def _added(blocks: DataFrame, weights: Sequence[np.ndarray], left_out: Sequence[np.ndarray], tasks: int,
           held_out: bool = False) -> DataFrame:
    """Loss and gradient of all models, one row per comparison however many tasks hold the persons: tasks
    add up each other's sums.

    A model counts the persons outside the fold that it leaves out, or with ``held_out`` those inside.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                number = row["comparison"]
                if "sums" in row:
                    sums = np.frombuffer(row["sums"]).reshape(len(weights[number]) + 1, -1)
                else:
                    fold = np.frombuffer(row["fold"], np.uint8)[:, None]
                    sums = _block_sums(np.frombuffer(row["treated"], np.uint8), (fold == left_out[number]) == held_out,
                                       np.frombuffer(row["sizes"], np.int32), np.frombuffer(row["ids"], np.int32), weights[number])
                totals[number] = totals[number] + sums if number in totals else sums
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()],
                                                                                       pa.binary())], names=["comparison", "sums"])

    sums = blocks.mapInArrow(added, "comparison int, sums binary")
    while tasks > 1:
        tasks = -(-tasks // ADDED_TASKS)
        sums = sums.repartition(tasks).mapInArrow(added, "comparison int, sums binary")
    return sums


def _totals(blocks: DataFrame, weights: Sequence[np.ndarray], left_out: Sequence[np.ndarray], tasks: int,
            held_out: bool = False) -> list[np.ndarray]:
    """Loss and gradient of all models of each comparison from one pass over the persons."""
    totals = [np.zeros((len(w) + 1, w.shape[1])) for w in weights]
    for row in _added(blocks, weights, left_out, tasks, held_out).collect():
        totals[row["comparison"]] += np.frombuffer(row["sums"]).reshape(totals[row["comparison"]].shape)
    return totals


class Fit(NamedTuple):
    """One model: the fold it leaves out, its penalty, its persons and the state of its descent."""

    left_out: int
    penalty: float
    persons: int
    descent: Descent


def _weights(fits: Sequence[Fit], size: int, field: str) -> np.ndarray:
    return np.stack([getattr(f.descent, field) for f in fits], axis=1) if fits else np.zeros((size, 0))


def _descend(blocks: DataFrame, tasks: int, plans: Sequence[Sequence[Fit]]) -> None:
    """Take steps with all fits of all comparisons until none is open."""
    sizes = [len(plan[0].descent.trial) for plan in plans]
    for _ in range(MOST_PASSES):
        still = [[fit for fit in plan if not fit.descent.done] for plan in plans]
        if not any(still):
            return
        totals = _totals(blocks, [_weights(fits, n, "trial") for fits, n in zip(still, sizes)],
                         [np.array([f.left_out for f in fits], dtype=np.uint8) for fits in still], tasks)
        for fits, total in zip(still, totals):
            for column, fit in enumerate(fits):
                fit.descent.learn(total[0, column] / fit.persons, total[1:, column] / fit.persons)


def _fitted(blocks: DataFrame, comparisons: Sequence[Comparison], cfg: StudyConfig) -> list[np.ndarray]:
    """Each comparison's coefficients, intercept first, at the penalty with the best held-out likelihood."""
    tasks, plans = blocks.select(F.spark_partition_id()).distinct().count(), []
    for comparison in comparisons:
        persons = sum(comparison.folds.values())
        folds = sorted(comparison.folds) if len(comparison.folds) > 1 and 0 < comparison.treated < persons else []
        plans.append([Fit(fold, penalty, persons - comparison.folds.get(fold, 0), Descent(len(comparison.ids) + 1, penalty))
                      for fold in [*folds, NO_FOLD] for penalty in (cfg.reg_grid if folds else cfg.reg_grid[-1:])])
    _descend(blocks, tasks, plans)
    losses = _totals(blocks, [_weights(plan, 0, "best") for plan in plans],
                     [np.array([f.left_out for f in plan], dtype=np.uint8) for plan in plans], tasks, held_out=True)
    chosen = []
    for comparison, plan, loss in zip(comparisons, plans, losses):
        held = dict.fromkeys((f.penalty for f in plan), 0.0)
        for fit, value in zip(plan, loss[0]):
            if fit.left_out != NO_FOLD:
                held[fit.penalty] += value / comparison.folds[fit.left_out]
        penalty = min(held, key=held.get)
        chosen.append(next(f for f in plan if (f.left_out, f.penalty) == (NO_FOLD, penalty)))
    # Choosing a penalty needs no exact optimum; the chosen models go on to theirs.
    for fit in chosen:
        fit.descent.done, fit.descent.tolerance = False, FINAL_TOLERANCE
    _descend(blocks, tasks, [[fit] for fit in chosen])
    return [fit.descent.best for fit in chosen]


def _scored(persons: DataFrame, comparisons: Sequence[Comparison], weights: Sequence[np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covs = pc.list_flatten(batch["covs"]).to_numpy(zero_copy_only=False)
            sizes = pc.list_value_length(batch["covs"]).to_numpy(zero_copy_only=False)
            ends, logit = np.cumsum(sizes), np.zeros(batch.num_rows)
            for comparison, own in zip(comparisons, weights):
                rows = _of(batch, comparison.pair)
                place = np.minimum(np.searchsorted(comparison.ids, covs), max(len(comparison.ids) - 1, 0))
                known = comparison.ids[place] == covs if len(comparison.ids) else np.zeros(len(covs), dtype=bool)
                upto = np.concatenate([[0], np.cumsum(np.where(known, own[1:][place] if len(own) > 1 else 0, 0))])
                logit[rows] = own[0] + upto[ends[rows]] - upto[ends[rows] - sizes[rows]]
            score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch[c] for c in (*PAIR, "subject_id", "treatment")] + [pa.array(score)],
                                             names=[*PAIR, "subject_id", "treatment", "propensity_score"])

    return persons.mapInArrow(run, "target_cohort_id long, comparator_cohort_id long, subject_id long, treatment int, "
                                   "propensity_score double")


def fit_propensity(spark: SparkSession, features: DataFrame, cfg: StudyConfig) -> tuple[DataFrame, DataFrame]:
    """One L1-regularised logistic model per comparison; strength by k-fold cross-validated log loss.

    Returns (scores, coefficients); coefficient 0 is the intercept, which is not penalised.  A person's
    fold follows from the id, so folds do not depend on how rows are stored.  The driver holds the
    coefficients of all models, whose length the vocabulary bounds, and never a person.  A comparison with
    one arm only, or persons of a single fold, gets the strongest penalty.  Without persons both tables
    are empty.
    """
    persons = materialize(features.select(
        *PAIR, "subject_id", F.col("treatment").cast("int").alias("treatment"),
        F.col("covs").cast("array<long>").alias("covs"),
        F.pmod(F.xxhash64("subject_id"), F.lit(cfg.cv_folds)).cast("int").alias("fold")))
    ids: dict[tuple[int, int], list[int]] = {}
    for t, c, covariate in persons.select(*PAIR, F.explode("covs")).distinct().collect():
        ids.setdefault((t, c), []).append(covariate)
    folds: dict[tuple[int, int], dict[int, tuple[int, int]]] = {}
    for t, c, fold, n, treated in persons.groupBy(*PAIR, "fold").agg(F.count("*"), F.sum("treatment")).collect():
        folds.setdefault((t, c), {})[fold] = (n, treated)
    comparisons = [Comparison(pair, np.array(sorted(ids.get(pair, [])), dtype=np.int64), {f: n for f, (n, _) in own.items()},
                              sum(t for _, t in own.values())) for pair, own in sorted(folds.items())]
    weights = _fitted(materialize(_blocks(persons, comparisons)), comparisons, cfg) if comparisons else []
    rows = [(*comparison.pair, covariate, float(own[i])) for comparison, own in zip(comparisons, weights)
            for i, covariate in enumerate([0, *comparison.ids.tolist()]) if i == 0 or own[i]]
    coefficients = spark.createDataFrame(rows, "target_cohort_id long, comparator_cohort_id long, covariate_id long, "
                                               "coefficient double")
    return _scored(persons, comparisons, weights), coefficients
