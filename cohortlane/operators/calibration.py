"""Empirical calibration with negative (and positive) control outcomes.

Per comparison, the control estimates (at most a few hundred rows) are fitted
in ``applyInPandas``: a null distribution for p-values, and a systematic-error
model for intervals when enough positive controls exist.  The fits are maximum
likelihood with plain NumPy.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlane.functions.shipping import ship_by_value
from cohortlane.functions.stats import Z_975

PAIR = ["target_cohort_id", "comparator_cohort_id"]
MODEL = PAIR + ["outcome_id"]


def fit_null(log_rr: np.ndarray, se: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood (mu, sigma >= 0) for log_rr ~ Normal(mu, sigma^2 + se^2).

    For a given sigma the best mu is the precision-weighted mean, so the
    search is over sigma alone: a grid, then golden-section refinement.
    """
    def profile(sig):
        v = sig * sig + se * se
        w = 1.0 / v
        mu = float(np.sum(w * log_rr) / np.sum(w))
        ll = -0.5 * float(np.sum(np.log(v) + (log_rr - mu) ** 2 / v))
        return ll, mu

    grid = np.concatenate([[0.0], np.geomspace(1e-4, 10.0, 400)])
    lls = [profile(g)[0] for g in grid]
    i = int(np.argmax(lls))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    for _ in range(80):
        c, d = b - g * (b - a), a + g * (b - a)
        if profile(c)[0] >= profile(d)[0]:
            b = d
        else:
            a = c
    sig = (a + b) / 2
    if profile(grid[i])[0] > profile(sig)[0]:
        sig = float(grid[i])
    return profile(sig)[1], float(sig)


def _p_two_sided(z: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(abs(x) / math.sqrt(2.0)) for x in z])


CALIBRATED_P_SCHEMA = ("target_cohort_id long, comparator_cohort_id long, outcome_id long, "
                       "null_mean double, null_sd double, calibrated_p double")


def _calibrate_group(min_controls: int, keys: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        est = pdf["log_rr"].notna() & pdf["se_log_rr"].notna()
        ctrl = pdf[est & pdf["is_negative_control"]]
        out = pdf[keys].copy()
        out["null_mean"] = np.nan
        out["null_sd"] = np.nan
        out["calibrated_p"] = np.nan
        if len(ctrl) > min_controls:
            mu, sig = fit_null(ctrl["log_rr"].to_numpy(float), ctrl["se_log_rr"].to_numpy(float))
            out["null_mean"], out["null_sd"] = mu, sig
            x = pdf.loc[est, "log_rr"].to_numpy(float)
            s = pdf.loc[est, "se_log_rr"].to_numpy(float)
            out.loc[est, "calibrated_p"] = _p_two_sided((x - mu) / np.sqrt(sig * sig + s * s))
        return out
    return run


def calibrate_p(estimates: DataFrame, negative_controls: DataFrame, min_controls: int = 5,
                within: Sequence[str] = ()) -> DataFrame:
    """Calibrated p-value of every estimate from its comparison's negative-control null.

    ``negative_controls`` is (target, comparator, outcome_id) of the controls.
    A comparison with ``min_controls`` or fewer control estimates gets nulls.
    Estimates that differ in a text column named in ``within`` have nulls of their own.
    """
    within = list(within)
    schema = "".join(f"{name} string, " for name in within) + CALIBRATED_P_SCHEMA
    flagged = (estimates.select(*within, *MODEL, "log_rr", "se_log_rr")
               .join(negative_controls.select(*MODEL).distinct().withColumn("is_negative_control", F.lit(True)),
                     MODEL, "left")
               .withColumn("is_negative_control", F.coalesce("is_negative_control", F.lit(False))))
    return flagged.groupBy(*within, *PAIR).applyInPandas(
        _calibrate_group(min_controls, within + MODEL), schema)


def fit_systematic_error(log_rr: np.ndarray, se: np.ndarray,
                         log_true: np.ndarray) -> tuple[float, float, float, float]:
    """Systematic-error model: log_rr ~ Normal(a + b log_true, (c + d |log_true|)^2 + se^2), c, d >= 0.

    For given c and d the likeliest a and b are a weighted regression line, so maximum likelihood needs
    a search over c and d alone: a grid, then steps in eight directions that halve when none is better.
    """
    size = np.abs(log_true)

    def profile(c, d):
        v = (c + d * size) ** 2 + se * se
        w = 1.0 / v
        x, y = np.average(log_true, weights=w), np.average(log_rr, weights=w)
        b = float(np.sum(w * (log_true - x) * (log_rr - y)) / np.sum(w * (log_true - x) ** 2))
        a = float(y - b * x)
        return -0.5 * float(np.sum(np.log(v) + (log_rr - a - b * log_true) ** 2 * w)), a, b

    grid = np.concatenate([[0.0], np.geomspace(1e-3, 5.0, 24)])
    best = max((profile(c, d)[0], c, d) for c in grid for d in grid)
    step = 0.25 * max(best[1], best[2], 0.01)
    while step > 1e-10:
        around = [(max(best[1] + i * step, 0.0), max(best[2] + j * step, 0.0))
                  for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
        found = max((profile(c, d)[0], c, d) for c, d in around)
        if found[0] > best[0]:
            best = found
        else:
            step /= 2
    _, c, d = best
    return *profile(c, d)[1:], float(c), float(d)


def true_effect_at(z: float, log_rr: float, se: float, model: tuple[float, float, float, float]) -> float:
    """The log effect nearest to the calibrated one at which the estimate lies ``z`` standard errors
    below what the error model expects; NaN where there is none."""
    a, b, c, d = model
    if b == 0:
        return math.nan
    centre = (log_rr - a) / b
    if z == 0:
        return centre
    found = []
    for sign in (1.0, -1.0):  # |x| is sign * x on each side of 0
        slope = sign * d
        coefficients = [b * b - z * z * slope * slope, 2 * (b * (a - log_rr) - z * z * c * slope),
                        (a - log_rr) ** 2 - z * z * (c * c + se * se)]
        for root in np.roots(coefficients):
            x = float(root.real)
            if abs(root.imag) < 1e-9 and sign * x >= 0 and (a + b * x - log_rr) * z > 0:
                found.append(x)
    return min(found, key=lambda x: abs(x - centre), default=math.nan)


CALIBRATED_CI_SCHEMA = ("target_cohort_id long, comparator_cohort_id long, outcome_id long, "
                        "calibrated_rr double, calibrated_ci95_lb double, calibrated_ci95_ub double, "
                        "calibrated_log_rr double, calibrated_se_log_rr double")


def _calibrate_ci_group(min_positive: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[MODEL].copy()
        for name in ("calibrated_rr", "calibrated_ci95_lb", "calibrated_ci95_ub", "calibrated_log_rr",
                     "calibrated_se_log_rr"):
            out[name] = np.nan
        est = pdf["log_rr"].notna() & pdf["se_log_rr"].notna()
        ctrl = pdf[est & pdf["true_effect_size"].notna()]
        if (ctrl["true_effect_size"] != 1.0).sum() <= min_positive or ctrl["true_effect_size"].nunique() < 2:
            return out
        model = fit_systematic_error(ctrl["log_rr"].to_numpy(float), ctrl["se_log_rr"].to_numpy(float),
                                     np.log(ctrl["true_effect_size"].to_numpy(float)))
        low, mid, high = (np.array([true_effect_at(z, x, s, model) for x, s in
                                    zip(pdf.loc[est, "log_rr"], pdf.loc[est, "se_log_rr"])])
                          for z in (-Z_975, 0.0, Z_975))
        out.loc[est, "calibrated_log_rr"] = mid
        out.loc[est, "calibrated_se_log_rr"] = np.abs(high - low) / (2 * Z_975)
        out.loc[est, "calibrated_rr"] = np.exp(mid)
        out.loc[est, "calibrated_ci95_lb"] = np.exp(low)
        out.loc[est, "calibrated_ci95_ub"] = np.exp(high)
        return out
    return run


def calibrate_intervals(estimates: DataFrame, grid: DataFrame, min_positive: int = 5) -> DataFrame:
    """Calibrated ratio, interval and SE from a systematic-error model on the controls.

    Needs more than ``min_positive`` positive controls (true effect other than
    1) with estimates per comparison; otherwise every calibrated column is null.
    """
    g = grid.select(*MODEL, "true_effect_size")
    flagged = estimates.select(*MODEL, "log_rr", "se_log_rr").join(g, MODEL, "left")
    return flagged.groupBy(*PAIR).applyInPandas(_calibrate_ci_group(min_positive), CALIBRATED_CI_SCHEMA)


ship_by_value(sys.modules[__name__])
