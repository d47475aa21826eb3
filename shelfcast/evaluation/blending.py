"""Blend stored forecasts, evaluate the blends and optimize their weights."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import constant_array
from shelfcast.functions.metrics import metric_columns
from shelfcast.functions.numeric import coalesce_non_negative, floor_at_zero
from shelfcast.models.ensemble import (
    ENSEMBLE_WEIGHTS,
    member_columns,
    pivot_predictions,
    weighted_sum,
)
from shelfcast.session import cached

log = logging.getLogger(__name__)

CASE = ["fold", "id", "date"]
_MAX_ITERATIONS = 100


def blend(
    forecasts: DataFrame, weights: Mapping[str, float] = ENSEMBLE_WEIGHTS
) -> DataFrame:
    """Blend logged forecasts. ``prediction`` treats missing members as 0; ``reweighted`` renormalizes without them."""
    columns = member_columns(list(weights))
    is_present = {
        name: column.isNotNull().cast("int") for name, column in columns.items()
    }
    weighted_total = weighted_sum(columns, weights)
    return pivot_predictions(forecasts, list(weights), CASE).select(
        *CASE,
        sum(is_present.values()).alias("members"),
        coalesce_non_negative(weighted_total).alias("prediction"),
        floor_at_zero(
            F.try_divide(weighted_total, weighted_sum(is_present, weights))
        ).alias("reweighted"),
    )


def complete_cases(
    forecasts: DataFrame, actuals: DataFrame, members: Sequence[str]
) -> DataFrame:
    """Return the (fold, id, date) rows that have ``sales`` and finite ``predictions`` from all members."""
    cases = pivot_predictions(forecasts, members, CASE)
    return cases.filter(F.forall("predictions", F.isnotnull)).join(
        actuals, ["id", "date"]
    )


def compare_blends(
    cases: DataFrame, members: Sequence[str], blends: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Compute per-fold error metrics for members and blends on the same cases, with the first blend as baseline."""
    columns = member_columns(members)
    columns |= {
        name: coalesce_non_negative(weighted_sum(columns, weights))
        for name, weights in blends.items()
    }
    structs = (
        F.struct(F.lit(name).alias("model"), value.alias("prediction"))
        for name, value in columns.items()
    )
    baseline_mae = F.max(
        F.when(F.col("model") == next(iter(blends)), F.col("mae"))
    ).over(Window.partitionBy("fold"))
    return (
        cases.select("fold", "sales", F.inline(F.array(*structs)))
        .groupBy("fold", "model")
        .agg(F.count("*").alias("n_cases"), *metric_columns("mae", "rmse"))
        .withColumn("mae_over_ensemble", F.try_divide("mae", baseline_mae))
    )


def fit_weights(
    cases: DataFrame, members: Sequence[str], tolerance: float = 5e-4
) -> DataFrame:
    """Fit non-negative blend weights that sum to 1 and minimize mean absolute error (MAE).

    Uses the cutting-plane method (Kelley 1960): MAE is convex in the weights, so the tangent plane
    at any trial point is a lower bound. Each pass over the data computes the planes for a small grid
    of trial points around the minimizer of that bound. The search stops once the best trial is
    provably within a relative ``tolerance`` of the minimum, usually after a few passes.
    """
    spark = cases.sparkSession
    grid = np.mean(list(combinations_with_replacement(np.eye(len(members)), 3)), axis=1)
    errors = cases.select(
        F.array(
            *(F.col("sales") - col for col in member_columns(members).values())
        ).alias("errors")
    )
    with cached(errors):
        n_cases = errors.count()
        trials, planes = grid, (
            _tangent_planes(errors, grid) if n_cases else np.zeros_like(grid)
        )
        for iteration in range(1, _MAX_ITERATIONS + 1):
            maes = (trials * planes).sum(axis=1)
            center, lower_bound = _solve_cutting_plane_lp(planes)
            if maes.min() - lower_bound <= tolerance * maes.min() + 1e-12:
                break
            new_trials = np.vstack([center, center + (grid - center) / 2**iteration])
            trials, planes = np.vstack([trials, new_trials]), np.vstack(
                [planes, _tangent_planes(errors, new_trials)]
            )
        else:
            log.warning(
                "Blend weights reach an error of %g; the minimum may be as low as %g",
                maes.min(),
                lower_bound,
            )
    weights = F.map_from_arrays(
        F.lit(list(members)), F.lit(trials[maes.argmin()].tolist())
    )
    return spark.range(1 if n_cases else 0).select(
        F.explode(weights).alias("model", "weight"),
        F.lit(n_cases).cast("long").alias("n_cases"),
        F.lit(float(maes.min())).alias("fit_mae"),
    )


def _tangent_planes(errors: DataFrame, trials: np.ndarray) -> np.ndarray:
    """Return a subgradient ``g`` per trial ``w``, where ``g @ w == MAE(w)`` and ``g @ v <= MAE(v)`` for all ``v``."""
    error_cols = [F.col("errors")[i] for i in range(trials.shape[1])]
    sign = F.signum(
        sum(error * F.col("weights")[i] for i, error in enumerate(error_cols))
    )
    trial_cols = F.posexplode(constant_array(trials.tolist(), "array<double>")).alias(
        "trial", "weights"
    )
    planes = (
        errors.select("errors", trial_cols)
        .groupBy("trial")
        .agg(*(F.avg(sign * error) for error in error_cols))
    )
    return np.array([plane for _, *plane in sorted(planes.collect())])


def _solve_cutting_plane_lp(planes: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimize the maximum over all planes with the simplex method, returning the weights and objective value."""
    n_planes, n_vars = planes.shape
    offset = planes.min()
    scale = np.ptp(planes) or 1.0
    tableau = np.block(
        [[(planes - offset) / scale + 1, np.ones((n_planes, 1))], [-np.ones(n_vars), 0]]
    )
    labels = np.arange(n_vars + n_planes)
    while (improving_cols := np.flatnonzero(tableau[-1, :-1] < -1e-12)).size:
        col = improving_cols[labels[improving_cols].argmin()]
        eligible = np.flatnonzero(tableau[:-1, col] > 1e-12)
        row = eligible[
            np.lexsort(
                (
                    labels[n_vars + eligible],
                    tableau[eligible, -1] / tableau[eligible, col],
                )
            )[0]
        ]
        pivot = tableau[row, col]
        pivot_row = tableau[row].copy()
        pivot_col = tableau[:, col].copy()
        tableau -= np.outer(pivot_col, pivot_row) / pivot
        tableau[row], tableau[:, col], tableau[row, col] = (
            pivot_row / pivot,
            -pivot_col / pivot,
            1 / pivot,
        )
        labels[[col, n_vars + row]] = labels[[n_vars + row, col]]
    solution = np.zeros(n_vars + n_planes)
    solution[labels[n_vars:]] = tableau[:-1, -1].clip(0)
    return solution[:n_vars] / solution[:n_vars].sum(), offset + scale * (
        1 / tableau[-1, -1] - 1
    )
