"""Split conformal prediction: intervals whose half-width is a quantile of past absolute errors.

The coverage guarantee is distribution-free, provided the calibration errors are exchangeable
with future errors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.intervals import (
    interval_bounds,
    conformal_level,
    coverage_rate,
    is_covered,
    mean_width,
    validate_coverage,
)
from shelfcast.functions.metrics import residual
from shelfcast.functions.numeric import floor_at_zero
from shelfcast.models.base import Forecaster
from shelfcast.operators.joins import materialize_lookup
from shelfcast.operators.ranking import group_quantiles
from shelfcast.sources.scratch import checkpoint

COVERAGE = 0.95
# Half-width of a 95% interval in standard deviations, assuming normally distributed errors.
NORMAL_95 = 1.96

_SKETCH_ACCURACY = 10_000
_SKETCH_STEP = 0.0005


def calibrate(
    pairs: DataFrame,
    by: Sequence[str],
    coverage: float = COVERAGE,
    strict: bool = False,
) -> DataFrame:
    """Compute ``n_scores`` and the exact half-width ``q_hat`` per group. Scans the forecast-actual pairs twice.

    A group with too few scores to guarantee coverage falls back to its maximum score, or null if ``strict``.
    """
    n, q_hat = F.col("n"), F.col("q_hat")
    quantiles = group_quantiles(
        pairs,
        by,
        F.abs(residual()),
        {"q_hat": partial(conformal_level, coverage=coverage)},
    )
    if strict:
        q_hat = F.when(n / (n + 1) >= coverage, q_hat)
    return quantiles.select(*by, n.alias("n_scores"), q_hat.alias("q_hat"))


def calibrate_targets(
    pairs: DataFrame, by: Sequence[str], target_pcts: Sequence[int]
) -> DataFrame:
    """Like ``calibrate``, but return one row per group and coverage target, using a single sort."""
    for pct in target_pcts:
        validate_coverage(pct / 100)
    levels = {
        f"q_{pct}": partial(conformal_level, coverage=pct / 100) for pct in target_pcts
    }
    target_structs = (
        F.struct(
            F.lit(pct).alias("target_pct"),
            level(F.col("n")).alias("level"),
            F.col(name).alias("q_hat"),
        )
        for pct, (name, level) in zip(target_pcts, levels.items())
    )
    return (
        group_quantiles(pairs, by, F.abs(residual()), levels)
        .select(*by, F.col("n").alias("n_scores"), F.inline(F.array(*target_structs)))
        .select(*by, "target_pct", "n_scores", "level", "q_hat")
    )


def calibrate_by_sketch(
    pairs: DataFrame, by: Sequence[str], coverage: float = COVERAGE
) -> DataFrame:
    """Approximate ``calibrate`` in one pass without a sort. ``q_hat`` can only be overestimated,
    with a rank error below 0.1%, so the coverage guarantee holds.

    The required quantile level depends on the group size, which is not known in advance. The sketch is
    therefore queried on a fine grid of levels, and the lowest one that allows for its error is used.
    """
    validate_coverage(coverage)
    grid = [
        min(1.0, coverage + i * _SKETCH_STEP)
        for i in range(math.ceil((1 - coverage) / _SKETCH_STEP) + 1)
    ]
    score = F.abs(residual())
    quantiles = pairs.groupBy(*by).agg(
        F.count(score).alias("n_scores"),
        F.percentile_approx(score, grid, _SKETCH_ACCURACY).alias("grid"),
        F.max(score).alias("largest"),
    )
    adjusted_level = conformal_level(F.col("n_scores"), coverage) + 1 / _SKETCH_ACCURACY
    grid_index = F.ceil((adjusted_level - coverage) / _SKETCH_STEP).cast("int")
    return quantiles.select(
        *by, "n_scores", F.coalesce(F.get("grid", grid_index), "largest").alias("q_hat")
    )


def coverage_summary(
    intervals: DataFrame, by: Sequence[str], coverage: float = COVERAGE
) -> DataFrame:
    """Summarize empirical coverage and interval width per group. Assumes a single ``q_hat`` per group."""
    return (
        intervals.dropna(subset="sales")
        .groupBy(*by)
        .agg(
            F.round(coverage_rate(), 4).alias("empirical_coverage"),
            F.lit(coverage).alias("target_coverage"),
            F.round(coverage_rate() - coverage, 4).alias("coverage_gap"),
            F.round(mean_width(), 4).alias("mean_interval_width"),
            F.round(F.max("q_hat"), 4).alias("q_hat"),
            F.try_divide(F.lit(1.0), mean_width() + 1e-6).alias("efficiency"),
        )
    )


def _with_fold_quantiles(
    forecasts: DataFrame,
    fold_offsets: Sequence[int],
    coverage: float,
    how: str = "inner",
) -> DataFrame:
    """Join forecasts to their model's ``q_hat`` from ``calibration_fold = fold - offset``, for each offset."""
    quantiles = (
        calibrate(forecasts, ["model", "fold"], coverage)
        .withColumnRenamed("fold", "calibration_fold")
        .withColumn(
            "fold",
            F.explode(
                F.array(
                    *(F.try_add("calibration_fold", F.lit(n)) for n in fold_offsets)
                )
            ),
        )
    )
    return forecasts.join(materialize_lookup(quantiles), ["model", "fold"], how)


def with_previous_fold_band(
    forecasts: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds, which are null if the model has no residuals in the previous fold."""
    intervals = _with_fold_quantiles(forecasts, [1], coverage, "left").withColumns(
        interval_bounds("prediction", "q_hat")
    )
    return intervals.select(*forecasts.columns, "lower", "upper")


def intervals_from_previous_fold(
    forecasts: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Build intervals for forecasts whose model has residuals in the previous fold. ``sales`` may be null."""
    return (
        _with_fold_quantiles(forecasts, [1], coverage)
        .withColumn("point", floor_at_zero("prediction"))
        .withColumns(interval_bounds("point", "q_hat"))
        .select("model", "fold", "id", "date", "sales", "point", "lower", "upper")
    )


def coverage_by_fold(pairs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Compute coverage on each calibration fold (in-sample, so optimistic) and on the next fold (out-of-sample)."""
    intervals = _with_fold_quantiles(pairs, [0, 1], coverage).withColumns(
        interval_bounds("prediction", "q_hat")
    )
    return coverage_summary(intervals, ["model", "fold", "calibration_fold"], coverage)


def local_coverage(
    pairs: DataFrame, is_test: Column, by: Sequence[str], coverage: float = COVERAGE
) -> DataFrame:
    """Calibrate each group independently and evaluate coverage on its test pairs, if any."""
    return (
        calibrate(pairs.filter(~is_test), by, coverage)
        .join(pairs.filter(is_test), list(by), "left")
        .withColumns(interval_bounds("prediction", "q_hat"))
        .groupBy(*by, "n_scores", "q_hat")
        .agg(
            F.count("sales").alias("n_test"),
            coverage_rate().alias("coverage"),
            mean_width().alias("mean_width"),
        )
    )


def segment_coverage(
    pairs: DataFrame, is_test: Column, segment: str, coverage: float = COVERAGE
) -> DataFrame:
    """Calibrate each model globally, then compute coverage per segment and flag segments below the target."""
    quantiles = materialize_lookup(
        calibrate(pairs.filter(~is_test), ["model"], coverage)
    )
    return (
        pairs.filter(is_test)
        .join(quantiles, "model")
        .withColumns(interval_bounds("prediction", "q_hat"))
        .groupBy("model", segment, "q_hat")
        .agg(F.count("*").alias("n_test"), F.count_if(is_covered()).alias("n_covered"))
        .withColumn("coverage", F.col("n_covered") / F.col("n_test"))
        .withColumn("below_target", F.col("coverage") < coverage)
    )


def compare_with_normal(pairs: DataFrame, is_test: Column) -> DataFrame:
    """Compare the coverage and width of 95% conformal and Gaussian intervals."""
    calibration = pairs.filter(~is_test)
    normal = (
        calibration.groupBy("model")
        .agg((NORMAL_95 * F.stddev_samp(residual())).alias("gaussian"))
        .dropna()
    )
    conformal = calibrate(calibration, ["model"], 0.95).withColumnRenamed(
        "q_hat", "conformal"
    )
    half_widths = conformal.join(normal, "model").unpivot(
        "model", ["conformal", "gaussian"], "method", "half_width"
    )
    return (
        pairs.filter(is_test)
        .join(materialize_lookup(half_widths), "model")
        .withColumns(interval_bounds("prediction", "half_width"))
        .groupBy("model", "method", "half_width")
        .agg(coverage_rate().alias("coverage"), mean_width().alias("mean_width"))
    )


@dataclass(frozen=True)
class ConformalIntervals:
    """Forecaster wrapper that adds prediction intervals with a single half-width for all series."""

    model: Forecaster
    coverage: float = COVERAGE
    q_hat: float | None = None

    def __post_init__(self):
        validate_coverage(self.coverage)

    def calibrated(self, train: DataFrame, holdout: DataFrame) -> ConformalIntervals:
        """Return a copy calibrated on the residuals of forecasting ``holdout`` from ``train``."""
        return self.calibrated_on(
            checkpoint(
                self.model.forecast(train, holdout).select("sales", "prediction")
            )
        )

    def calibrated_on(self, pairs: DataFrame) -> ConformalIntervals:
        """Return a copy calibrated on the model's existing forecast-actual pairs."""
        calibration = calibrate(pairs, [], self.coverage).first()
        if not calibration or not calibration.n_scores:
            raise ValueError("There are no known sales to calibrate on.")
        return replace(self, q_hat=calibration.q_hat)

    def _half_width(self) -> Column:
        if self.q_hat is None:
            raise RuntimeError("Intervals need a calibration first.")
        return F.lit(self.q_hat)

    def around(self, forecasts: DataFrame) -> DataFrame:
        """Rename ``prediction`` to ``point`` and add ``lower`` and ``upper`` bounds."""
        return forecasts.withColumnRenamed("prediction", "point").withColumns(
            interval_bounds("point", self._half_width())
        )

    def forecast(self, train: DataFrame, targets: DataFrame) -> DataFrame:
        """Forecast the targets with prediction intervals."""
        self._half_width()
        return self.around(self.model.forecast(train, targets))

    def report(self, intervals: DataFrame) -> DataFrame:
        """Return a single-row summary of interval coverage and width."""
        return coverage_summary(
            intervals.withColumn("q_hat", self._half_width()), [], self.coverage
        )
