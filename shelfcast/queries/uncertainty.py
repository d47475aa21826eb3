"""Prediction intervals and their empirical coverage for logged forecasts and sample paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.evaluation import conformal
from shelfcast.evaluation.bands import path_band_scores
from shelfcast.evaluation.forecast_log import ForecastLog
from shelfcast.operators.paths import summarize_paths
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import Tables


def _materialize_pairs(
    spark: SparkSession, folder: str, *extra_cols: str
) -> tuple[DataFrame, Column]:
    """Return forecast-actual pairs, materialized because calibration rereads them, and a latest-fold predicate."""
    log = ForecastLog.of(Tables(spark, folder))
    pairs_df = log.pairs(*(name for name in extra_cols if name != "id"))
    return (
        materialize(
            pairs_df.select("model", "fold", *extra_cols, "sales", "prediction")
        ),
        log.is_latest_fold(),
    )


def sample_path_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and 10% and 90% quantiles of the sample paths for each forecast day."""
    return summarize_paths(Tables(spark, folder).sample_paths())


def sample_path_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the half-width and coverage of each series' sampled 80% interval, and the MAE of its median."""
    tables = Tables(spark, folder)
    return path_band_scores(tables.sample_paths(), tables.raw_daily())


def conformal_quantiles(
    spark: SparkSession, folder: str, percents: Sequence[int] = (80, 90, 95, 99)
) -> DataFrame:
    """Compute the exact conformal half-width per model, fold and coverage target."""
    return conformal.calibrate_targets(
        _materialize_pairs(spark, folder)[0], ["model", "fold"], percents
    )


def conformal_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Build 95% intervals around logged forecasts, each calibrated on its model's previous fold."""
    return conformal.intervals_from_previous_fold(
        materialize(ForecastLog.of(Tables(spark, folder)).with_actuals())
    )


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the coverage and width of 95% intervals on their calibration fold and the next fold."""
    return conformal.coverage_by_fold(_materialize_pairs(spark, folder)[0])


def conformal_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate a 95% half-width per model and series, and evaluate it on the latest fold."""
    return conformal.local_coverage(
        *_materialize_pairs(spark, folder, "id"), by=["model", "id"]
    )


def coverage_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-store coverage of a chain-wide 95% half-width on the latest fold, flagging undercoverage."""
    return conformal.segment_coverage(
        *_materialize_pairs(spark, folder, "store_id"), segment="store_id"
    )


def conformal_vs_gaussian(spark: SparkSession, folder: str) -> DataFrame:
    """Compare conformal intervals with Gaussian intervals (1.96 standard deviations) on the latest fold."""
    return conformal.compare_with_normal(*_materialize_pairs(spark, folder))


def approx_conformal_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the 95% half-width per model and fold in a single pass, never underestimating it."""
    return conformal.calibrate_by_sketch(
        ForecastLog.of(Tables(spark, folder)).pairs(), ["model", "fold"]
    )
