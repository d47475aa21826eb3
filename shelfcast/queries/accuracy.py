"""Queries that evaluate, rank, blend and roll up logged forecasts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.evaluation import blending, scores
from shelfcast.evaluation.folds import final_fold
from shelfcast.evaluation.forecast_log import ForecastLog
from shelfcast.evaluation.scaled_error import scaled_errors, scales_and_weights
from shelfcast.models.ensemble import ENSEMBLE_WEIGHTS, SERVING_WEIGHTS
from shelfcast.operators.hierarchy import LOCATION_COLUMNS, roll_up
from shelfcast.sources.published import publish_report
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.tables import Tables, deduplicate_forecasts


def _load_forecast_log(spark: SparkSession, folder: str) -> ForecastLog:
    return ForecastLog.of(Tables(spark, folder))


def align_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fold's test rows to each model's predictions, filling missing predictions with 0."""
    return _load_forecast_log(spark, folder).aligned()


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and sMAPE per model and fold."""
    return scores.fold_scores(_load_forecast_log(spark, folder).pairs())


def metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each model's fold metrics to assess its stability."""
    return scores.score_spread(fold_metrics(spark, folder))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model ranking as CSV, listing the metrics on which each model is best and worst."""
    return publish_report(
        scores.leaderboard(fold_metrics(spark, folder)),
        new_scratch_path(spark, "leaderboard"),
        ["rank"],
    )


def series_scale_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' WRMSSE scale (naive forecast error) and weight (revenue share) for the four-week holdout."""
    tables = Tables(spark, folder)
    cutoff = final_fold(tables.raw_daily()).cutoff
    return scales_and_weights(
        tables.raw_daily(), tables.calendar(), tables.prices(), cutoff
    )


def wrmsse_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute series-level WRMSSE (revenue-weighted scaled error) per model and fold."""
    tables = Tables(spark, folder)
    pairs_df = materialize(ForecastLog.of(tables).pairs())
    errors_df = scaled_errors(
        pairs_df, tables.raw_daily(), tables.calendar(), tables.prices()
    )
    return errors_df.drop("level").withColumnRenamed("n_nodes", "n_series")


def hierarchical_wrmsse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute WRMSSE at series level and at the store, state and chain levels, where bias accumulates."""
    tables = Tables(spark, folder)
    pairs_df = materialize(ForecastLog.of(tables).pairs(*LOCATION_COLUMNS))
    return scaled_errors(
        pairs_df,
        tables.raw_daily(),
        tables.calendar(),
        tables.prices(),
        all_levels=True,
    )


def series_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics per model and series, flagging each series' best and worst model."""
    return scores.scores_by_series(_load_forecast_log(spark, folder).pairs())


def error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's error and bias at each step of the forecast horizon."""
    return scores.scores_by_step(_load_forecast_log(spark, folder).pairs())


def error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's error metrics over a cube of store and category."""
    return scores.scores_by_segment(
        _load_forecast_log(spark, folder).pairs("store_id", "cat_id")
    )


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of each model's residuals with 20 equal-width bins."""
    return scores.residual_bins(
        materialize(
            _load_forecast_log(spark, folder)
            .pairs()
            .select("model", "sales", "prediction")
        )
    )


def champion_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select each series' best model on the earlier folds and compare it with the best on the latest fold."""
    log = _load_forecast_log(spark, folder)
    return scores.champions(log.pairs(), log.is_latest_fold())


def ensemble_blend(
    spark: SparkSession, folder: str, weights: Mapping[str, float] = ENSEMBLE_WEIGHTS
) -> DataFrame:
    """Blend logged forecasts two ways: with missing members as 0, and with weights renormalized to exclude them."""
    return blending.blend(Tables(spark, folder).forecast_log(), weights)


def ensemble_vs_members(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two standard ensembles with their members on rows where every member has a prediction."""
    log = _load_forecast_log(spark, folder)
    members = list(ENSEMBLE_WEIGHTS)
    complete_df = blending.complete_cases(log.log, log.actuals(), members)
    return blending.compare_blends(
        complete_df,
        members,
        {"ensemble": ENSEMBLE_WEIGHTS, "ensemble_three": SERVING_WEIGHTS},
    )


def ensemble_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the ensemble weights that minimize absolute error on all folds before the latest."""
    log = _load_forecast_log(spark, folder)
    members = list(ENSEMBLE_WEIGHTS)
    complete_df = blending.complete_cases(
        log.log.filter(~log.is_latest_fold()), log.actuals(), members
    )
    return blending.fit_weights(complete_df, members)


def bottom_up_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum logged forecasts to store, state and chain level so they are coherent across the hierarchy."""
    tables = Tables(spark, folder)
    return roll_up(
        deduplicate_forecasts(tables.forecast_log()),
        tables.raw_daily(),
        by=["model", "fold", "date"],
    )
