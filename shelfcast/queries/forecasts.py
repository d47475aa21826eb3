"""Queries that run each forecaster on the holdout (the last four weeks of history) or on the next four weeks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import Config
from shelfcast.evaluation.bands import (
    SeriesConformal,
    headline_figures,
    holdout_split,
    outlook,
    with_half_width,
)
from shelfcast.evaluation.scores import residual_bins
from shelfcast.functions.numeric import floor_at_zero
from shelfcast.models.additive import TrendSeasonal
from shelfcast.models.base import Forecaster
from shelfcast.models.baselines import WeekdayMean
from shelfcast.models.recursive_boosted import RecursiveBoosted
from shelfcast.models.recursive_linear import RecursiveLinear
from shelfcast.models.recursive_pooled import RecursivePooled
from shelfcast.models.sampling import ResampledPaths
from shelfcast.models.sequence import GlobalSequence
from shelfcast.operators.history import build_future_dates
from shelfcast.operators.timeline import HORIZON
from shelfcast.operators.weekdays import forecast_from_weekday_totals, weekday_totals
from shelfcast.plans import dashboard, scoring, serving
from shelfcast.plans.lineup import build_model
from shelfcast.plans.pretraining import ensure_pretrained
from shelfcast.plans.training import holdout, holdout_fold
from shelfcast.queries import job
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import Tables


def _load_holdout(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return holdout(Tables(spark, folder), HORIZON)


@contextmanager
def _prepare_feature_holdout(
    spark: SparkSession, folder: str, name: str, config: Config | None
) -> Iterator[tuple[Forecaster, DataFrame, DataFrame]]:
    """Yield the named model with its training and holdout rows, both joined to prices."""
    with job(spark, name, config) as config:
        tables = Tables(spark, folder)
        input_df = scoring.model_rows(tables)
        fold = holdout_fold(tables, config.horizon)
        yield build_model(name, config, leak_free=True), fold.train(
            input_df
        ), fold.targets(input_df)


def _with_horizon(config: Config, horizon: int | None) -> Config:
    return config if horizon is None else replace(config, horizon=horizon)


def _load_history(spark: SparkSession, folder: str) -> DataFrame:
    return serving.stored_history(Tables(spark, folder).raw_daily())


def weekday_mean_band(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next four weeks from weekday means, plus or minus the series' standard deviation."""
    return with_half_width(
        forecast_from_weekday_totals(weekday_totals(Tables(spark, folder).values()))
    )


def series_conformal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next four weeks from weekday means, with 95% conformal prediction intervals.

    Intervals are calibrated on each series' latest values.
    """
    return outlook(_load_history(spark, folder), SeriesConformal(WeekdayMean()))


def seasonal_arima_forecast(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Forecast the holdout with a per-series ARIMA model with weekly seasonality."""
    with job(spark, "arima", config) as config:
        history_df, targets_df = holdout(Tables(spark, folder), config.horizon)
        return (
            build_model("arima", config)
            .forecast_history(history_df, targets_df)
            .drop("step")
        )


def trend_seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout per series, returning the trend, weekly and yearly components separately."""
    return (
        TrendSeasonal()
        .forecast_history(*_load_holdout(spark, folder))
        .drop("step", "fallback")
    )


def recursive_boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout recursively with per-series one-step-ahead boosted trees."""
    return (
        RecursiveBoosted().forecast_history(*_load_holdout(spark, folder)).drop("step")
    )


def pooled_recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout recursively with one-step-ahead boosted trees shared by all series."""
    history_df, targets_df = _load_holdout(spark, folder)
    return (
        RecursivePooled()
        .forecast_history(materialize(history_df), targets_df)
        .drop("step")
    )


def global_sequence_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout with a single recurrent network trained on all standardized series."""
    history_df, targets_df = _load_holdout(spark, folder)
    return (
        GlobalSequence()
        .forecast_history(materialize(history_df), targets_df)
        .drop("step")
    )


def global_boosted_forecast(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Forecast the holdout with a global boosted model, using only features available at forecast time."""
    with _prepare_feature_holdout(spark, folder, "boosted", config) as (
        model,
        train_df,
        targets_df,
    ):
        return model.forecast(train_df, targets_df).select(
            "id", "date", "sales", "prediction"
        )


def boosted_feature_importance(
    spark: SparkSession, folder: str, top: int = 20, config: Config | None = None
) -> DataFrame:
    """Return the global boosted model's ``top`` most important features by gain."""
    with _prepare_feature_holdout(spark, folder, "boosted", config) as (
        model,
        train_df,
        _,
    ):
        return model.fit(train_df).importance(spark, top)


def ensemble_forecast(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Forecast the holdout with four models, returning each model's prediction and their weighted blend."""
    with _prepare_feature_holdout(spark, folder, "ensemble", config) as (
        model,
        train_df,
        targets_df,
    ):
        return model.forecast(train_df, targets_df).select(
            "id", "date", "sales", *model.members, "prediction"
        )


def boosted_batch_scoring(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Train and save the global boosted model, then load it to score every series' next four weeks."""
    with job(spark, "scoring", config) as config:
        history_df, future_df = scoring.past_and_future(
            Tables(spark, folder), config.horizon
        )
        scoring.train_model(history_df, config)
        return scoring.score_catalogue(history_df, future_df, config)


def recursive_linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next four weeks recursively with a one-step-ahead linear model shared by all series."""
    history_df = _load_history(spark, folder)
    return RecursiveLinear().forecast_history(
        history_df, build_future_dates(history_df).select("id", "step", "date")
    )


def resampled_path_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Draw 20 samples for each of the next 28 days from historical sales on the same weekday."""
    history_df = _load_history(spark, folder)
    return (
        ResampledPaths()
        .summarize(history_df, build_future_dates(history_df))
        .drop("step")
    )


def pretrained_zero_shot_forecast(
    spark: SparkSession,
    folder: str,
    horizon: int | None = None,
    paths: int | None = None,
    config: Config | None = None,
) -> DataFrame:
    """Forecast the holdout zero-shot, returning sample paths (20 by default) with their mean, median and 80% interval.

    Unless the config specifies a saved model, one is first pretrained on the sales matrix up to the same cutoff.
    """
    with job(spark, "pretrained", config) as config:
        tables = Tables(spark, folder)
        model = build_model("pretrained", config)
        fold = holdout_fold(tables, _with_horizon(config, horizon).horizon)
        ensure_pretrained(tables, config, fold.cutoff)
        history_df = serving.stored_history(fold.train(tables.raw_daily()))
        forecast_df = (
            replace(model, paths=paths or model.paths)
            .summarize(history_df, fold.days_ahead(history_df))
            .drop("step")
        )
        return forecast_df.withColumns(
            {name: floor_at_zero(name) for name in ("mean", "median", "q10", "q90")}
        )


def serve_series_forecasts(
    spark: SparkSession,
    folder: str,
    model: str = "boosted",
    horizon: int | None = None,
    config: Config | None = None,
) -> DataFrame:
    """Publish forecasts with per-series 95% prediction intervals for lookup by id."""
    with job(spark, "serving", config) as config:
        return serving.serve_forecasts(
            _load_history(spark, folder), model, _with_horizon(config, horizon)
        )


def dashboard_model_cards(
    spark: SparkSession,
    folder: str,
    models: Sequence[str] = dashboard.MODELS,
    horizon: int | None = None,
    store: str | None = None,
    category: str | None = None,
    series: str | None = None,
    config: Config | None = None,
) -> DataFrame:
    """Publish forecasts, prediction intervals and five KPIs per series and model (six models by default)."""
    with job(spark, "dashboard", config) as config:
        dashboard.publish_model_cards(
            Tables(spark, folder), _with_horizon(config, horizon), models
        )
        return dashboard.view(spark, config, dashboard.CARDS, store, category, series)


def series_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five KPIs per series from the weekday-mean forecast and its prediction interval."""
    return headline_figures(_load_history(spark, folder), WeekdayMean())


def holdout_model_comparison(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Compare the accuracy, coverage and interval width of five forecasters on each series' last 28 values."""
    with job(spark, "comparison", config) as config:
        return serving.compare_on_holdout(
            _load_history(spark, folder), config.backtest.models, config
        )


def serve_ensemble_forecasts(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Publish each series' blend of boosted, recurrent and zero-shot forecasts, with a 95% prediction interval."""
    return serve_series_forecasts(spark, folder, model="ensemble", config=config)


def model_outlook_table(
    spark: SparkSession, folder: str, config: Config | None = None
) -> DataFrame:
    """Forecast each series' next four weeks with all five forecasters and format the result for display."""
    with job(spark, "outlooks", config) as config:
        forecasts_df = serving.side_by_side_outlooks(
            _load_history(spark, folder), config.backtest.models, config
        )
        return serving.for_display(forecasts_df)


def series_residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bin histogram per series of the default forecaster's residuals on the last 28 values."""
    pairs_df = RecursiveBoosted().forecast_history(
        *holdout_split(_load_history(spark, folder))
    )
    return residual_bins(materialize(pairs_df), by=["id"])
