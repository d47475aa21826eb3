"""Streaming queries. Each replays a full table in micro-batches and returns the job's final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import Tables
from shelfcast.streaming.actuals import BandAlerts, ErrorMonitor, WeekdayForecasts
from shelfcast.streaming.feed import MicroBatchJob, replay_as_stream
from shelfcast.streaming.reports import (
    NextDayFeatures,
    StandingReports,
    StoreDailyUnits,
)
from shelfcast.streaming.uploads import UploadIntake


def _backfill(job: MicroBatchJob, source_df: DataFrame) -> DataFrame:
    return job.drain(replay_as_stream(source_df, f"{job.folder}/landing"))


def stream_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed store reports, keeping the latest sales per series and date."""
    return _backfill(
        StandingReports(spark, new_scratch_path(spark, "reports")),
        Tables(spark, folder).reports(),
    )


def stream_store_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily unit totals per store as corrections supersede earlier reports."""
    return _backfill(
        StoreDailyUnits(spark, new_scratch_path(spark, "store-units")),
        Tables(spark, folder).reports(),
    )


def stream_next_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update each series' next-day lag and rolling-mean features as reports arrive."""
    tables = Tables(spark, folder)
    job = NextDayFeatures(
        spark, new_scratch_path(spark, "next-day"), tables.raw_daily()
    )
    return _backfill(job, tables.reports())


def stream_weekday_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Update each series' four-week weekday-mean forecast and prediction interval as sales arrive."""
    job = WeekdayForecasts(spark, new_scratch_path(spark, "weekday-forecasts"))
    return _backfill(
        job, Tables(spark, folder).raw_daily().select("id", "date", "sales")
    )


def stream_error_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Update weekly forecast error and bias per model and store as actuals arrive."""
    tables = Tables(spark, folder)
    job = ErrorMonitor(spark, new_scratch_path(spark, "errors"), tables.forecast_log())
    return _backfill(job, tables.raw_daily().select("id", "date", "store_id", "sales"))


def stream_band_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each series and date whose sales fall outside the prediction interval."""
    tables = Tables(spark, folder)
    job = BandAlerts(spark, new_scratch_path(spark, "alerts"), tables.sample_paths())
    return _backfill(job, tables.raw_daily().select("id", "date", "sales"))


def stream_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest uploaded sales matrices, emitting one summary row per upload as its cells are written."""
    return _backfill(
        UploadIntake(spark, new_scratch_path(spark, "uploads")),
        Tables(spark, folder).uploads(),
    )
