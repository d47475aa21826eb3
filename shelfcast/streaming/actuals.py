"""Streaming jobs over daily sales that handle late and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import quarter_key
from shelfcast.functions.intervals import is_covered
from shelfcast.functions.metrics import residual
from shelfcast.functions.numeric import snap_to_zero
from shelfcast.operators import weekdays
from shelfcast.operators.joins import read_matching_rows
from shelfcast.operators.paths import quantile_band, summarize_paths
from shelfcast.operators.ranking import latest_per_key
from shelfcast.operators.reports import DAY_KEY
from shelfcast.operators.timeline import HORIZON, get_date_range
from shelfcast.sources.periods import PeriodTable
from shelfcast.sources.published import StoredTable
from shelfcast.sources.scratch import checkpoint, materialize
from shelfcast.sources.tables import deduplicate_daily_sales, deduplicate_forecasts
from shelfcast.streaming.feed import (
    MicroBatchJob,
    SeenDaysBitmap,
    upsert_running_totals,
)


def _build_date_range_filter(df: DataFrame) -> Column:
    """Build a filter for the date range of ``df``, so that a micro-batch can avoid a full table scan."""
    return F.col("date").between(*get_date_range(df))


class WeekdayForecasts(MicroBatchJob):
    """Maintains each series' weekday-mean forecast and prediction interval from running sales totals."""

    def __init__(self, spark: SparkSession, folder: str, horizon: int = HORIZON):
        super().__init__(spark, folder)
        self.horizon = horizon
        self.counted = SeenDaysBitmap(spark, f"{folder}/counted_days")
        self.totals = StoredTable(
            spark, f"{folder}/weekday_totals", ["id"], weekdays.TOTALS_SCHEMA
        )
        # Keyed by series only, so that a new forecast replaces all days of the previous one.
        self.forecasts = StoredTable(
            spark,
            f"{folder}/forecasts",
            ["id"],
            "id string, date date, forecast double, lower double, upper double",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        new_sales = self.counted.unseen(
            batch.select(*DAY_KEY, "sales").dropna(subset="sales")
        )
        batch_totals = checkpoint(weekdays.weekday_totals(new_sales))
        self.totals.upsert(
            weekdays.merge_totals(
                batch_totals, read_matching_rows(self.totals, batch_totals)
            ),
            label,
        )
        self.forecasts.upsert(
            weekdays.forecast_from_weekday_totals(
                read_matching_rows(self.totals, batch_totals), self.horizon
            ),
            label,
        )
        self.counted.record(new_sales, label)

    def result(self) -> DataFrame:
        return self.forecasts.read()


class ErrorMonitor(MicroBatchJob):
    """Tracks each model's error and bias per store and week against a static forecast log."""

    def __init__(self, spark: SparkSession, folder: str, forecast_log: DataFrame):
        super().__init__(spark, folder)
        self.forecasts = materialize(
            deduplicate_forecasts(forecast_log).select(*DAY_KEY, "model", "prediction")
        )
        self.is_forecast = _build_date_range_filter(self.forecasts)
        self.counted = SeenDaysBitmap(spark, f"{folder}/counted_days")
        self.totals = PeriodTable(
            spark,
            f"{folder}/error_totals",
            key=["model", "store_id", "week_start"],
            schema="model string, store_id string, week_start date, "
            "n_pairs bigint, absolute double, squared double, signed double",
            period=lambda: quarter_key("week_start"),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        actuals = batch.filter(self.is_forecast).dropna(subset="sales")
        new_sales = self.counted.unseen(actuals.select(*DAY_KEY, "store_id", "sales"))
        errors = new_sales.join(
            self.forecasts.filter(_build_date_range_filter(new_sales)), DAY_KEY
        ).select(
            "model",
            "store_id",
            F.trunc("date", "week").alias("week_start"),
            F.lit(1).alias("n_pairs"),
            F.abs(residual()).alias("absolute"),
            (residual() * residual()).alias("squared"),
            residual().alias("signed"),
        )
        upsert_running_totals(self.totals, errors, label)
        self.counted.record(new_sales, label)

    def result(self) -> DataFrame:
        n_pairs = F.col("n_pairs")
        return self.totals.read().select(
            *self.totals.key,
            n_pairs,
            (F.col("absolute") / n_pairs).alias("mae"),
            F.sqrt(F.col("squared") / n_pairs).alias("rmse"),
            snap_to_zero(F.col("signed") / n_pairs, 1e-9).alias("mean_residual"),
        )


class BandAlerts(MicroBatchJob):
    """Emits one alert per series and day when sales fall outside the 80% interval of the latest sample paths."""

    def __init__(self, spark: SparkSession, folder: str, paths: DataFrame):
        super().__init__(spark, folder)
        bands = (
            summarize_paths(paths)
            .withColumns(quantile_band())
            .select(*DAY_KEY, "cutoff", "lower", "upper")
        )
        self.bands = materialize(latest_per_key(bands, DAY_KEY, ["cutoff"]))
        self.is_forecast = _build_date_range_filter(self.bands)
        self.alerts = StoredTable(
            spark,
            f"{folder}/alerts",
            schema="id string, date date, sales int, lower double, upper double, side string",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        actuals = batch.filter(self.is_forecast).dropna(subset="sales")
        date_filter = _build_date_range_filter(actuals)
        breaches = (
            deduplicate_daily_sales(actuals)
            .join(self.bands.filter(date_filter), DAY_KEY)
            .filter(~is_covered())
        )
        new_alerts = breaches.join(
            self.alerts.read().filter(date_filter), DAY_KEY, "left_anti"
        )
        side = F.when(F.col("sales") < F.col("lower"), "below").otherwise("above")
        self.alerts.append(new_alerts.withColumn("side", side), label)

    def result(self) -> DataFrame:
        return self.alerts.read()
