"""Readers and deduplication helpers for a directory of Parquet source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite_or_null
from shelfcast.sources import schemas
from shelfcast.sources.packing import pack_days, unpack_days

# The columns that vary by day within a series.
PER_DAY_COLUMNS = ("date", "sales")


def pack_daily_sales(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate and pack daily sales into one row per ``id`` and ``extra_cols``, with ``PER_DAY_COLUMNS`` arrays."""
    return pack_days(
        df.select("id", *extra_cols, *PER_DAY_COLUMNS),
        PER_DAY_COLUMNS,
        once_per_day=True,
    )


def deduplicate_daily_sales(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per series and day, with ``id``, ``date``, ``extra_cols`` and ``sales``.

    Rows with the same series and day are duplicates. They are dropped before the shuffle, so even a
    heavily duplicated row sends its reducer only a few rows per input task.
    The ``extra_cols`` are much larger than the sales values, so when given, each series is packed for the shuffle.
    """
    if not extra_cols:
        return df.groupBy("id", "date").agg(F.max("sales").alias("sales"))
    return unpack_days(pack_daily_sales(df, *extra_cols), PER_DAY_COLUMNS).select(
        "id", "date", *extra_cols, "sales"
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Return distinct prices by store, item and week, with non-finite prices set to null."""
    # Avoid grouping by the join key: AQE splits skewed partitions only if the join itself
    # shuffles both sides.
    return prices.select(
        *schemas.PRICE_KEY, finite_or_null("sell_price").alias("sell_price")
    ).distinct()


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the distinct logged forecasts that have a finite prediction."""
    return forecast_log.filter(finite_or_null("prediction").isNotNull()).distinct()


@dataclass(frozen=True)
class Tables:
    """Reader for the source tables under ``folder``, each stored at ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def raw_daily(self) -> DataFrame:
        """Read raw daily sales, including duplicates."""
        return self._read("demand_daily", schemas.DAILY_SCHEMA)

    def daily(self, *extra_cols: str) -> DataFrame:
        """Return one row per series and reported day, with the identifiers in ``extra_cols``."""
        return deduplicate_daily_sales(self.raw_daily(), *extra_cols)

    def values(self, *extra_cols: str) -> DataFrame:
        """Return the rows of ``daily`` that have non-null sales."""
        return deduplicate_daily_sales(
            self.raw_daily().dropna(subset="sales"), *extra_cols
        )

    def by_series(self, known_only: bool = False) -> DataFrame:
        """Return ``daily`` (``values`` if ``known_only``) partitioned by ``id``, using one shuffle of packed rows.

        Downstream per-series windows and aggregations need no further shuffle.
        """
        df = self.raw_daily().dropna(subset="sales") if known_only else self.raw_daily()
        packed = df.groupBy("id").agg(
            F.collect_set(F.struct("date", "sales")).alias("days")
        )
        return packed.select("id", F.inline_outer("days"))

    def matrix(self) -> DataFrame:
        """Read the sales matrix: one row per series, one column per day."""
        return self._read("demand_wide")

    def calendar(self) -> DataFrame:
        """Read the calendar: one row per day, with its price week, event and SNAP benefit flags."""
        return self._read("retail_calendar", schemas.CALENDAR_SCHEMA)

    def raw_prices(self) -> DataFrame:
        """Read raw weekly shelf prices, including duplicates."""
        return self._read("sell_prices", schemas.PRICES_SCHEMA)

    def prices(self) -> DataFrame:
        """Return deduplicated shelf prices by store, item and week."""
        return deduplicate_prices(self.raw_prices())

    def reports(self) -> DataFrame:
        """Read the store feed of new daily sales and corrections, including duplicates."""
        return self._read("demand_reports", schemas.REPORTS_SCHEMA)

    def forecast_log(self) -> DataFrame:
        """Read point forecasts from external forecasters, including duplicates."""
        return self._read("forecast_log", schemas.FORECAST_LOG_SCHEMA)

    def sample_paths(self) -> DataFrame:
        """Read sample paths from an external probabilistic forecaster, including duplicates."""
        return self._read("sample_paths", schemas.SAMPLE_PATHS_SCHEMA)

    def uploads(self) -> DataFrame:
        """Read raw CSV uploads from stores, one row per file."""
        return self._read("csv_uploads", schemas.UPLOADS_SCHEMA)
