"""Descriptive queries on demand patterns and demand drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import effects, exploration
from shelfcast.operators.weekdays import compute_weekday_means, weekday_totals
from shelfcast.sources.tables import Tables, deduplicate_daily_sales


def catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct series, items and days for each available store and category filter."""
    return exploration.catalog(Tables(spark, folder).raw_daily())


def approx_active_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct series and items with sales, by state, by month and overall."""
    return exploration.estimate_active_assortment(Tables(spark, folder).raw_daily())


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of daily sales per store and category."""
    group_cols = ["store_id", "cat_id"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return exploration.estimate_sales_quantiles(
        Tables(spark, folder).values(*group_cols), group_cols, quantiles
    )


def recent_history_smoothed(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    category: str | None = None,
    series: str | None = None,
    length: int = 120,
) -> DataFrame:
    """Return recent sales with a four-week moving average for the selected series (all by default)."""
    filtered_df = exploration.filter_series(
        Tables(spark, folder).raw_daily(), store, category, series
    )
    return exploration.smooth_recent_history(
        deduplicate_daily_sales(
            filtered_df.dropna(subset="sales"), "store_id", "cat_id"
        ),
        length,
    )


def sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of daily sales for each series, with up to 35 bins."""
    return exploration.compute_sales_histogram(
        Tables(spark, folder).by_series(known_only=True)
    )


def zero_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each series' intermittency as the percentage of its non-null days with zero sales."""
    return exploration.compute_zero_sales_share(Tables(spark, folder).daily())


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean sales per series and day of week, Monday to Sunday."""
    return compute_weekday_means(weekday_totals(Tables(spark, folder).daily()))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each series' units sold for every month in its date range."""
    return exploration.aggregate_monthly_sales(
        Tables(spark, folder).by_series(known_only=True)
    )


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units sold and revenue at shelf price per store, item and price week."""
    tables = Tables(spark, folder)
    return exploration.aggregate_weekly_sales(
        tables.values("store_id", "item_id"), tables.prices()
    )


def event_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the demand lift factor per calendar event and category."""
    tables = Tables(spark, folder)
    return effects.compute_event_lift(tables.values("cat_id"), tables.calendar())


def benefit_day_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the demand lift factor on SNAP benefit days per state and category."""
    tables = Tables(spark, folder)
    return effects.compute_benefit_day_lift(
        tables.values("state_id", "cat_id"), tables.calendar()
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's price elasticity: the percent change in demand per 1% change in price."""
    tables = Tables(spark, folder)
    return effects.compute_price_elasticity(
        tables.values("store_id", "item_id"), tables.calendar(), tables.prices()
    )
