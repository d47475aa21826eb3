"""Descriptive statistics of demand, computed for all series at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_bit, day_block, price_week
from shelfcast.functions.keys import series_key, store_prefix
from shelfcast.operators.hierarchy import SEGMENTS, aggregate_by_segment
from shelfcast.operators.joins import join_prices
from shelfcast.operators.timeline import get_latest_rows, newest_first
from shelfcast.sources.schemas import PRICE_KEY

# Sketch sizes: about 0.8% error for distinct counts and at most 0.05% rank error for quantiles.
HLL_LOG_BUCKETS = 14
QUANTILE_ACCURACY = 2_000


def filter_series(
    df: DataFrame,
    store: str | None = None,
    category: str | None = None,
    series: str | None = None,
) -> DataFrame:
    """Return all rows of the series that match the filters. Filters set to ``None`` are ignored."""
    if series is not None:
        df = df.filter(F.col("id") == series)
    matching_df = df
    for column, filter_value in (("store_id", store), ("cat_id", category)):
        if filter_value is not None:
            matching_df = matching_df.filter(F.col(column) == filter_value)
    return (
        df
        if matching_df is df
        else df.join(matching_df.select("id").distinct(), "id", "left_semi")
    )


def catalog(df: DataFrame) -> DataFrame:
    """Compute exact distinct counts of series, items and days per filter combination. Duplicates are ignored.

    Daily rows are first reduced to each segment's distinct series and a bitmap of its days, so
    aggregating at four levels expands only these small intermediate results.
    """
    segment_cols = list(SEGMENTS.values())
    distinct_counts = [
        F.count_distinct("id").alias("n_series"),
        F.count_distinct("item_id").alias("n_items"),
    ]
    series_df = df.select(*segment_cols, "id", "item_id").distinct()
    bitmaps_df = df.groupBy(*segment_cols, day_block().alias("block")).agg(
        F.bit_or(day_bit()).alias("days")
    )
    # Aggregate separately: including the string aggregate would force sort-based aggregation for all of them.
    aggregate_dfs = (
        aggregate_by_segment(series_df, distinct_counts),
        aggregate_by_segment(
            bitmaps_df, [F.bit_count(F.bit_or("days")).alias("n_days")], by=["block"]
        ),
        aggregate_by_segment(
            series_df.groupBy(*segment_cols).agg(F.min("id").alias("id")),
            [F.min("id").alias("id")],
        ),
    )
    totals = (F.sum(name).alias(name) for name in ("n_series", "n_items", "n_days"))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aggregate_dfs)
        .groupBy("level", *segment_cols)
        .agg(*totals, F.min("id").alias("first_series"))
    )


def estimate_active_assortment(df: DataFrame) -> DataFrame:
    """Estimate distinct counts of series and items with sales, by state and month. Duplicates are ignored."""
    count_keys = {"n_series": "id", "n_items": "item_id"}
    sketches_df = (
        df.filter(F.col("sales") > 0)
        .groupBy("state_id", F.last_day("date").alias("month_end"))
        .agg(
            *(
                F.hll_sketch_agg(F.xxhash64(key), HLL_LOG_BUCKETS).alias(name)
                for name, key in count_keys.items()
            )
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in count_keys
    ]
    return aggregate_by_segment(
        sketches_df, estimates, segments={"state": "state_id", "month": "month_end"}
    )


def estimate_sales_quantiles(
    sales_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles of daily sales per group using fixed-size sketches."""
    estimates = F.percentile_approx(
        "sales", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (estimates[idx].alias(name) for idx, name in enumerate(quantiles))
    return sales_df.groupBy(*by).agg(F.count("sales").alias("n_values"), *quantile_cols)


def smooth_recent_history(
    sales_df: DataFrame, length: int = 120, window: int = 28
) -> DataFrame:
    """Return each series' last ``length`` values with a rolling mean whose window also covers earlier values."""
    rolling_mean = F.avg("sales").over(newest_first().rowsBetween(0, window - 1))
    smoothed_df = get_latest_rows(sales_df, length + window - 1).withColumn(
        f"rolling_mean_{window}", rolling_mean
    )
    return smoothed_df.filter(F.col("age") <= length).drop("age")


def compute_sales_histogram(sales_df: DataFrame, max_bins: int = 35) -> DataFrame:
    """Each series' non-empty bins of daily sales. Bins hold whole numbers of units."""
    series_window = Window.partitionBy("id")
    sales = F.col("sales").cast("long")
    min_sales = F.col("low")
    bin_width = F.col("width")
    bin_low = min_sales + F.col("bin") * bin_width
    return (
        sales_df.groupBy("id", "sales")
        .count()
        .withColumns(
            {
                "low": F.min(sales).over(series_window),
                "high": F.max(sales).over(series_window),
            }
        )
        .withColumn("width", F.ceil((F.col("high") - min_sales + 1) / max_bins))
        .withColumn("bin", F.floor((sales - min_sales) / bin_width).cast("int"))
        .groupBy(
            "id",
            "bin",
            bin_low.alias("bin_low"),
            (bin_low + bin_width - 1).alias("bin_high"),
        )
        .agg(F.sum("count").alias("n_days"))
    )


def compute_zero_sales_share(df: DataFrame) -> DataFrame:
    """Compute the count and percentage of zero-sales days per series, ignoring null sales."""
    counts_df = df.groupBy("id").agg(
        F.count("sales").alias("n_days"),
        F.count_if(F.col("sales") == 0).alias("zero_days"),
    )
    return counts_df.withColumn(
        "zero_pct", F.try_divide(100 * F.col("zero_days"), "n_days")
    )


def aggregate_monthly_sales(sales_df: DataFrame) -> DataFrame:
    """Sum units by series and month, zero-filling gaps between each series' first and last month."""
    next_month = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    is_observed = (F.col("offset") == 0).cast("int")
    return (
        sales_df.groupBy("id", F.trunc("date", "month").alias("month"))
        .agg(F.sum("sales").alias("units"), F.count("sales").alias("n_days"))
        .withColumn(
            "empty_after",
            F.zeroifnull(F.months_between(next_month, "month").cast("int") - 1),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_after")))
        .select(
            "id",
            F.last_day(F.add_months("month", "offset")).alias("month_end"),
            (F.col("units") * is_observed).alias("units"),
            (F.col("n_days") * is_observed).alias("n_days"),
        )
    )


def aggregate_weekly_sales(sales_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Aggregate units and revenue by store, item and price week."""
    weekly_df = sales_df.groupBy(
        "store_id", "item_id", price_week().alias("wm_yr_wk")
    ).agg(F.count("sales").alias("n_values"), F.sum("sales").alias("units"))
    return join_prices(weekly_df, prices_df).select(
        *PRICE_KEY,
        series_key().alias("series_key"),
        store_prefix().alias("store_prefix"),
        "n_values",
        "units",
        "sell_price",
        (F.col("units") * F.col("sell_price")).alias("revenue"),
    )
