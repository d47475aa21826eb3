"""Data quality checks that count source issues which would silently distort features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_bit, day_block
from shelfcast.functions.numeric import finite_or_null
from shelfcast.operators.joins import join_calendar, join_prices
from shelfcast.sources.schemas import PRICE_KEY
from shelfcast.sources.tables import deduplicate_prices


def _unpivot_check_counts(counts_df: DataFrame, *exclude_cols: str) -> DataFrame:
    """Sum all columns except ``exclude_cols`` and return one row per check, even for empty input."""
    check_cols = [name for name in counts_df.columns if name not in exclude_cols]
    totals_df = counts_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in check_cols)
    )
    return totals_df.unpivot([], check_cols, "check_name", "violations")


def check_sales_quality(
    raw_daily_df: DataFrame, calendar_df: DataFrame, raw_prices_df: DataFrame
) -> DataFrame:
    """Count duplicates, null or negative sales, missing attributes and missing days in daily sales."""
    sales = F.col("sales")
    bit = F.coalesce(day_bit(), F.lit(1))
    conditions = {
        "seen": F.lit(True),
        "known": sales.isNotNull(),
        "sound": sales >= 0,
        "sold": sales > 0,
    }
    group_exprs = {
        "unclassified": F.isnull("cat_id"),
        "undated": F.isnull("d"),
        "block": day_block(),
    }
    # Encode each price week's days as bitmasks. Duplicates set the same bit, and daily rows are never shuffled.
    weekly_df = (
        join_calendar(raw_daily_df, calendar_df)
        .withColumns(group_exprs)
        .groupBy("id", *PRICE_KEY, *group_exprs)
        .agg(
            *(
                F.bit_or(F.when(condition, bit).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.count("*").alias("copies"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    n_days, n_non_null, n_non_negative, n_positive = map(F.bit_count, conditions)
    counts_df = (
        join_prices(weekly_df, deduplicate_prices(raw_prices_df))
        .groupBy("id")
        .agg(
            F.sum(F.col("copies") - n_days).alias("daily_repeats"),
            F.sum(n_days - n_non_null).alias("null_sales"),
            F.sum(n_non_null - n_non_negative).alias("negative_sales"),
            F.sum(F.when(F.col("unclassified"), n_days)).alias("no_category"),
            F.sum(F.when(F.col("undated"), n_days)).alias("no_calendar_day"),
            F.sum(F.when(F.isnull("sell_price"), n_positive)).alias(
                "sold_without_price"
            ),
            (F.datediff(F.max("last"), F.min("first")) + 1 - F.sum(n_days)).alias(
                "missing_days"
            ),
        )
    )
    return _unpivot_check_counts(counts_df, "id")


def check_price_quality(
    raw_prices_df: DataFrame, store_items_df: DataFrame
) -> DataFrame:
    """Count duplicate prices, invalid prices and orphan prices with no match in ``store_items_df``."""
    join_keys = ["store_id", "item_id"]
    counts_df = (
        raw_prices_df.groupBy(*PRICE_KEY)
        .agg(
            F.max(finite_or_null("sell_price")).alias("sell_price"),
            F.count("*").alias("copies"),
        )
        .groupBy(*join_keys)
        .agg(
            F.sum(F.col("copies") - 1).alias("price_repeats"),
            F.count_if(F.zeroifnull("sell_price") <= 0).alias("bad_price"),
            F.count("*").alias("weeks"),
        )
        .join(
            store_items_df.select(*join_keys)
            .distinct()
            .withColumn("is_stocked", F.lit(True)),
            join_keys,
            "left",
        )
        .withColumn("orphan_price", F.when(F.isnull("is_stocked"), F.col("weeks")))
    )
    return _unpivot_check_counts(counts_df, *join_keys, "weeks", "is_stocked")
