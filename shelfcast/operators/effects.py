"""Estimates of how events, benefit days and prices affect demand, which justify using them as features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import BENEFIT_FLAGS, benefit_flag, event_name
from shelfcast.functions.numeric import snap_to_zero
from shelfcast.operators.joins import join_calendar, join_prices
from shelfcast.sources.schemas import PRICE_KEY


def compute_event_lift(sales_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute sales lift per event and category, relative to each series' non-event mean for the same weekday."""
    weekday_totals_df = (
        join_calendar(sales_df, calendar_df, how="inner")
        .groupBy(
            "id",
            F.weekday("date").alias("weekday"),
            event_name().alias("event_name"),
            "cat_id",
        )
        .agg(F.count("sales").alias("n_rows"), F.sum("sales").alias("units"))
    )
    non_event_units, non_event_days = (
        F.sum(F.when(F.col("event_name").isNull(), F.col(name))).over(
            Window.partitionBy("id", "weekday")
        )
        for name in ("units", "n_rows")
    )
    baseline = F.col("baseline_units")
    return (
        weekday_totals_df.withColumn("usual", non_event_units / non_event_days)
        .dropna(subset=["event_name", "usual"])
        .groupBy("event_name", "cat_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("units").alias("units"),
            F.sum(F.col("n_rows") * F.col("usual")).alias("baseline_units"),
        )
        .withColumn("lift", F.when(baseline > 1e-9, F.col("units") / baseline))
    )


def compute_benefit_day_lift(sales_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compare mean sales on benefit days and other days by state and category, for states with benefit days."""
    joined_df = join_calendar(
        sales_df.filter(F.col("state_id").isin(*BENEFIT_FLAGS)),
        calendar_df,
        how="inner",
    )
    is_benefit_day = benefit_flag(calendar_df.columns) == 1
    means_df = joined_df.groupBy("state_id", "cat_id").agg(
        F.count_if(is_benefit_day).alias("snap_rows"),
        F.count_if(~is_benefit_day).alias("other_rows"),
        F.avg(F.when(is_benefit_day, F.col("sales"))).alias("snap_mean"),
        F.avg(F.when(~is_benefit_day, F.col("sales"))).alias("other_mean"),
    )
    return means_df.withColumn(
        "lift",
        F.when(F.col("other_mean") > 0, F.col("snap_mean") / F.col("other_mean")),
    )


def compute_price_elasticity(
    sales_df: DataFrame, calendar_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Estimate each item's elasticity by regressing log weekly demand on log price, with store fixed effects."""
    weekly_df = (
        join_calendar(sales_df, calendar_df, how="inner")
        .groupBy(*PRICE_KEY)
        .agg(F.avg("sales").alias("units"))
    )
    log_price = F.log("sell_price")
    log_demand = F.log1p(F.greatest("units", F.lit(0.0)))
    price_varies = F.min("sell_price") < F.max("sell_price")
    store_stats_df = (
        join_prices(weekly_df, prices_df)
        .filter(F.col("sell_price") > 0)
        .groupBy("item_id", "store_id")
        .agg(
            F.count("*").alias("n_points"),
            F.when(price_varies, F.regr_sxy(log_demand, log_price)).alias("sxy"),
            F.when(price_varies, F.regr_sxx(log_demand, log_price)).alias("sxx"),
        )
    )
    return store_stats_df.groupBy("item_id").agg(
        F.count("*").alias("n_stores"),
        F.sum("n_points").alias("n_points"),
        snap_to_zero(F.try_divide(F.sum("sxy"), F.sum("sxx")), 1e-9).alias(
            "elasticity"
        ),
    )
