"""Weighted root mean squared scaled error (WRMSSE).

Each node's error is scaled by its mean squared day-over-day sales change and weighted by its
revenue in the four weeks up to the cutoff. Nodes are individual series or, with ``all_levels``,
also stores, states and the chain. The daily input may contain duplicate rows.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import residual, wrmsse
from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.operators.hierarchy import LOCATION_COLUMNS, aggregate_by_node
from shelfcast.operators.history import pack_history
from shelfcast.operators.joins import materialize_lookup, with_calendar_and_prices
from shelfcast.operators.timeline import collect_distinct_dates
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import deduplicate_daily_sales

WEIGHT_DAYS = 28
_NODE = ["node", "level"]

Cutoffs = Sequence[datetime.date]


def _explode_by_cutoff(
    df: DataFrame, cutoffs: Cutoffs, lookback_days: int | None = None
) -> DataFrame:
    """Emit each row once per ``cutoff`` on or after its date, optionally within a lookback window."""
    age_days = F.datediff("cutoff", "date")
    exploded_df = df.withColumn(
        "cutoff", F.explode(F.lit(list(cutoffs)).cast("array<date>"))
    )
    return exploded_df.filter(
        age_days.between(0, lookback_days - 1) if lookback_days else age_days >= 0
    )


def _cutoff_bounds(cutoffs: Cutoffs) -> list[Column]:
    return [
        F.lit(bound_fn(cutoffs, default=None)).cast("date") for bound_fn in (min, max)
    ]


def naive_scales(
    daily_df: DataFrame, cutoffs: Cutoffs, all_levels: bool = False
) -> DataFrame:
    """Compute ``scale`` per node and cutoff: the mean squared difference between consecutive non-null sales."""
    sales_df = daily_df.filter(F.col("date") <= _cutoff_bounds(cutoffs)[1]).dropna(
        subset="sales"
    )
    # Compute series-level differences from the packed history to avoid shuffling and sorting individual daily rows.
    history_df = pack_history(sales_df.dropna(subset="id")).select(
        "*", F.posexplode_outer("values").alias("place", "sales")
    )
    changes_df = history_df.select(
        F.col("id").alias("node"),
        F.lit("item").alias("level"),
        F.date_from_unix_date(F.get("days", "place")).alias("date"),
        (F.col("sales").cast("double") - F.get("values", F.col("place") - 1)).alias(
            "change"
        ),
    )
    if all_levels:
        totals_df = aggregate_by_node(
            deduplicate_daily_sales(sales_df, *LOCATION_COLUMNS), ["date"], ["sales"]
        ).filter("level != 'item'")
        change = F.col("sales").cast("double") - F.lag("sales").over(
            Window.partitionBy(*_NODE).orderBy("date")
        )
        changes_df = changes_df.union(totals_df.select(*_NODE, "date", change))
    changes_df = changes_df.dropna(subset="change")
    squared_change = F.col("change") * F.col("change")
    return (
        _explode_by_cutoff(changes_df, cutoffs)
        .groupBy(*_NODE, "cutoff")
        .agg(F.avg(squared_change).alias("scale"))
    )


def recent_revenue(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    prices_df: DataFrame,
    cutoffs: Cutoffs,
    all_levels: bool = False,
) -> DataFrame:
    """Compute ``dollars`` per node and cutoff: revenue over the trailing four weeks, floored at 0."""
    min_cutoff, max_cutoff = _cutoff_bounds(cutoffs)
    is_recent = F.col("date").between(F.date_sub(min_cutoff, WEIGHT_DAYS), max_cutoff)
    weeks = {
        row.wm_yr_wk
        for row in calendar_df.filter(is_recent).select("wm_yr_wk").collect()
    }
    sales_df = deduplicate_daily_sales(
        daily_df.filter(is_recent), "item_id", *LOCATION_COLUMNS
    )
    priced_df = with_calendar_and_prices(
        sales_df, calendar_df, prices_df.filter(F.col("wm_yr_wk").isin(weeks))
    )
    revenue_df = _explode_by_cutoff(
        priced_df.withColumn("dollars", F.col("sales") * F.col("sell_price")),
        cutoffs,
        WEIGHT_DAYS,
    )
    nodes_df = aggregate_by_node(revenue_df, ["cutoff"], ["dollars"], all_levels)
    return nodes_df.groupBy(*_NODE, "cutoff").agg(
        coalesce_non_negative(F.sum("dollars")).alias("dollars")
    )


def scales_and_weights(
    daily_df: DataFrame,
    calendar_df: DataFrame,
    prices_df: DataFrame,
    cutoff: datetime.date,
) -> DataFrame:
    """Return each series' ``scale``, revenue (``dollars``) and share of total revenue (``weight``)."""
    series_id = F.col("node").alias("id")
    revenue_df = checkpoint(
        recent_revenue(daily_df, calendar_df, prices_df, [cutoff]).select(
            series_id, "dollars"
        )
    )
    total_revenue = F.lit(revenue_df.agg(F.sum("dollars")).first()[0]).cast("double")
    return (
        daily_df.select("id")
        .distinct()
        .join(naive_scales(daily_df, [cutoff]).select(series_id, "scale"), "id", "left")
        .join(revenue_df, "id", "left")
        .fillna(0.0, ["dollars"])
        .withColumn("weight", F.try_divide("dollars", total_revenue))
    )


def scaled_errors(
    pairs_df: DataFrame,
    daily_df: DataFrame,
    calendar_df: DataFrame,
    prices_df: DataFrame,
    all_levels: bool = False,
) -> DataFrame:
    """Compute WRMSSE per model, fold and level.

    Only nodes with forecast/actual pairs and at least two days of non-null sales are included.
    ``pairs_df`` is scanned more than once.
    """
    run_keys = ["model", "fold"]
    run_cutoffs_df = materialize_lookup(
        pairs_df.groupBy(*run_keys).agg(F.max("cutoff").alias("cutoff"))
    )
    cutoffs = collect_distinct_dates(run_cutoffs_df, "cutoff")
    return (
        aggregate_by_node(
            pairs_df.withColumn("error", residual()),
            [*run_keys, "date"],
            ["error"],
            all_levels,
        )
        .groupBy(*run_keys, *_NODE)
        .agg(F.avg(F.col("error") * F.col("error")).alias("mse"))
        .join(run_cutoffs_df, run_keys)
        .join(naive_scales(daily_df, cutoffs, all_levels), [*_NODE, "cutoff"])
        .join(
            recent_revenue(daily_df, calendar_df, prices_df, cutoffs, all_levels),
            [*_NODE, "cutoff"],
            "left",
        )
        .groupBy(*run_keys, "level")
        .agg(F.count("*").alias("n_nodes"), wrmsse().alias("wrmsse"))
    )
