"""Aggregations over the retail location and product hierarchies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import floor_at_zero
from shelfcast.operators.ranking import latest_per_key

LOCATION_COLUMNS = ("store_id", "state_id")

# The two columns that every view can be filtered by, keyed by short name.
SEGMENTS = {"store": "store_id", "cat": "cat_id"}


def aggregate_by_node(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], all_levels: bool = True
) -> DataFrame:
    """Return measures by ``level`` and ``node``: input values at level 'item' and sums at higher levels.

    Higher levels are computed from store subtotals, so they add very little shuffle data.
    """
    # A downstream join would push this filter into only one branch, preventing exchange reuse between the two.
    df = df.filter(F.isnotnull("id"))
    item_df = df.select(
        *by, F.lit("item").alias("level"), F.col("id").alias("node"), *measures
    )
    if not all_levels:
        return item_df
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    nodes = {
        "store": F.col("store_id"),
        "state": F.col("state_id"),
        "total": F.lit("total"),
    }
    rollup_df = (
        df.groupBy(*by, *LOCATION_COLUMNS)
        .agg(*sum_exprs)
        .unpivot(
            [*by, *measures],
            [node.alias(level) for level, node in nodes.items()],
            "level",
            "node",
        )
        .groupBy(*by, "level", "node")
        .agg(*sum_exprs)
    )
    return item_df.unionByName(rollup_df)


def roll_up(
    forecasts_df: DataFrame, daily_df: DataFrame, by: Sequence[str] = ("date",)
) -> DataFrame:
    """Floor series forecasts at 0 and sum them bottom-up, so that all levels are coherent.

    Each series takes its location from its latest daily row; series without one are dropped.
    ``daily_df`` may contain duplicates.
    """
    locations_df = daily_df.groupBy("id", *LOCATION_COLUMNS).agg(
        F.max("date").alias("last_seen")
    )
    joined_df = forecasts_df.join(
        latest_per_key(locations_df, ["id"], ["last_seen"]), "id"
    ).withColumns(
        {"n_series": F.lit(1).cast("long"), "prediction": floor_at_zero("prediction")}
    )
    return aggregate_by_node(joined_df, by, ["n_series", "prediction"])


def aggregate_by_segment(
    df: DataFrame,
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
    segments: Mapping[str, str] = SEGMENTS,
) -> DataFrame:
    """Aggregate over the four grouping sets of two segment columns: both, each alone and neither.

    ``level`` identifies the grouping set, since null can also be a real segment value.
    """
    (first_name, first_col), (second_name, second_col) = segments.items()
    levels = {
        f"{first_name}_{second_name}": [first_col, second_col],
        first_name: [first_col],
        second_name: [second_col],
        "all": [],
    }
    level = F.get(F.lit(list(levels)), F.grouping_id().cast("int")).alias("level")
    keys = [*by, first_col, second_col]
    totals_df = df.groupingSets(
        [[*by, *columns] for columns in levels.values()], *keys
    ).agg(level, *agg_exprs)
    return totals_df.select(
        *by, "level", first_col, second_col, *totals_df.columns[len(keys) + 1 :]
    )
