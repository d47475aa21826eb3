"""Joins of daily rows to calendar, price and lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.broadcasts import broadcast_if_small, filter_by_keys
from shelfcast.functions.numeric import finite_or_null
from shelfcast.sources.packing import pack_days, unpack_days
from shelfcast.sources.published import StoredTable
from shelfcast.sources.schemas import IDENTIFIERS, PRICE_KEY
from shelfcast.sources.scratch import Workspace, checkpoint, checkpoint_by_key


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate and broadcast it if small, so joining it back avoids shuffling the source rows."""
    return broadcast_if_small(checkpoint(lookup_df))


def read_matching_rows(table: StoredTable, df: DataFrame) -> DataFrame:
    """Read the table rows whose key appears in ``df``, which should already be materialized.

    For a table partitioned by period, only the periods in ``df`` are scanned. Almost no unmatched rows are shuffled.
    """
    return filter_by_keys(table.read_near(df), df.select(*table.key), "left_semi")


def join_calendar(
    df: DataFrame, calendar_df: DataFrame, on: str = "date", how: str = "left"
) -> DataFrame:
    """Broadcast join the calendar, which has one row per day regardless of the number of series."""
    return df.join(F.broadcast(calendar_df), on, how)


def join_prices(df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add ``sell_price``, or null if unmatched. Expects one price per store, item and week."""
    # Prices compress so well that Spark would underestimate their size and broadcast millions of rows.
    # A sort-merge join can spill to disk, so it works at any size.
    return df.join(prices_df.hint("merge"), PRICE_KEY, "left")


def with_calendar_and_prices(
    df: DataFrame, calendar_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Add the calendar columns and weekly price for each date."""
    return join_prices(join_calendar(df, calendar_df), prices_df)


def with_weekly_prices(
    series_df: DataFrame, prices_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Add a week-to-price map to each series, limited to the calendar's weeks. Prices may contain duplicates."""
    join_keys = ["store_id", "item_id"]
    # Adding 0 normalizes -0.0 to 0.0; collect_set would otherwise treat them as distinct prices.
    entries = F.collect_set(F.struct("wm_yr_wk", finite_or_null("sell_price") + 0.0))
    weekly_df = join_calendar(prices_df, calendar_df, on="wm_yr_wk", how="left_semi")
    # Grouping by a struct forces a separate shuffle for the join, which is required to split skewed keys.
    maps_df = weekly_df.groupBy(F.struct(*join_keys).alias("shelf")).agg(
        F.map_from_entries(entries).alias("weekly_prices")
    )
    return series_df.join(
        maps_df.select("shelf.*", "weekly_prices").hint("merge"), join_keys, "left"
    )


def price_of_week() -> Column:
    """Look up ``sell_price`` in the map added by ``with_weekly_prices``."""
    return F.try_element_at("weekly_prices", F.col("wm_yr_wk")).alias("sell_price")


def build_priced_history(
    df: DataFrame, calendar_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Like ``with_calendar_and_prices``, but for full histories whose rows and prices may contain duplicates.

    Daily rows are packed into one row per series, joined to prices and checkpointed partitioned by ``id``.
    Reading the result unpacks them within each partition, and per-series windows need no shuffle either.
    """
    daily_cols = [name for name in df.columns if name not in IDENTIFIERS]
    with Workspace(df.sparkSession) as workspace:
        series_df = workspace.stage(
            with_weekly_prices(pack_days(df, daily_cols), prices_df, calendar_df)
        )
        unpacked_df = unpack_days(
            checkpoint_by_key(series_df, "id", series_df.count()), daily_cols
        )
    calendar_cols = (name for name in calendar_df.columns if name != "date")
    return join_calendar(unpacked_df, calendar_df).select(
        *df.columns, *calendar_cols, price_of_week()
    )
