"""Incremental refresh of stored lag and rolling features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.broadcasts import broadcast_if_small
from shelfcast.functions.dates import PERIOD, quarter_key
from shelfcast.operators.reports import DAY_KEY
from shelfcast.operators.rolling import LAGS, WINDOWS, add_lags, add_rolling, reach
from shelfcast.operators.timeline import HORIZON, newest_first, oldest_first
from shelfcast.session import task_count
from shelfcast.sources.periods import PeriodTable
from shelfcast.sources.published import StoredTable
from shelfcast.sources.scratch import checkpoint

_SERIES_PERIOD_KEY = ["id", PERIOD]


@dataclass(frozen=True)
class FeatureStore:
    """Stores daily sales with their lags and rolling means at ``path``, partitioned by quarter.

    A metadata table holds row counts per series and quarter. Feature windows are measured in rows, not days,
    so these counts determine which partitions are within lookback range of a change.
    """

    spark: SparkSession
    path: str
    lags: tuple[int, ...] = LAGS
    windows: tuple[int, ...] = WINDOWS
    shift: int = HORIZON

    @cached_property
    def table(self) -> PeriodTable:
        return PeriodTable(self.spark, f"{self.path}/rows", DAY_KEY)

    @cached_property
    def _sizes(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.path}/sizes",
            _SERIES_PERIOD_KEY,
            f"id string, {PERIOD} int, count bigint",
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        return add_rolling(
            add_lags(df, self.lags), self.windows, self.shift, stats=["mean"]
        )

    def build(self, daily_df: DataFrame) -> None:
        """Compute and store features for the full history."""
        self.table.replace(self._with_features(daily_df.select(*DAY_KEY, "sales")))
        self._sizes.replace(self.table.by_period().groupBy(*_SERIES_PERIOD_KEY).count())

    def _stored(self, keys_df: DataFrame) -> DataFrame:
        """Read rows for the given (series, period) keys. Other partitions are pruned and other series not shuffled."""
        keys_df = checkpoint(keys_df)
        periods = [period for (period,) in keys_df.select(PERIOD).distinct().collect()]
        pruned_df = self.table.by_period().filter(F.col(PERIOD).isin(periods))
        return pruned_df.join(
            broadcast_if_small(keys_df), _SERIES_PERIOD_KEY, "left_semi"
        )

    def _within_reach(self, keys_df: DataFrame) -> DataFrame:
        """Expand the updated (series, period) keys to include periods within lookback range on either side."""
        row_count = F.zeroifnull("count")
        is_near = F.lit(False)
        for order in (F.asc(PERIOD), F.desc(PERIOD)):
            window = Window.partitionBy("id").orderBy(order)
            running_count = F.sum(row_count).over(window)
            row_gap = (
                running_count
                - row_count
                - F.max(F.when(F.col("is_updated"), running_count)).over(window)
            )
            is_near |= row_gap < reach(self.lags, self.windows, self.shift)
        periods_df = self._sizes.read().join(
            keys_df.withColumn("is_updated", F.lit(True)), _SERIES_PERIOD_KEY, "full"
        )
        return (
            periods_df.withColumn("is_near", is_near)
            .filter("is_near")
            .select(*_SERIES_PERIOD_KEY)
        )

    def stale_rows(self, updates_df: DataFrame) -> DataFrame:
        """Return the rows affected by the given sales updates, with their features recomputed.

        Features have a fixed lookback of N rows, so even a day backfilled years in the past affects only
        the next N rows. Only the affected rows are recomputed, using the N rows before the change as input.
        """
        updates_df = checkpoint(
            updates_df.select(*DAY_KEY, "sales", F.lit(True).alias("is_update"))
        )
        existing_df = self._stored(
            self._within_reach(_distinct_series_periods(updates_df))
        )
        combined_df = existing_df.select(
            *DAY_KEY, "sales", F.lit(False).alias("is_update")
        ).union(updates_df)
        # Shuffle by series once for the merge and all windows, with partitions small enough to avoid spilling.
        num_partitions = task_count(
            self.spark, updates_df.select("id").distinct().count()
        )
        is_update = F.col("is_update")
        new_sales, old_sales = (
            F.max(F.when(condition, F.col("sales")))
            for condition in (is_update, ~is_update)
        )
        merged_df = (
            combined_df.repartition(num_partitions, "id")
            .groupBy(*DAY_KEY)
            .agg(
                F.when(F.bool_or(is_update), new_sales)
                .otherwise(old_sales)
                .alias("sales"),
                (
                    F.bool_and(is_update)
                    | (F.bool_or(is_update) & ~F.equal_null(new_sales, old_sales))
                ).alias("is_changed"),
            )
        )
        required_df = merged_df.withColumn(
            "is_input", self._follows_change(newest_first())
        )
        required_df = required_df.withColumn(
            "is_stale", self._follows_change(oldest_first())
        ).filter("is_input OR is_stale")
        return (
            self._with_features(required_df)
            .filter("is_stale")
            .drop("is_changed", "is_input", "is_stale")
        )

    def _follows_change(self, window: WindowSpec) -> Column:
        """Flag changed rows and those that follow one within lookback range, in the window's sort order."""
        row_num = F.row_number().over(window)
        last_change = F.max(F.when(F.col("is_changed"), row_num)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return row_num - last_change <= reach(self.lags, self.windows, self.shift)

    def refresh(self, updates_df: DataFrame) -> None:
        """Idempotently upsert one ``sales`` value per series and day, and recompute the affected features."""
        self.table.upsert(self.stale_rows(updates_df))
        self._sizes.upsert(
            self._stored(_distinct_series_periods(updates_df))
            .groupBy(*_SERIES_PERIOD_KEY)
            .count()
        )


def _distinct_series_periods(df: DataFrame) -> DataFrame:
    return df.select("id", quarter_key().alias(PERIOD)).distinct()
