"""Streaming jobs that consume the stores' daily sales reports and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean
from shelfcast.operators.joins import read_matching_rows
from shelfcast.operators.reports import PRECEDENCE, latest_reports
from shelfcast.operators.rolling import LAGS, WINDOWS, reach
from shelfcast.operators.timeline import HORIZON
from shelfcast.plans.intake import report_changes, sales_table
from shelfcast.sources.periods import PeriodTable
from shelfcast.sources.published import StoredTable
from shelfcast.sources.scratch import checkpoint
from shelfcast.streaming.feed import MicroBatchJob, upsert_running_totals


class StandingReports(MicroBatchJob):
    """Maintains the latest report for each series and day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.standing = sales_table(spark, folder)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        self.standing.upsert(report_changes(batch_df, self.standing), batch_label)

    def result(self) -> DataFrame:
        return self.standing.read()


class StoreDailyUnits(MicroBatchJob):
    """Maintains daily unit totals per store. A correction retracts the previous report's contribution."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.standing = sales_table(spark, folder)
        self.totals = PeriodTable(
            spark,
            f"{folder}/store_units",
            key=["store_id", "date"],
            schema="store_id string, date date, n_series bigint, n_uncounted bigint, units bigint",
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        changes_df = checkpoint(report_changes(batch_df, self.standing))
        additions_df = changes_df.select(
            "store_id", "date", "sales", F.lit(1).alias("sign")
        )
        retractions_df = changes_df.dropna(subset="replaces").select(
            "replaces.store_id", "date", "replaces.sales", F.lit(-1)
        )
        sign = F.col("sign").cast("long")
        deltas_df = additions_df.union(retractions_df).select(
            "store_id",
            "date",
            sign.alias("n_series"),
            (sign * F.isnull("sales").cast("int")).alias("n_uncounted"),
            (sign * F.zeroifnull("sales")).alias("units"),
        )
        upsert_running_totals(self.totals, deltas_df, batch_label)
        self.standing.upsert(changes_df, batch_label)

    def result(self) -> DataFrame:
        return self.totals.read().filter(F.col("n_series") > 0)


class NextDayFeatures(MicroBatchJob):
    """Maintains lag and rolling mean features for the next day of each series.

    The features depend only on a series' latest rows. Rows are never deleted, so older ones are never
    needed again. The state is therefore just that ``tail``, newest first, and batches never scan the history.
    The daily ``history``, which may contain duplicates, is read once to initialize the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_df: DataFrame,
        lags: tuple[int, ...] = LAGS,
        windows: tuple[int, ...] = WINDOWS,
        shift: int = HORIZON,
    ):
        super().__init__(spark, folder)
        self.lags = lags
        self.windows = windows
        self.shift = shift
        self.length = reach(lags, windows, shift)
        self.features = StoredTable(spark, f"{folder}/next_day_features", key=["id"])
        if not self.features.current():
            self._start_from(history_df)

    def _start_from(self, history_df: DataFrame) -> None:
        recent_days = F.slice(
            F.sort_array(F.collect_set(F.struct("date", "sales")), asc=False),
            1,
            self.length,
        )
        entries = F.transform(
            recent_days,
            lambda day: F.struct(day.date, F.lit(None), F.lit(None), day.sales),
        )
        tail = entries.cast(
            "array<struct<date: date, reported_at: timestamp_ntz, report_id: bigint, sales: int>>"
        )
        self.features.replace(
            self._with_features(history_df.groupBy("id").agg(tail.alias("tail")))
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        latest_df = checkpoint(
            latest_reports(batch_df.select("id", "date", *PRECEDENCE, "sales"))
        )
        incoming_df = latest_df.groupBy("id").agg(
            F.collect_list(F.struct("date", *PRECEDENCE, "sales")).alias("arrived")
        )
        # Sort descending so that each day's latest report comes first and its historical row last.
        entries = F.sort_array(
            F.coalesce(F.concat("arrived", "tail"), "arrived"), asc=False
        )

        def is_first_for_date(entry: Column, index: Column) -> Column:
            return ~entry.date.eqNullSafe(F.get("entries", index - 1).date)

        tails_df = (
            incoming_df.join(
                read_matching_rows(self.features, latest_df).select("id", "tail"),
                "id",
                "left",
            )
            .withColumn("entries", entries)
            .select(
                "id",
                F.slice(F.filter("entries", is_first_for_date), 1, self.length).alias(
                    "tail"
                ),
            )
        )
        self.features.upsert(self._with_features(tails_df), batch_label)

    def _with_features(self, tails_df: DataFrame) -> DataFrame:
        sales = F.col("tail.sales")
        return tails_df.select(
            "id",
            F.date_add(F.get("tail", 0).date, 1).alias("next_date"),
            *(F.get(sales, lag - 1).alias(f"lag_{lag}") for lag in self.lags),
            *(
                array_mean(F.array_compact(F.slice(sales, self.shift, window))).alias(
                    f"rolling_mean_{window}"
                )
                for window in self.windows
            ),
            "tail",
        )

    def result(self) -> DataFrame:
        return self.features.read().drop("tail")
