"""Incremental refitting of per-series trend and seasonality models, and publishing of their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.seasonal_ridge import SUMS_SCHEMA, SeasonalRidge
from shelfcast.operators.joins import read_matching_rows
from shelfcast.operators.reports import DAY_KEY, PRECEDENCE, latest_reports
from shelfcast.operators.timeline import HORIZON
from shelfcast.sources.periods import PeriodTable
from shelfcast.sources.published import StoredTable
from shelfcast.sources.scratch import checkpoint

_DAYS_SCHEMA = (
    "id string, date date, sales int, reported_at timestamp_ntz, report_id bigint"
)
_FITS_SCHEMA = (
    f"{SUMS_SCHEMA}, n_values bigint, last_date date, coefficients array<double>"
)


class ModelStore:
    """Stores per-series ``fits``, ``forecasts`` and their training data (``days``) under ``path``.

    An update reads the quarters affected by its reports to find the values they replace. It writes to ``changes``
    as a write-ahead log, then applies them to each table exactly once. The next update completes an interrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: SeasonalRidge = SeasonalRidge(),
        horizon: int = HORIZON,
    ):
        self.model, self.horizon = model, horizon
        self.days = PeriodTable(spark, f"{path}/days", DAY_KEY, _DAYS_SCHEMA)
        self.changes = StoredTable(
            spark, f"{path}/changes", schema=f"{_DAYS_SCHEMA}, old_sales int"
        )
        self.fits = StoredTable(spark, f"{path}/fits", ["id"], _FITS_SCHEMA)
        self.forecasts = StoredTable(spark, f"{path}/forecasts")

    def build(self, daily_df: DataFrame) -> None:
        """Overwrite the stored history with ``daily_df`` (one row per series and day) and fit every series."""
        if self.changes.current():
            self.changes.replace(self.changes.read().limit(0))
        days_df = self.days.replace(
            daily_df.withColumns(dict.fromkeys(PRECEDENCE, F.lit(None)))
        )
        self.fits.replace(
            self.model.solved(
                self.model.sums(
                    days_df.select(*DAY_KEY, "sales", F.lit(1).alias("sign"))
                )
            )
        )

    def update(self, reports_df: DataFrame) -> None:
        """Upsert the highest-precedence report per series and day, and refit the affected series.

        Null sales retract a day's value. Updates are idempotent and independent of arrival order.
        """
        if not self.fits.current():
            raise FileNotFoundError(
                f"There are no fits at {self.fits.path}. Build them before updating."
            )
        self._apply_changes()
        latest_df = checkpoint(
            latest_reports(reports_df.select(*DAY_KEY, "sales", *PRECEDENCE))
        )
        existing_df = read_matching_rows(self.days, latest_df).select(
            *DAY_KEY,
            F.col("sales").alias("old_sales"),
            F.struct(*PRECEDENCE).alias("old_rank"),
        )
        takes_precedence = F.isnull("old_rank") | (
            F.struct(*PRECEDENCE) > F.col("old_rank")
        )
        next_version = 1 + max(
            (version.number for version in self.changes.current()), default=0
        )
        self.changes.replace(
            latest_df.join(existing_df, DAY_KEY, "left").filter(takes_precedence),
            f"update{next_version}",
        )
        self._apply_changes()

    def _apply_changes(self) -> None:
        for label in (
            version.label for version in self.changes.current() if version.label
        ):
            if not self.days.has(label):
                changes_df = self.changes.read()
                signed_df = changes_df.selectExpr(
                    *DAY_KEY, "stack(2, sales, 1, old_sales, -1) AS (sales, sign)"
                )
                delta_df = checkpoint(self.model.sums(signed_df))
                self.fits.upsert(
                    self.model.solved(
                        self.model.added(
                            delta_df, read_matching_rows(self.fits, delta_df)
                        )
                    ),
                    label,
                )
                self.days.upsert(changes_df, label)

    def publish_forecasts(self) -> DataFrame:
        """Write and return forecasts for the ``horizon`` days after each non-empty series' last observation."""
        future_date = F.explode(
            F.sequence(
                F.date_add("last_date", 1), F.date_add("last_date", self.horizon)
            )
        )
        future_df = (
            self.fits.read().filter("n_values > 0").withColumn("date", future_date)
        )
        return self.forecasts.replace(
            future_df.select("id", "date", "n_values", self.model.prediction())
        )
