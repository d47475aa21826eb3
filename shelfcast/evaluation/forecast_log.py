"""Join logged forecasts to actual sales."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.models.base import align_forecasts
from shelfcast.operators.joins import materialize_lookup
from shelfcast.operators.timeline import HORIZON
from shelfcast.sources.tables import (
    Tables,
    deduplicate_daily_sales,
    deduplicate_forecasts,
)


@dataclass(frozen=True)
class ForecastLog:
    """Forecasts by ``model``, ``fold`` and ``cutoff``, along with daily sales. Both may contain duplicates."""

    log: DataFrame
    daily: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> ForecastLog:
        """Create an instance from the forecast log and daily sales in ``tables``."""
        return cls(tables.forecast_log(), tables.raw_daily())

    @cached_property
    def _extent(self) -> Row:
        aggs = {"first": F.min, "last": F.max}
        columns = ("date", "cutoff", "fold")
        return self.log.agg(
            *(
                aggs[bound](name).alias(f"{bound}_{name}")
                for name in columns
                for bound in aggs
            )
        ).first()

    def _date(self, name: str) -> Column:
        return F.lit(self._extent[name]).cast("date")

    def is_latest_fold(self) -> Column:
        """Return a predicate matching the log's highest-numbered fold, which is held out for testing."""
        return F.col("fold") == F.lit(self._extent.last_fold)

    def actuals(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated, non-null sales in the log's date range. Other history is pruned at scan time."""
        in_period = F.col("date").between(
            self._date("first_date"), self._date("last_date")
        )
        return deduplicate_daily_sales(
            self.daily.filter(in_period).dropna(subset="sales"), *extra_cols
        )

    def pairs(self, *extra_cols: str) -> DataFrame:
        """Inner join finite forecasts to actuals, adding ``sales`` and ``extra_cols``."""
        return deduplicate_forecasts(self.log).join(
            self.actuals(*extra_cols), ["id", "date"]
        )

    def with_actuals(self) -> DataFrame:
        """Left join finite forecasts to actuals, leaving ``sales`` null where there is no match."""
        return deduplicate_forecasts(self.log).join(
            self.actuals(), ["id", "date"], "left"
        )

    def aligned(self, horizon: int = HORIZON) -> DataFrame:
        """Return all test rows for each model and fold, filling missing predictions with 0."""
        in_period = F.col("date").between(
            self._date("first_cutoff"), F.date_add(self._date("last_cutoff"), horizon)
        )
        test_days = (
            self.log.groupBy("model", "fold")
            .agg(F.max("cutoff").alias("cutoff"))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select("model", "fold", F.date_add("cutoff", "step").alias("date"))
        )
        join_keys = ["model", "fold", "id", "date"]
        targets = deduplicate_daily_sales(self.daily.filter(in_period)).join(
            materialize_lookup(test_days), "date"
        )
        forecasts = self.log.groupBy(*join_keys).agg(
            F.max("prediction").alias("prediction")
        )
        return align_forecasts(
            targets.select(*join_keys, "sales"), forecasts, join_keys
        )
