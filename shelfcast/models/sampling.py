"""Forecasters that sample future paths instead of fitting a model to each series."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, filter_by_label
from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.models.base import HistoryForecaster
from shelfcast.operators.history import n_values
from shelfcast.operators.paths import summarize_draws, quantile_band


class SamplingForecaster(HistoryForecaster):
    """Uses the sample mean or median as the ``point`` forecast and sample quantiles as the prediction interval."""

    min_values = 14
    point = "mean"

    @abstractmethod
    def draw(
        self, history: DataFrame, targets: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Add ``samples`` (null if the series is too short) and ``series_mean`` to each target row."""

    def summarize(
        self, history: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``samples`` and their mean, median, q10 and q90. The statistics fall back to the series mean."""
        samples_df = self.draw(history, targets, by).withColumn(
            "_sorted", F.sort_array("samples")
        )
        summary_cols = (
            F.coalesce(stat, "series_mean").alias(name)
            for name, stat in summarize_draws("_sorted").items()
        )
        return samples_df.select(*targets.columns, "samples", *summary_cols)

    def forecast_history(
        self, history: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        return self.summarize(history, targets, by).select(
            *targets.columns, coalesce_non_negative(self.point).alias("prediction")
        )

    def forecast_band(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the median as ``forecast`` and the 10% and 90% quantiles as ``lower`` and ``upper``."""
        band_cols = quantile_band()
        return (
            self.summarize(history, targets)
            .withColumns(band_cols)
            .select(*targets.columns, *band_cols)
        )


@dataclass(frozen=True)
class ResampledPaths(SamplingForecaster):
    """Samples each day, with replacement, from the series' historical sales on the same weekday.

    Samples are selected by hashing the seed, series, date and path, so results are deterministic
    regardless of partitioning or task retries.
    """

    paths: int = 20
    seed: int = 42
    point: str = "mean"

    def draw(
        self, history: DataFrame, targets: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        def filter_by_weekday(weekday: Column) -> Column:
            return filter_by_label(
                "values", "days", lambda day: F.pmod(day, F.lit(7)) == weekday
            )

        def fall_back_to_all_values(pool: Column) -> Column:
            return F.when(F.array_size(pool) > 0, pool).otherwise(F.col("values"))

        def sample_from_pool(path: Column) -> Column:
            return F.get(
                "_pool",
                F.pmod(F.xxhash64("_seed", path), F.array_size("_pool")).cast("int"),
            )

        weekday_pools = F.transform(
            F.transform(F.sequence(F.lit(0), F.lit(6)), filter_by_weekday),
            fall_back_to_all_values,
        )
        series_df = history.select(
            *by,
            "id",
            F.when(n_values() >= self.min_values, weekday_pools).alias("_pools"),
            array_mean("values").alias("series_mean"),
        )
        seeded_df = targets.withColumn(
            "_seed", F.xxhash64(F.lit(self.seed), "id", "date")
        )
        samples = F.when(
            F.isnotnull("_pool"),
            F.transform(F.sequence(F.lit(1), F.lit(self.paths)), sample_from_pool),
        )
        return (
            seeded_df.join(series_df.hint("merge"), [*by, "id"], "left")
            .withColumn("_pool", F.get("_pools", F.pmod(F.unix_date("date"), F.lit(7))))
            .select(*targets.columns, samples.alias("samples"), "series_mean")
        )
