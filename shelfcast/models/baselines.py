"""Baseline forecasters built from simple aggregates. Any trained model should outperform them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.models.base import GroupedForecaster
from shelfcast.operators.history import unpack_history
from shelfcast.operators.joins import materialize_lookup
from shelfcast.operators.weekdays import (
    compute_weekday_band,
    weekday_mean,
    weekday_totals,
)


def _predict(
    targets: DataFrame,
    aggregates: DataFrame,
    join_keys: Sequence[str],
    prediction: Column,
) -> DataFrame:
    return targets.join(aggregates, list(join_keys), "left").select(
        *targets.columns, prediction.alias("prediction")
    )


class GlobalMean(GroupedForecaster):
    """Predicts the mean training sales across all series."""

    def forecast(
        self, train: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        means = train.groupBy(*by).agg(F.avg("sales").alias("_mean"))
        if not by:
            return targets.withColumn(
                "prediction", coalesce_non_negative(means.scalar())
            )
        return _predict(
            targets, materialize_lookup(means), by, coalesce_non_negative("_mean")
        )


class SeriesMean(GroupedForecaster):
    """Predicts each series' mean training sales."""

    def forecast(
        self, train: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        means = train.groupBy(*by, "id").agg(F.avg("sales").alias("_mean"))
        return _predict(targets, means, [*by, "id"], coalesce_non_negative("_mean"))


class WeeklyNaive(GroupedForecaster):
    """Predicts each series' latest sales on the same weekday, falling back to its mean."""

    def forecast(
        self, train: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        latest_sales = (
            F.max_by("sales", F.when(F.col("_weekday") == day, F.col("date")))
            for day in range(7)
        )
        weekday_sales = (
            train.withColumn("_weekday", F.weekday("date"))
            .groupBy(*by, "id")
            .agg(F.array(*latest_sales).alias("_week"), F.avg("sales").alias("_mean"))
        )
        return _predict(
            targets,
            weekday_sales,
            [*by, "id"],
            coalesce_non_negative(F.get("_week", F.weekday("date")), "_mean"),
        )


class WeekdayMean(GroupedForecaster):
    """Predicts each series' mean sales on the same weekday, falling back to its overall mean."""

    def forecast(
        self, train: DataFrame, targets: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        return _predict(targets, weekday_totals(train, by), [*by, "id"], weekday_mean())

    def forecast_band(self, history: DataFrame, targets: DataFrame) -> DataFrame:
        """Forecast with ``lower`` and ``upper`` bounds at one standard deviation of the series."""
        return compute_weekday_band(
            targets.join(weekday_totals(unpack_history(history)), "id", "left")
        )
