"""Walk-forward folds: train on all data up to and including a cutoff, and test on the following days."""

from __future__ import annotations

import datetime
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import constant_array
from shelfcast.functions.dates import PERIOD, quarter_key
from shelfcast.operators.timeline import HORIZON, collect_distinct_dates

FOLD_COUNT = 3
MIN_TRAIN_DAYS = 365


class Fold(NamedTuple):
    """A single time-based train/test split."""

    number: int
    cutoff: datetime.date
    horizon: int = HORIZON

    @property
    def test_end(self) -> datetime.date:
        return self.cutoff + datetime.timedelta(self.horizon)

    def is_train(self) -> Column:
        """Return a predicate matching rows in the training period."""
        return F.col("date") <= self.cutoff

    def is_test(self) -> Column:
        """Return a predicate matching rows in the test period."""
        return (F.col("date") > self.cutoff) & (F.col("date") <= self.test_end)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training set: rows with non-null sales on or before the cutoff."""
        return (
            _prune_partitions(df, None, self.cutoff)
            .filter(self.is_train())
            .dropna(subset="sales")
        )

    def targets(self, df: DataFrame) -> DataFrame:
        """Return all rows in the test period, adding ``step`` (days since the cutoff)."""
        test_df = _prune_partitions(df, self.cutoff, self.test_end).filter(
            self.is_test()
        )
        return test_df.withColumn("step", F.datediff("date", F.lit(self.cutoff)))

    def days_ahead(self, series: DataFrame) -> DataFrame:
        """Expand one row per series into one row per test day, with ``id``, ``date`` and ``step``."""
        steps = series.select(
            "id", F.explode(F.sequence(F.lit(1), F.lit(self.horizon))).alias("step")
        )
        return steps.select(
            "id", F.date_add(F.lit(self.cutoff), "step").alias("date"), "step"
        )


def _prune_partitions(
    df: DataFrame, start_date: datetime.date | None, end_date: datetime.date
) -> DataFrame:
    """If the data is partitioned by quarter, keep only the partitions that overlap the date range."""
    if PERIOD not in df.columns:
        return df
    df = df.filter(F.col(PERIOD) <= quarter_key(F.lit(end_date)))
    return (
        df.filter(F.col(PERIOD) >= quarter_key(F.lit(start_date))) if start_date else df
    ).drop(PERIOD)


def spread_folds(
    dates: Sequence[datetime.date],
    count: int = FOLD_COUNT,
    horizon: int = HORIZON,
    min_train_days: int = MIN_TRAIN_DAYS,
) -> list[Fold]:
    """Build evenly spaced folds over the sorted, distinct ``dates``, after a minimum training period.

    The spacing does not account for that period, so the last cutoffs are usually out of range and
    fewer than ``count`` folds are returned. Use ``tail_folds`` to get the full number.
    """
    eligible_dates = dates[: max(0, len(dates) - horizon)]
    spacing = max(1, len(eligible_dates) // count)
    cutoffs = eligible_dates[min_train_days - 1 + spacing :: spacing][:count]
    return [
        Fold(number, cutoff, horizon) for number, cutoff in enumerate(cutoffs, start=1)
    ]


def tail_folds(
    dates: Sequence[datetime.date],
    count: int = FOLD_COUNT,
    horizon: int = HORIZON,
    min_train_days: int = 0,
) -> list[Fold]:
    """Build consecutive folds ending on the last of the sorted, distinct ``dates``."""
    folds = (
        Fold(
            number,
            last_date - datetime.timedelta((count - number + 1) * horizon),
            horizon,
        )
        for last_date in dates[-1:]
        for number in range(1, count + 1)
    )
    return [
        fold for fold in folds if bisect_right(dates, fold.cutoff) >= min_train_days
    ]


FOLD_SCHEMES = {"spread": spread_folds, "tail": tail_folds}


def require_folds(folds: Sequence[Fold]) -> Sequence[Fold]:
    """Return ``folds``, raising ``ValueError`` if it is empty."""
    if not folds:
        raise ValueError(
            "No backtest fold exists: the history is too short for its training period and horizon."
        )
    return folds


def final_fold(df: DataFrame, horizon: int = HORIZON) -> Fold:
    """Return the fold that holds out the last ``horizon`` days of the data."""
    return require_folds(tail_folds(collect_distinct_dates(df), 1, horizon))[0]


def _explode_folds(folds: Sequence[Fold]) -> Column:
    records = [
        {"fold": fold.number, "cutoff": fold.cutoff.isoformat()} for fold in folds
    ]
    return F.inline(constant_array(records, "struct<fold: int, cutoff: date>"))


def with_folds(
    df: DataFrame, folds: Sequence[Fold], predicate: Callable[[Fold], Column]
) -> DataFrame:
    """Replicate each row for every fold whose predicate it matches, adding ``fold`` and ``cutoff``.

    Folds are literals in the query plan, which avoids a join and prunes the scan by date.
    """
    in_any_fold = F.lit(False)
    in_assigned_fold = F.lit(False)
    for fold in folds:
        in_any_fold |= predicate(fold)
        in_assigned_fold |= (F.col("fold") == fold.number) & predicate(fold)
    return (
        df.filter(in_any_fold)
        .select("*", _explode_folds(folds))
        .filter(in_assigned_fold)
    )


def fold_sizes(df: DataFrame, schemes: Mapping[str, Sequence[Fold]]) -> DataFrame:
    """Count training rows, test rows and test series per scheme and fold in a single pass."""
    records = [
        {
            "scheme": name,
            "fold": fold.number,
            "cutoff": fold.cutoff.isoformat(),
            "test_end": fold.test_end.isoformat(),
        }
        for name, folds in schemes.items()
        for fold in folds
    ]
    fold_cols = F.inline(
        constant_array(
            records, "struct<scheme: string, fold: int, cutoff: date, test_end: date>"
        )
    )
    group_keys = ["scheme", "fold", "cutoff", "test_end"]
    is_train = F.col("date") <= F.col("cutoff")
    return (
        df.select("*", fold_cols)
        .filter(F.col("date") <= F.col("test_end"))
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("test_rows"),
            F.count_distinct(F.when(~is_train, F.col("id"))).alias("test_series"),
        )
    )


def lag_leakage(df: DataFrame, folds: Sequence[Fold], lags: Sequence[int]) -> DataFrame:
    """Count the test rows whose lag feature leaks post-cutoff sales, per fold and lag.

    Every test row after the first ``lag`` in a series leaks, so row counts are sufficient.
    """
    test_counts = (
        with_folds(df, folds, Fold.is_test)
        .groupBy("fold", "cutoff", "id")
        .count()
        .drop("id")
    )
    # Add a zero count per fold so that folds with no test rows still appear in the report.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        _explode_folds(folds), F.lit(0)
    )
    return (
        test_counts.union(zero_counts)
        .withColumn("lag_rows", F.explode(F.lit(list(lags))))
        .groupBy("fold", "lag_rows", "cutoff")
        .agg(
            F.sum("count").alias("test_rows"),
            F.sum(F.greatest(F.col("count") - F.col("lag_rows"), F.lit(0))).alias(
                "leaking_rows"
            ),
        )
        .withColumn("leak_share", F.try_divide("leaking_rows", "test_rows"))
    )
