"""Packed histories: one row per series, with its non-null sales stored in arrays.

``days`` (since the Unix epoch) and ``values`` are sorted by date. A series has at most one value per
day, so row size is bounded by the date range: about 3 KB per year. Once packed, holdouts, context
windows and training examples are array slices that need no further shuffle.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_stddev, array_mean
from shelfcast.operators.timeline import HORIZON
from shelfcast.sources.packing import pack_days

# Epsilon added to a series' standard deviation, so that constant series can be standardized.
SCALE_FLOOR = 1e-8
# Lags used by one-step models, and the minimum number of training examples needed to fit one.
STEP_LAGS = (1, 7, 14, 28)
MIN_EXAMPLES = 15


def pack_history(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pack daily rows into arrays in one shuffle, deduplicating beforehand. Null sales are excluded."""
    day = F.when(F.isnotnull("sales"), F.unix_date("date"))
    packed_df = pack_days(
        df.select(*by, "id", day.alias("days"), F.col("sales").alias("values")),
        ["days", "values"],
    )
    # A series' rows with null sales collapse into a single leading element, which is skipped.
    start = 1 + F.isnull(F.get("values", 0)).cast("int")
    return packed_df.withColumns(
        {name: F.slice(name, start, n_values()) for name in ("days", "values")}
    )


def n_values() -> Column:
    """Return the number of values in a history."""
    return F.array_size("values")


def _date_at(pos: Column) -> Column:
    return F.date_from_unix_date(F.get("days", pos))


def last_date() -> Column:
    """Return the date of a history's latest value, or null if it is empty."""
    return _date_at(n_values() - 1)


def unpack_history(history_df: DataFrame) -> DataFrame:
    """Explode packed histories into one row per series and day."""
    exploded_df = history_df.select("*", F.posexplode("values").alias("place", "sales"))
    return exploded_df.withColumn("date", _date_at(F.col("place"))).drop(
        "days", "values", "place"
    )


def split_holdout(
    history_df: DataFrame, holdout_size: Column
) -> tuple[DataFrame, DataFrame]:
    """Hold out the last ``holdout_size`` values of each series.

    Returns the training history, and the holdout rows as ``id``, ``date``, ``step``, ``sales``.
    """
    train_size = F.greatest(n_values() - holdout_size, F.lit(0)).cast("int")
    train_df = history_df.withColumns(
        {name: F.slice(name, 1, train_size) for name in ("days", "values")}
    )
    tail_df = history_df.withColumns(
        {name: F.slice(name, train_size + 1, n_values()) for name in ("days", "values")}
    )
    holdout_df = tail_df.select(
        "id", "days", F.posexplode("values").alias("place", "sales")
    ).select(
        "id",
        _date_at(F.col("place")).alias("date"),
        (F.col("place") + 1).alias("step"),
        "sales",
    )
    return train_df, holdout_df


def truncate_history(history_df: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Truncate histories at ``cutoff`` (inclusive), dropping series with no values by that date."""
    n_observed = F.array_size(
        F.filter("days", lambda day: day <= F.unix_date(F.lit(cutoff)))
    )
    return split_holdout(
        history_df.filter(_date_at(F.lit(0)) <= cutoff), n_values() - n_observed
    )[0]


def build_future_dates(history_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return ``id``, ``date`` and ``step`` for the ``horizon`` days after each series' latest value."""
    return (
        history_df.filter(n_values() > 0)
        .select("id", last_date().alias("last_date"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select("id", F.date_add("last_date", "step").alias("date"), "step")
    )


def build_context_windows(history_df: DataFrame, length: int = 28) -> DataFrame:
    """Return each series' last ``length`` values (null if it has fewer) and its mean as a fallback."""
    return history_df.select(
        "id",
        n_values().cast("long").alias("n_values"),
        last_date().alias("last_date"),
        F.when(n_values() >= length, F.slice("values", -length, length)).alias(
            "context"
        ),
        F.zeroifnull(array_mean("values")).alias("fallback"),
    )


def _explode_positions(history_df: DataFrame, n_before: int, n_after: int) -> DataFrame:
    """Emit one row per array index (``place``) with at least ``n_before`` values before it and ``n_after`` after."""
    eligible_df = history_df.filter(n_values() > n_before + n_after)
    return eligible_df.withColumn(
        "place", F.explode(F.sequence(F.lit(n_before), n_values() - n_after - 1))
    )


def build_sliding_windows(
    history_df: DataFrame, length: int = 28, horizon: int = HORIZON
) -> DataFrame:
    """Build sliding windows of ``length`` inputs ``x`` and ``horizon`` targets ``y``, with scaling parameters."""
    stats_df = history_df.withColumns(
        {"center": array_mean("values"), "scale": array_stddev("values") + SCALE_FLOOR}
    )
    pos = F.col("place")
    return _explode_positions(stats_df, length - 1, horizon).select(
        "id",
        _date_at(pos).alias("end_date"),
        F.slice("values", pos - length + 2, length).alias("x"),
        F.slice("values", pos + 2, horizon).alias("y"),
        "center",
        "scale",
    )


def build_lagged_examples(history_df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Build a training example with ``lag_<n>`` columns for each value that has all the given lags."""
    pos = F.col("place")
    return _explode_positions(history_df, max(lags), 0).select(
        "id",
        _date_at(pos).alias("date"),
        F.get("values", pos).alias("sales"),
        *(F.get("values", pos - lag).alias(f"lag_{lag}") for lag in lags),
    )
