"""Lag and rolling features. Offsets are row-based, so fill missing days first to get calendar-day offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.history import SCALE_FLOOR
from shelfcast.operators.timeline import HORIZON, oldest_first

LAGS = (7, 14, 21, 28, 35, 42)
WINDOWS = (7, 28, 90)
STATS = ("mean", "std", "max")

_AGGREGATES = {"mean": F.avg, "std": F.stddev_samp, "max": F.max, "min": F.min}
_EXTREMES = {"max": F.greatest, "min": F.least}
_BLOCK_ROWS = 10
_WORD_BITS = 31


def add_lags(
    df: DataFrame, lags: Sequence[int] = LAGS, target: str = "sales"
) -> DataFrame:
    """Add ``lag_<n>``, the target value ``n`` rows earlier in the same series."""
    return df.withColumns(
        {f"lag_{lag}": F.lag(target, lag).over(oldest_first()) for lag in lags}
    )


def reach(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS, shift: int = HORIZON
) -> int:
    """Return the maximum lookback, in rows, of the given lags and rolling windows."""
    return max([*lags, *(shift + window - 1 for window in windows)])


def add_rolling(
    df: DataFrame,
    windows: Sequence[int] = WINDOWS,
    shift: int = HORIZON,
    stats: Sequence[str] = STATS,
    target: str = "sales",
) -> DataFrame:
    """Add ``rolling_<stat>_<w>`` over the ``w`` rows ending ``shift`` rows earlier, ignoring nulls.

    Supported ``stats`` are mean, std (sample standard deviation), max and min.

    Spark recomputes a sliding frame from scratch for every row. Integer targets avoid that: sums are
    exact differences of running totals, and min/max are combined from short blocks. Fractional
    targets would lose precision in running totals, so they use regular sliding frames.
    """
    specs = {
        f"rolling_{stat}_{window}": (stat, window)
        for window in windows
        for stat in stats
    }
    if not specs or dict(df.dtypes)[target] not in ("tinyint", "smallint", "int"):
        return df.withColumns(
            {
                name: _AGGREGATES[stat](target).over(_rolling_window(w, shift))
                for name, (stat, w) in specs.items()
            }
        )

    block_size = min(_BLOCK_ROWS, *windows)
    running_cols = _running_totals(target, shift, with_squares="std" in stats)
    running_cols |= {
        f"_{stat}": _AGGREGATES[stat](target).over(_rolling_window(block_size, shift))
        for stat in _EXTREMES
    }
    # Each lagged column is computed once and shared by all features that use it.
    lag_cols = {}

    def register_lag(name: str, offset: int) -> Column:
        lag_cols[f"{name}_{offset}"] = F.lag(name, offset).over(oldest_first())
        return F.col(f"{name}_{offset}")

    def build_feature(stat: str, window: int) -> Column:
        def sum_over_window(name: str) -> Column:
            return F.col(name) - F.zeroifnull(register_lag(name, window))

        if stat == "mean":
            return F.try_divide(sum_over_window("_sum"), sum_over_window("_count"))
        if stat == "std":
            return _sample_stddev(
                *map(
                    sum_over_window, ("_count", "_sum", "_squares_high", "_squares_low")
                )
            )
        blocks = [
            register_lag(f"_{stat}", min(i, window - block_size))
            for i in range(block_size, window, block_size)
        ]
        return _EXTREMES[stat](f"_{stat}", *blocks) if blocks else F.col(f"_{stat}")

    feature_cols = {
        name: build_feature(stat, window) for name, (stat, window) in specs.items()
    }
    return (
        df.withColumns(running_cols)
        .withColumns(lag_cols)
        .withColumns(feature_cols)
        .drop(*running_cols, *lag_cols)
    )


def _rolling_window(length: int, shift: int) -> WindowSpec:
    return oldest_first().rowsBetween(1 - shift - length, -shift)


def _running_totals(target: str, shift: int, with_squares: bool) -> dict[str, Column]:
    cumulative_window = oldest_first().rowsBetween(Window.unboundedPreceding, -shift)
    totals = {"_count": F.count(target), "_sum": F.sum(target)}
    if with_squares:
        # Sum the high and low words of each square separately to avoid integer overflow.
        square = F.col(target).cast("long") * F.col(target)
        totals["_squares_high"] = F.sum(F.shiftright(square, _WORD_BITS))
        totals["_squares_low"] = F.sum(square.bitwiseAND(2**_WORD_BITS - 1))
    return {name: total.over(cumulative_window) for name, total in totals.items()}


def _sample_stddev(
    count: Column, total: Column, squares_high: Column, squares_low: Column
) -> Column:
    """Compute the sample stddev from exact sums. Only windows with a value over ~46,000 need slower decimal math."""
    sum_squares = squares_high.cast("decimal(20)") * 2**_WORD_BITS + squares_low
    long_numerator = count * squares_low - total * total
    decimal_numerator = count * sum_squares - total.cast("decimal(20)") * total
    numerator = F.when(squares_high == 0, long_numerator.cast("double")).otherwise(
        decimal_numerator.cast("double")
    )
    return F.sqrt(F.try_divide(numerator, count * (count - 1)))


def drop_warm_up(df: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Drop rows where the longest lag is null."""
    return df.dropna(subset=f"lag_{max(lags)}")


def standardize(df: DataFrame, cutoff: Column) -> DataFrame:
    """Add the z-score ``z``, with each series' ``center`` and ``scale`` computed from sales through the cutoff.

    ``z * scale + center`` converts a standardized forecast back to the original units.
    """
    series_window = Window.partitionBy("id")
    train_sales = F.when(F.col("date") <= cutoff, F.col("sales"))
    stats_df = df.withColumns(
        {
            "center": F.zeroifnull(F.avg(train_sales).over(series_window)),
            "scale": F.coalesce(
                F.stddev_pop(train_sales).over(series_window) + SCALE_FLOOR, F.lit(1.0)
            ),
        }
    )
    return stats_df.withColumn("z", (F.col("sales") - F.col("center")) / F.col("scale"))
