"""Aggregation of forecast sample paths into daily quantiles and prediction intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, sorted_quantile
from shelfcast.functions.numeric import finite_or_null, floor_at_zero, snap_to_zero
from shelfcast.operators.ranking import fits_in_memory, ranked_quantiles

QUANTILES = {"median": 0.5, "q10": 0.1, "q90": 0.9}
SUMMARY_COLUMNS = ("mean", *QUANTILES)
_FORECAST_KEY = ["id", "cutoff"]


def summarize_draws(sorted_samples_col: str) -> dict[str, Column]:
    """Return the mean, median, and 10% and 90% quantiles of a sample array sorted in ascending order."""
    quantiles = {
        name: sorted_quantile(sorted_samples_col, level)
        for name, level in QUANTILES.items()
    }
    return {"mean": array_mean(sorted_samples_col), **quantiles}


def quantile_band() -> dict[str, Column]:
    """Return a summary's median as ``forecast`` with its 80% prediction interval, all floored at 0."""
    return {
        "forecast": floor_at_zero("median"),
        "lower": floor_at_zero("q10"),
        "upper": floor_at_zero("q90"),
    }


def summarize_paths(paths_df: DataFrame) -> DataFrame:
    """Summarize each series, cutoff and step that has a finite sample. Duplicate paths count once.

    Paths are shuffled as whole arrays and transposed per forecast. If any forecast has too many
    samples to fit in memory, all samples are ranked with a distributed sort instead.
    """
    max_paths = F.least(
        F.count("*"), F.max("sample_no").cast("long") - F.min("sample_no") + 1
    )
    sizes_df = paths_df.groupBy(*_FORECAST_KEY).agg(
        (max_paths * F.max(F.array_size("units"))).alias("draws")
    )
    max_size = sizes_df.agg(F.max("draws")).first()[0]
    df = paths_df.filter(F.array_size("units") > 0)
    steps_df = (
        _summarize_by_transpose(df)
        if fits_in_memory(paths_df.sparkSession, max_size)
        else _summarize_by_rank(df)
    )
    step = F.col("place") + 1
    return steps_df.select(
        *_FORECAST_KEY,
        step.alias("step"),
        F.date_add("cutoff", step).alias("date"),
        F.col("n").cast("int").alias("n_samples"),
        *(snap_to_zero(name, 1e-12).alias(name) for name in SUMMARY_COLUMNS),
    )


def _summarize_by_transpose(df: DataFrame) -> DataFrame:
    forecasts_df = df.groupBy(*_FORECAST_KEY).agg(
        F.collect_set(F.struct("sample_no", "units")).units.alias("paths")
    )
    max_length = F.array_max(F.transform("paths", lambda units: F.array_size(units)))

    def get_sorted_samples(pos: Column) -> Column:
        return F.sort_array(
            F.array_compact(
                F.transform("paths", lambda units: finite_or_null(F.get(units, pos)))
            )
        )

    samples_by_step = F.transform(
        F.sequence(F.lit(0), max_length - 1), get_sorted_samples
    )
    return (
        forecasts_df.select(
            *_FORECAST_KEY, F.posexplode(samples_by_step).alias("place", "draws")
        )
        .withColumns({"n": F.array_size("draws"), **summarize_draws("draws")})
        .filter(F.col("n") > 0)
    )


def _summarize_by_rank(df: DataFrame) -> DataFrame:
    samples_df = df.distinct().select(
        *_FORECAST_KEY, F.posexplode("units").alias("place", "value")
    )
    levels = {name: lambda _, level=level: level for name, level in QUANTILES.items()}
    return ranked_quantiles(
        samples_df.filter(finite_or_null("value").isNotNull()),
        [*_FORECAST_KEY, "place"],
        levels,
    )
