"""Weekday totals: fixed-size, mergeable summary statistics used to forecast a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.dates import DAY_NAMES
from shelfcast.functions.intervals import interval_bounds
from shelfcast.functions.numeric import coalesce_non_negative
from shelfcast.operators.timeline import HORIZON

TOTALS_SCHEMA = "id string, counts array<bigint>, sums array<double>, scatter double, last_date date"


def weekday_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each series into sales ``counts`` and ``sums`` by weekday (Monday to Sunday), the sum
    of squared deviations from the overall mean (``scatter``), and its ``last_date``.
    """
    day_sales = [F.when(F.col("weekday") == day, F.col("sales")) for day in range(7)]
    return (
        df.withColumn("weekday", F.weekday("date"))
        .groupBy(*by, "id")
        .agg(
            F.array(*map(F.count, day_sales)).alias("counts"),
            F.array(
                *(F.zeroifnull(F.sum(sales)).cast("double") for sales in day_sales)
            ).alias("sums"),
            (
                F.var_pop("sales")
                * F.count("sales")
                * (F.min("sales") < F.max("sales")).cast("int")
            ).alias("scatter"),
            F.max("date").alias("last_date"),
        )
    )


def merge_totals(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Merge the totals of each series in ``new_df`` with those in ``old_df``. Their dates must not overlap."""
    n_new, n_old = (array_sum(f"{side}.counts") for side in ("new", "old"))
    mean_delta = array_sum("new.sums") / n_new - array_sum("old.sums") / n_old
    scatter_increment = F.col("old.scatter") + mean_delta**2 * n_new * n_old / (
        n_new + n_old
    )

    def add_arrays(name: str) -> Column:
        return F.coalesce(
            F.zip_with(f"new.{name}", f"old.{name}", lambda a, b: a + b), f"new.{name}"
        ).alias(name)

    return (
        new_df.alias("new")
        .join(old_df.alias("old"), "id", "left")
        .select(
            "id",
            add_arrays("counts"),
            add_arrays("sums"),
            (F.col("new.scatter") + F.zeroifnull(scatter_increment)).alias("scatter"),
            F.greatest("new.last_date", "old.last_date").alias("last_date"),
        )
    )


def weekday_mean() -> Column:
    """Compute the mean for ``date``'s weekday from totals, falling back to the overall mean, floored at 0."""
    weekday = F.weekday("date")
    return coalesce_non_negative(
        F.try_divide(F.get("sums", weekday), F.get("counts", weekday)),
        F.try_divide(array_sum("sums"), array_sum("counts")),
    )


def compute_weekday_band(dated_totals_df: DataFrame) -> DataFrame:
    """Replace the totals for each ``date`` with a ``forecast`` and a one-standard-deviation interval."""
    stddev = F.sqrt(F.try_divide("scatter", array_sum("counts") - 1))
    band_df = dated_totals_df.withColumn("forecast", weekday_mean()).withColumns(
        interval_bounds("forecast", stddev)
    )
    return band_df.drop("counts", "sums", "scatter", "last_date")


def forecast_from_weekday_totals(
    totals_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Apply ``compute_weekday_band`` to the ``horizon`` days after each series' last date."""
    steps_df = totals_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return compute_weekday_band(
        steps_df.withColumn("date", F.date_add("last_date", "step")).drop("step")
    )


def compute_weekday_means(totals_df: DataFrame) -> DataFrame:
    """Return seven rows per series, with the observation count and mean sales for each weekday."""
    return totals_df.select(
        "id", "sums", F.posexplode_outer("counts").alias("dayofweek", "n_days")
    ).select(
        "id",
        "dayofweek",
        F.get(F.lit(list(DAY_NAMES)), "dayofweek").alias("day_name"),
        "n_days",
        F.try_divide(F.get("sums", "dayofweek"), "n_days").alias("mean_sales"),
    )
