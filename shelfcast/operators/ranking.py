"""Ranks, exact quantiles and latest rows within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import interpolate, sorted_quantile
from shelfcast.sources.scratch import checkpoint

GROUP_LIMIT_KEY = "spark.shelfcast.inMemoryGroupValues"
DEFAULT_GROUP_LIMIT = 200_000

# Maps each output column name to a function that computes the quantile level from the group size.
QuantileLevels = Mapping[str, Callable[[Column], Column | float]]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation drops older rows before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_col: str, weight: str | None = None
) -> DataFrame:
    """Add ``before`` (total weight of the group's preceding rows) and ``group_size`` (total group weight).

    ``order_col`` must be unique within a group; the default weight is 1. A window over the whole group
    would sort it in a single task. Instead, rows are range-partitioned, each range is ranked
    independently, and only one subtotal per range is combined.
    """
    weight_sum = F.sum(weight or F.lit(1))
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_range", F.struct(*keys, F.spark_partition_id())
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(weight_sum.alias("weight"), F.min(order_col).alias("first"))
        .select(
            "_range",
            (
                F.sum("weight").over(group_window.orderBy("first")) - F.col("weight")
            ).alias("_offset"),
            F.sum("weight").over(group_window).alias("group_size"),
        )
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.join(offsets_df, "_range", "left")
        .withColumn(
            "before", F.col("_offset") + F.zeroifnull(weight_sum.over(preceding_window))
        )
        .drop("_range", "_offset")
    )


def fits_in_memory(spark: SparkSession, max_group_size: int | None) -> bool:
    """Return whether a group of ``max_group_size`` values is small enough to sort as a single array."""
    return (max_group_size or 0) <= int(
        spark.conf.get(GROUP_LIMIT_KEY, str(DEFAULT_GROUP_LIMIT))
    )


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, levels: QuantileLevels
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and exact quantiles of each group's non-null values.

    ``df`` is scanned twice, first to get the group sizes, so it should be cheap to read.
    """
    values_df = df.select(*keys, value.alias("value")).dropna(subset="value")
    max_group_size = values_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    if not fits_in_memory(df.sparkSession, max_group_size):
        return ranked_quantiles(values_df, keys, levels)
    grouped_df = values_df.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.sort_array(F.collect_list("value")).alias("sorted"),
    )
    quantiles = (
        sorted_quantile("sorted", level(F.col("n"))).alias(name)
        for name, level in levels.items()
    )
    return grouped_df.select(*keys, "n", "mean", *quantiles)


def ranked_quantiles(
    values_df: DataFrame, keys: Sequence[str], levels: QuantileLevels
) -> DataFrame:
    """Compute ``group_quantiles`` of the non-null ``value`` column for groups too large for one task."""
    ranked_df = with_rank(
        values_df.groupBy(*keys, "value").count(), keys, "value", weight="count"
    )

    def compute_quantile(level: Callable[[Column], Column | float]) -> Column:
        position = (F.col("n") - 1) * level(F.col("n"))
        lower, upper = (
            F.max(F.when(F.col("before") <= round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return interpolate(lower, upper, position)

    return (
        ranked_df.withColumnRenamed("group_size", "n")
        .groupBy(*keys, "n")
        .agg(
            (F.sum(F.col("value") * F.col("count")) / F.col("n")).alias("mean"),
            *(compute_quantile(level).alias(name) for name, level in levels.items()),
        )
    )
