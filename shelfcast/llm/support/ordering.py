"""Assign globally ordered row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.support.skew import group_size
from shelfcast.sources.scratch import Workspace


def with_ordered_id(
    workspace: Workspace,
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add increasing, non-consecutive ids starting at 0, and stage the result in at most ``tasks`` files.

    Ids follow ``order_by``, which must have no ties.
    """
    df = df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    return workspace.stage(df.coalesce(tasks) if tasks else df)


def assign_ordered_key_ids(
    workspace: Workspace,
    df: DataFrame,
    key: Sequence[str],
    at_least: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Return the row count (``size``) and an order-preserving id (``name``) per key with ``at_least`` rows or more."""
    return with_ordered_id(
        workspace,
        df.groupBy(*key).agg(group_size()).filter(F.col("size") >= at_least),
        key,
        "name",
        tasks,
    )


def with_position(
    workspace: Workspace,
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``position``: the count, or total ``weight``, of the preceding rows. ``order_by`` must have no ties.

    Running totals are computed within each range partition, so only the per-partition totals go to a single task.
    """
    weight = F.lit(1) if weight is None else weight
    partitioned = workspace.stage(
        df.repartitionByRange(*order_by).withColumn("range_id", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range_id").agg(F.sum(weight).alias("total"))
    offsets = totals.select(
        "range_id",
        (F.sum("total").over(Window.orderBy("range_id")) - F.col("total")).alias(
            "base"
        ),
    )
    preceding_window = (
        Window.partitionBy("range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = F.col("base") + F.zeroifnull(F.sum(weight).over(preceding_window))
    return partitioned.join(F.broadcast(offsets), "range_id").select(
        *df.columns, position.alias("position")
    )
