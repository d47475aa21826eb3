"""Mitigate data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import task_count

SLICES_PER_TASK = 4
SMALLEST_SLICE = 128


def group_size() -> Column:
    """Return a row count aggregate aliased to ``size``, the column that ``HotKeys`` expects."""
    return F.count("*").alias("size")


class HotKeys:
    """Keys with more than a quarter of the average rows per task, and the number of salt buckets for each.

    There are at most ``SLICES_PER_TASK`` hot keys per task, so they are always safe to broadcast.
    ``key_counts`` must contain the non-null ``key`` columns and the ``size`` of each group.
    """

    def __init__(self, key_counts: DataFrame, key: Sequence[str]):
        self.key = list(key)
        key_hash = F.xxhash64(*key)
        total_rows, top_key_hash = key_counts.agg(
            F.zeroifnull(F.sum("size")), F.max_by(key_hash, "size")
        ).first()
        bucket_size = max(
            SMALLEST_SLICE,
            total_rows / (SLICES_PER_TASK * task_count(key_counts.sparkSession)),
        )
        # Always include the most frequent key, even with one bucket, so the plan is the same with and without skew.
        hot_keys = key_counts.filter(
            (F.col("size") > bucket_size) | (key_hash == top_key_hash)
        )
        self._slices = F.broadcast(
            hot_keys.select(*key, F.ceil(F.col("size") / bucket_size).alias("slices"))
        )

    @classmethod
    def counted(cls, rows: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per key. ``rows`` should be cheap to rescan."""
        return cls(rows.groupBy(*key).agg(group_size()), key)

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add ``salt``: a 1-based bucket hashed from the non-key columns for hot keys, and 0 for all other keys."""
        non_key_cols = [name for name in rows.columns if name not in self.key]
        salt = F.when(F.col("slices").isNull(), 0).otherwise(
            F.pmod(F.xxhash64(*non_key_cols), "slices") + 1
        )
        return (
            rows.join(self._slices, self.key, "left")
            .withColumn("salt", salt)
            .drop("slices")
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted join to ``lookup`` (one row per key), replicating its hot-key rows to every salt bucket."""
        salts = F.coalesce(F.sequence(F.lit(1), "slices"), F.array(F.lit(0)))
        replicated = (
            lookup.join(self._slices, self.key, "left")
            .withColumn("salt", F.explode(salts))
            .drop("slices")
        )
        return self.salted(rows).join(replicated, [*self.key, "salt"], how).drop("salt")


def join_back(rows: DataFrame, summary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join group aggregates back onto ``rows``. ``summary`` must be materialized and include ``group_size()``."""
    return HotKeys(summary, key).join(rows, summary)
