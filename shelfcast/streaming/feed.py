"""Shared streaming utilities: the file source, the micro-batch base class, and state tables.

Corrections can arrive years late and must never be dropped, so a watermark could never evict
state. Jobs therefore persist state in tables rather than in executor memory, and each batch
rewrites only the affected period partitions, or a table with a few rows per series.

Spark retries interrupted batches. Writes are idempotent per table and batch label, and each job
writes its deduplication table last. A retried batch therefore computes the same changes and
completes only the missing writes.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.functions.dates import day_bit, day_block
from shelfcast.operators.joins import read_matching_rows
from shelfcast.sources import files
from shelfcast.sources.packing import pack_days, unpack_days
from shelfcast.sources.periods import PeriodTable
from shelfcast.sources.published import StoredTable
from shelfcast.sources.scratch import Workspace, checkpoint
from shelfcast.sources.tables import PER_DAY_COLUMNS


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(df: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Write a DataFrame to a new directory and stream it as a backfill of roughly ``batches`` micro-batches."""
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        folder
    )
    num_files = sum(
        name.endswith(".parquet") for name in files.list_names(spark, folder)
    )
    return read_feed(spark, folder, df.schema, math.ceil(num_files / batches))


class MicroBatchJob(ABC):
    """Base class for jobs that apply micro-batches to tables in ``folder``, which also holds the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Process one micro-batch. Must be idempotent for a given batch label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, running indefinitely if given an interval, else until caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def upsert_running_totals(
    table: StoredTable, deltas_df: DataFrame, batch_label: str
) -> None:
    """Add deltas to a table of running totals, upserting only the affected keys."""
    sums = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in table.key
    ]
    increments_df = checkpoint(deltas_df.groupBy(*table.key).agg(*sums))
    table.upsert(
        increments_df.unionByName(read_matching_rows(table, increments_df))
        .groupBy(*table.key)
        .agg(*sums),
        batch_label,
    )


class SeenDaysBitmap:
    """Deduplication state that tracks the processed days of each series, using one bit per day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "id string, block int, seen bigint"
        self.table = PeriodTable(
            spark,
            path,
            ["id", "block"],
            schema,
            period=lambda: F.shiftright("block", 3),
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return deduplicated rows for unprocessed days, materialized eagerly for reuse across writes.

        Rows are packed into one row per series and block for the join and the checkpoint.
        """
        with_block_df = df.withColumn("block", day_block())
        daily_cols = [name for name in PER_DAY_COLUMNS if name in df.columns]
        with Workspace(df.sparkSession) as workspace:
            packed_df = workspace.advance(
                pack_days(with_block_df, daily_cols, once_per_day=True)
            )
            block_range = packed_df.agg(F.min("block"), F.max("block")).first()
            state_df = self.table.read().filter(F.col("block").between(*block_range))
            joined_df = checkpoint(
                packed_df.join(state_df, self.table.key, "left").fillna(0, ["seen"])
            )
        return unpack_days(joined_df, daily_cols).filter(
            F.col("seen").bitwiseAND(day_bit()) == 0
        )

    def record(self, unseen_df: DataFrame, batch_label: str) -> None:
        """Mark the days returned by ``unseen`` as processed."""
        seen_bitmap = F.bit_or(F.col("seen").bitwiseOR(day_bit())).alias("seen")
        self.table.upsert(
            unseen_df.groupBy(*self.table.key).agg(seen_bitmap), batch_label
        )
