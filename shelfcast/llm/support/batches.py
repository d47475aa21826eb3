"""Apply Python functions to Arrow batches with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import register_pickle_by_value

Built = TypeVar("Built")

SLICE_BYTES = 2**20


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices by size. A slice may exceed ``limit``, but by less than its last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def _sizes(column: pa.Array) -> np.ndarray:
    return (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )(column).to_numpy()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows to produce the columns of ``schema``.

    Each slice contains about ``slice_bytes`` of ``text_col``, which must be non-null. Slices are never empty,
    and rows are never split.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(_sizes(batch[text_col]), slice_bytes):
                if columns := list(func(batch[row_slice])):
                    yield pa.record_batch(columns, schema=arrow_schema)

    register_pickle_by_value()
    return df.mapInArrow(process_batches, spark_schema)


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Flat-map each row to zero or more rows of ``schema``, passing its columns to ``func`` as keyword arguments.

    Structs are passed as tuples, and null arrays as empty lists.
    """

    def process_batch(batch: pa.RecordBatch) -> list[list]:
        names = batch.column_names
        results = (
            out
            for row in zip(*map(_to_python_values, batch.columns))
            for out in func(**dict(zip(names, row)))
        )
        return [list(column) for column in zip(*results)]

    return map_slices(df, process_batch, schema, text_col)


def _to_python_values(column: pa.Array) -> list:
    """Convert a column to Python values in bulk. Much faster than ``to_pylist`` for nested columns."""
    if pa.types.is_list(column.type):
        items = _to_python_values(column.flatten())
        offsets = counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return [items[start:end] for start, end in pairwise(offsets.tolist())]
    if pa.types.is_struct(column.type):
        return list(zip(*map(_to_python_values, column.flatten())))
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast plain-data ``args`` and return a getter that lazily builds ``factory(*args)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]
