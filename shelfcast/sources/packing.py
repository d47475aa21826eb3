"""Pack daily rows into one row per series, with an array for each column that varies by day.

Identifiers are much larger than the daily values. With ``collect_set``, Spark would sort full rows by them and spill.
Instead, each task dictionary-encodes its series and sorts only the codes; Spark shuffles and merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfcast.session import register_pickle_by_value

# To bound memory, a task encodes about CHUNK_ROWS rows at a time and emits partial results every PART_CHUNKS chunks.
CHUNK_ROWS, PART_CHUNKS = 400_000, 12
_SERIES_AT_ONCE = 1000


def pack_days(
    df: DataFrame, daily_cols: Sequence[str], once_per_day: bool = False
) -> DataFrame:
    """Collect the distinct ``daily_cols`` entries into parallel arrays, grouping by all other columns.

    Entries are sorted ascending, nulls first, and deduplicated before the shuffle. With ``once_per_day``,
    keep only the greatest entry for each value of the first column in ``daily_cols``.
    """
    keys = [name for name in df.columns if name not in daily_cols]
    df, num_dedup_cols = df.select(*keys, *daily_cols), (
        1 if once_per_day else len(daily_cols)
    )
    types = {
        f.name: ArrayType(f.dataType) if f.name in daily_cols else f.dataType
        for f in df.schema
    }
    schema = StructType(
        [StructField(*name_and_type) for name_and_type in types.items()]
    )
    register_pickle_by_value()
    partial_df = df.mapInArrow(partial(_parts, len(keys), num_dedup_cols), schema)
    grouped = partial_df.groupBy(*keys).agg(
        F.collect_list(F.struct(*daily_cols)).alias("_parts")
    )
    flattened = grouped.select(
        *keys,
        *(F.flatten(F.col("_parts").getField(name)).alias(name) for name in daily_cols),
    )
    return flattened.mapInArrow(
        partial(_merge_packed_batches, len(keys), num_dedup_cols), schema
    )


def unpack_days(df: DataFrame, daily_cols: Sequence[str]) -> DataFrame:
    """Explode packed arrays into one row per entry, keeping each series' rows contiguous and ordered."""
    return df.select(
        *(name for name in df.columns if name not in daily_cols),
        F.inline_outer(F.arrays_zip(*daily_cols)),
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``size`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


class _DictionaryEncoder:
    """Assigns integer codes to ``values``, including null, in order of first occurrence across all calls."""

    values: pa.Array | None = None

    def of(self, *arrays: pa.Array) -> np.ndarray:
        dictionary = arrays[0][:0] if self.values is None else self.values
        encoded = pa.concat_arrays([dictionary, *arrays]).dictionary_encode(
            null_encoding="encode"
        )
        self.values = encoded.dictionary
        return encoded.indices.to_numpy()[len(dictionary) :]


def _parts(
    keys: int, telling: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = coalesce_batches(batches, CHUNK_ROWS)
    while packed := _pack_chunks(keys, telling, islice(chunks, PART_CHUNKS)):
        yield from (
            packed.slice(offset, _SERIES_AT_ONCE)
            for offset in range(0, len(packed), _SERIES_AT_ONCE)
        )


def _pack_chunks(
    keys: int, telling: int, chunks: Iterable[pa.Table]
) -> pa.RecordBatch | None:
    """Pack chunks into one row per series, grouping by the first ``keys`` columns."""
    key_encoders = [_DictionaryEncoder() for _ in range(keys)]
    series_encoder = _DictionaryEncoder()
    series_codes = []
    daily_tables = []
    for chunk in chunks:
        codes = np.column_stack(
            [
                encoder.of(*column.chunks)
                for encoder, column in zip(key_encoders, chunk.columns)
            ]
        )
        composite_key = pa.Array.from_buffers(
            pa.binary(keys * codes.itemsize), len(chunk), [None, pa.py_buffer(codes)]
        )
        series_codes.append(series_encoder.of(composite_key))
        daily_tables.append(chunk.select(chunk.column_names[keys:]))
    if not series_codes:
        return None
    num_series = len(series_encoder.values)
    columns = [
        column.combine_chunks() for column in pa.concat_tables(daily_tables).columns
    ]
    codes = np.frombuffer(
        series_encoder.values.buffers()[1], codes.dtype, num_series * keys
    ).reshape(num_series, keys)
    identifiers = [
        encoder.values.take(indices) for encoder, indices in zip(key_encoders, codes.T)
    ]
    return pa.record_batch(
        identifiers
        + _build_deduplicated_lists(
            np.concatenate(series_codes), num_series, columns, telling
        ),
        chunk.column_names,
    )


def _merge_packed_batches(
    keys: int, telling: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _SERIES_AT_ONCE):
            columns = batch.slice(offset, _SERIES_AT_ONCE).columns
            lengths = columns[keys].value_lengths().to_numpy()
            values = [column.flatten() for column in columns[keys:]]
            lists = _build_deduplicated_lists(
                np.repeat(np.arange(len(lengths)), lengths),
                len(lengths),
                values,
                telling,
            )
            yield pa.record_batch(columns[:keys] + lists, batch.schema.names)


def _build_deduplicated_lists(
    series: np.ndarray, num_series: int, columns: Sequence[pa.Array], telling: int
) -> list[pa.Array]:
    """Build per-series lists for each column, sorted and deduplicated on the first ``telling`` columns (keep last)."""
    sort_keys = series.astype(np.int64)
    for position, column in enumerate(columns, start=1):
        encoded = column.dictionary_encode(null_encoding="encode")
        ranks = (
            pc.array_sort_indices(encoded.dictionary, null_placement="at_start")
            .to_numpy()
            .argsort()
        )
        if (int(sort_keys.max(initial=0)) + 1) * len(ranks) >= 2**63:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * len(ranks) + ranks.take(encoded.indices.to_numpy())
        if position == telling:
            dedup_keys = sort_keys
    sort_order = sort_keys.argsort(kind="stable")
    keep_indices = sort_order[np.diff(dedup_keys.take(sort_order), append=-1) != 0]
    offsets = np.append(
        0, np.bincount(series.take(keep_indices), minlength=num_series).cumsum()
    ).astype(np.int32)
    return [
        pa.ListArray.from_arrays(offsets, column.take(keep_indices))
        for column in columns
    ]
