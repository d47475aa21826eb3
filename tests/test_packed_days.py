"""Tests for packing daily rows into per-series arrays, using Spark's collect_set as the reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from shelfcast.sources import packing
from tests.compare import assert_same_rows
from tests.frames import day, create_df


@pytest.mark.parametrize("count", [0, 900])
def test_small_chunks_merge_into_sorted_deduplicated_arrays(
    spark, monkeypatch, setting, count
):
    for name, size in {
        "CHUNK_ROWS": 50,
        "PART_CHUNKS": 3,
        "_SERIES_AT_ONCE": 3,
    }.items():
        monkeypatch.setattr(packing, name, size)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    choices = (
        ["a", "A", "", None],
        ["s", "", None],
        [None, day(-20_000), *map(day, range(9))],
        [None, -3, 0, 2**31 - 1],
    )
    rng = random.Random(0)
    daily_columns = ["date", "sales"]
    records = [[rng.choice(values) for values in choices] for _ in range(count)]
    df = create_df(
        spark, records, "id string, store_id string, date date, sales int"
    ).coalesce(2)
    expected_df = df.groupBy("id", "store_id").agg(
        F.sort_array(F.collect_set(F.struct(*daily_columns))).alias("days")
    )
    packed_df = packing.pack_days(df, daily_columns)
    assert_same_rows(
        packed_df, expected_df.select("id", "store_id", "days.date", "days.sales")
    )
    assert_same_rows(packing.unpack_days(packed_df, daily_columns), df.distinct())
