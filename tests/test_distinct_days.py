"""Test that deduplicating daily sales in batches of days matches row-level deduplication."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.sources.tables import deduplicate_daily_sales
from tests.compare import assert_same_rows
from tests.frames import day, create_df, count_shuffled_rows


def test_identifiers_are_shuffled_once_per_batch_of_days(spark):
    records = [
        ("a", day(offset), "s", offset % 5 or None)
        for offset in [*range(640), 3, -20_000, -20_001]
    ]
    records += [
        ("a", day(7), "s", 99),
        ("a", day(7), None, 1),
        ("a", None, "s", 2),
        (None, day(1), "s", -3),
    ]
    sales_df = create_df(
        spark, records, "id string, date date, store_id string, sales int"
    ).coalesce(2)
    deduplicated_df = deduplicate_daily_sales(sales_df, "store_id")
    assert_same_rows(
        deduplicated_df,
        sales_df.groupBy("id", "date", "store_id")
        .agg(F.max("sales").alias("sales"))
        .toArrow(),
    )
    assert 0 < count_shuffled_rows(deduplicated_df) < len(records) / 8


def test_shuffles_one_row_per_series_per_partition(spark):
    records = [
        (series_id, day(offset), "s", offset)
        for offset in range(1000)
        for series_id in "abc"
    ]
    sales_df = create_df(
        spark, records, "id string, date date, store_id string, sales int"
    ).coalesce(2)
    assert count_shuffled_rows(deduplicate_daily_sales(sales_df, "store_id")) == 2 * 3
