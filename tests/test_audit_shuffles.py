"""Test the shuffle volume of the source data quality checks."""

from __future__ import annotations

from shelfcast.operators.quality import check_sales_quality
from shelfcast.sources.tables import Tables
from tests.frames import count_shuffled_rows


def test_quality_check_shuffles_weekly_aggregates_instead_of_daily_rows(
    spark, small_tables
):
    tables = Tables(spark, small_tables)
    violations_df = check_sales_quality(
        tables.raw_daily(), tables.calendar(), tables.raw_prices()
    )
    assert (
        count_shuffled_rows(violations_df)
        < 2 * tables.raw_prices().count() + tables.raw_daily().count() / 2
    )
