"""Tests for the WRMSSE scale factors and the shuffle volume of computing them."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.evaluation.scaled_error import naive_scales
from tests.frames import daily, day, count_shuffled_rows, generate_weekly_sales


def test_naive_scales_for_all_levels_shuffle_fewer_rows_than_input(spark):
    series = {str(seed): generate_weekly_sales(100, seed) for seed in range(40)}
    df = daily(spark, series).selectExpr("*", "'CA_1' AS store_id", "'CA' AS state_id")
    scales_df = naive_scales(df, [day(89)], all_levels=True)
    assert count_shuffled_rows(scales_df) < df.count() / 2
    sales_by_node = series | dict.fromkeys(
        ["CA_1", "CA", "total"], sum(series.values())
    )
    expected = {
        node: np.mean(np.diff(sales[:90]) ** 2) for node, sales in sales_by_node.items()
    }
    assert {row.node: row.scale for row in scales_df.collect()} == pytest.approx(
        expected
    )
