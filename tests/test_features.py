"""Tests for lag, rolling, price and categorical encoding features."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.encoding import LabelEncoder, TargetEncoder
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.history import split_holdout, pack_history, unpack_history
from shelfcast.operators.rolling import add_lags, add_rolling, drop_warm_up, standardize
from shelfcast.queries.insights import recent_history_smoothed
from tests.compare import assert_same_rows
from tests.frames import (
    column,
    daily,
    day,
    create_df,
    get_physical_plan,
    generate_weekly_sales,
)


def test_lags_are_partitioned_by_series(spark):
    lagged_df = add_lags(daily(spark, {"a": [1, None, 3], "b": [7, 8, 9]}), [1, 2])
    assert column(lagged_df, "lag_1") == [None, 1, None, None, 7, 8]
    assert column(drop_warm_up(lagged_df, [1, 2]), "sales") == [3, 9]


@pytest.mark.parametrize(
    "kind, windows, shift",
    [("int", (1, 3, 8), 0), ("int", (12, 31), 5), ("double", (4, 9), 2)],
)
def test_rolling_statistics_match_pandas(spark, kind, windows, shift):
    sales = [
        None if i % 11 == 0 or 30 < i < 45 else int(units) - 3
        for i, units in enumerate(generate_weekly_sales(90))
    ]
    stats = ("mean", "std", "max", "min")
    rolling_pdf = (
        add_rolling(daily(spark, {"a": sales}, kind), windows, shift, stats)
        .toPandas()
        .sort_values("date")
    )
    for window in windows:
        expected = (
            pd.Series(sales, dtype=float)
            .shift(shift)
            .rolling(window, min_periods=1)
            .agg(stats)
        )
        for stat in stats:
            np.testing.assert_allclose(
                rolling_pdf[f"rolling_{stat}_{window}"].astype(float),
                expected[stat],
                atol=1e-6,
            )


@pytest.fixture(scope="module")
def priced(spark):
    df = daily(
        spark,
        {"a": generate_weekly_sales(200), "b": generate_weekly_sales(190, seed=1)},
    )
    week = F.weekofyear("date")
    return df.withColumns(
        {
            "cat_id": F.lit("c"),
            "wm_yr_wk": week,
            "sell_price": week % 3 + F.ascii("id") / 10,
        }
    )


def test_leak_free_features_ignore_sales_after_cutoff(priced):
    features = FeatureSet(calendar=False).leak_free()
    is_after_cutoff = F.col("date") > day(171)
    modified_df = priced.withColumn(
        "sales", F.when(is_after_cutoff, 999).otherwise(F.col("sales"))
    )
    assert features.lags == (28, 35, 42)
    assert_same_rows(
        *(features.add_to(df).drop("sales") for df in (priced, modified_df))
    )


def test_features_for_latest_rows_match_full_build(priced):
    features = FeatureSet(calendar=False, target_encoding=False)
    is_latest = F.col("date") >= F.when(F.col("id") == "a", day(195)).otherwise(
        day(185)
    )
    assert_same_rows(
        features.add_to(priced, only=is_latest),
        features.add_to(priced).where(is_latest),
    )


def test_lookback_history_prunes_unused_columns_before_sort(priced):
    df = FeatureSet(calendar=False, target_encoding=False).add_to(
        priced, only=F.col("date") > day(185)
    )
    assert set(
        re.findall(r"\) WindowGroupLimit\nInput \[(\d+)\]", get_physical_plan(df))
    ) == {"4"}


def test_price_features_are_skipped_without_prices(priced):
    df = FeatureSet(
        lags=(1,), windows=(), calendar=False, target_encoding=False
    ).add_to(priced.drop("sell_price"))
    assert df.columns == ["id", "date", "sales", "cat_id", "wm_yr_wk", "lag_1"]


def test_target_encoder_smoothing_shrinks_group_means_to_global_mean(spark):
    train_df = create_df(
        spark, [("a", 1), ("a", 3), ("b", 8), ("b", None)], "shop string, sales int"
    )
    df = create_df(spark, [("a",), ("b",), ("new",)], "shop string")
    unsmoothed_df, smoothed_df = (
        TargetEncoder.fit(train_df, ["shop"], smoothing).transform(df)
        for smoothing in (0, 1e9)
    )
    assert column(unsmoothed_df, "te_shop", ["shop"]) == [2, 8, None]
    assert column(smoothed_df, "te_shop", ["shop"])[:2] == pytest.approx([4, 4])


def test_label_encoder_orders_by_code_point_and_maps_unseen_labels_to_sentinel(spark):
    encoder = LabelEncoder.fit(
        create_df(spark, [("b",), ("B",), (None,), ("b",)], "shop_id string"),
        ["shop_id"],
    )
    df = create_df(spark, enumerate(["B", "b", None, "a"]), "place int, shop_id string")
    assert column(encoder.transform(df), "shop_code", ["place"]) == [0, 1, 2, -1]


def test_standardization_uses_only_past_data_and_is_invertible(spark):
    pdf = standardize(daily(spark, {"a": [2, 6, 100]}), F.lit(day(1))).toPandas()
    assert set(pdf.center) == {4}
    np.testing.assert_allclose(pdf.z * pdf.scale + pdf.center, pdf.sales)


def test_packed_history_round_trip_and_holdout_split(spark):
    df = daily(spark, {"a": [5, None, 7, 9], "b": [1], "c": [None]})
    history_df = pack_history(df.union(df))
    assert_same_rows(unpack_history(history_df).select(df.columns), df.dropna())
    train_df, holdout_df = split_holdout(history_df, F.lit(2))
    assert column(train_df, "values", ["id"]) == [[5], [], []]
    assert sorted(holdout_df.collect()) == [
        ("a", day(2), 1, 7),
        ("a", day(3), 2, 9),
        ("b", day(0), 1, 1),
    ]


@pytest.mark.parametrize(
    "filters, expected",
    [
        ({"store": "TX_1"}, {"Steady", "#moves", "zeros"}),
        ({"store": "CA_1", "category": "drinks"}, {"steady", "same shelf"}),
        ({"series": "steady"}, {"steady"}),
        ({"series": "steady", "store": "TX_1"}, set()),
    ],
)
def test_history_filters_select_entire_series(spark, odd_tables, filters, expected):
    df = recent_history_smoothed(spark, odd_tables, length=5, **filters)
    assert dict(df.groupBy("id").count().collect()) == dict.fromkeys(expected, 5)
