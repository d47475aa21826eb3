"""Tests for error metrics, prediction interval calculations and date parts."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.functions import arrays, dates, intervals, metrics, numeric
from tests.frames import create_df


def compute_metrics(spark, actual, predicted) -> dict[str, float]:
    df = create_df(spark, zip(actual, predicted), "sales double, prediction double")
    return (
        df.agg(
            *metrics.metric_columns(*metrics.METRICS),
            metrics.shifted_mape().alias("shifted"),
        )
        .first()
        .asDict()
    )


def test_perfect_forecasts_have_zero_error(spark):
    assert set(compute_metrics(spark, [0, 4, 9], [0, 4, 9]).values()) == {0}


def test_metrics_match_hand_computed_values(spark):
    assert compute_metrics(spark, [0, 4], [3, 2]) == pytest.approx(
        {
            "mae": 2.5,
            "rmse": math.sqrt(6.5),
            "mape": (300 + 50) / 2,
            "smape": (200 + 200 / 3) / 2,
            "mean_residual": -0.5,
            "shifted": (300 + 40) / 2,
        }
    )


def test_metrics_are_within_bounds_and_smape_is_symmetric(spark):
    actual, predicted = np.random.default_rng(3).normal(0, 5, (2, 200))
    scores = compute_metrics(spark, actual, predicted)
    swapped_scores = compute_metrics(spark, predicted, actual)
    assert 0 < scores["mae"] <= scores["rmse"]
    assert 0 < scores["smape"] <= 200
    assert scores["smape"] == pytest.approx(swapped_scores["smape"])


def test_wrmsse_weights_scaled_errors_by_revenue(spark):
    nodes_df = create_df(
        spark,
        [(4, 1, 30), (9, 9, 10), (1, 0, 0)],
        "mse double, scale double, dollars double",
    )
    assert nodes_df.agg(metrics.wrmsse()).first()[0] == pytest.approx(
        0.75 * 2 + 0.25 * 1
    )
    assert nodes_df.where("dollars = 0").agg(metrics.wrmsse()).first()[0] is None


def test_non_finite_values_become_null_and_floor_preserves_nulls(spark):
    df = create_df(
        spark,
        [[x] for x in (math.nan, math.inf, -math.inf, None, -2.0, 3.0)],
        "x double",
    )
    cleaned_df = df.select(
        numeric.floor_at_zero(numeric.finite_or_null("x")),
        numeric.coalesce_non_negative(numeric.finite_or_null("x")),
    )
    assert [tuple(row) for row in cleaned_df.collect()] == [(None, 0)] * 4 + [
        (0, 0),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "coverage, n, rank", [(0.95, 1, 1), (0.95, 18, 18), (0.95, 39, 38), (0.55, 99, 55)]
)
def test_conformal_rank_is_exact_and_capped_at_sample_size(spark, coverage, n, rank):
    assert (
        spark.range(n, n + 1)
        .select(intervals.conformal_rank(F.col("id"), coverage))
        .first()[0]
        == rank
    )


def test_array_statistics_match_numpy(spark):
    values = [-3, 0, 0, 2, 7, 40]
    stats_df = create_df(spark, [[values], [[]]], "x array<int>").select(
        arrays.array_mean("x"),
        arrays.array_stddev("x"),
        *(arrays.sorted_quantile("x", p) for p in (0.0, 0.9, 1.0)),
    )
    stats, empty_stats = stats_df.collect()
    assert list(stats) == pytest.approx(
        [np.mean(values), np.std(values), *np.quantile(values, [0, 0.9, 1])]
    )
    assert set(empty_stats) == {None}


def test_date_parts_match_pandas_across_leap_year(spark):
    days = pd.date_range("2019-12-25", "2021-01-10")
    parts_pdf = (
        create_df(spark, zip(days.date), "date date")
        .withColumns(dates.date_parts())
        .toPandas()
    )
    expected = {
        "dayofweek": days.dayofweek,
        "dayofmonth": days.day,
        "dayofyear": days.dayofyear,
        "weekofyear": days.isocalendar().week,
        "is_weekend": days.dayofweek > 4,
        "is_month_start": days.is_month_start,
        "is_month_end": days.is_month_end,
    }
    assert {name: list(parts_pdf[name]) for name in expected} == {
        name: list(part) for name, part in expected.items()
    }


def test_price_week_uses_calendar_year(spark):
    assert (
        spark.range(1)
        .select(dates.price_week(F.lit(datetime.date(2021, 1, 1))))
        .first()[0]
        == 202153
    )


def test_benefit_flag_uses_matching_state_and_handles_missing_columns(spark):
    df = create_df(
        spark, [("CA", 1), ("TX", 1), ("ca", 1)], "state_id string, snap_CA int"
    )
    assert [row[0] for row in df.select(dates.benefit_flag(df.columns)).collect()] == [
        1,
        0,
        0,
    ]
