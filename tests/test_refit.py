"""Tests comparing incremental refits from reports with a full NumPy refit on the merged history."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from shelfcast.evaluation.folds import Fold
from shelfcast.models.seasonal_ridge import SeasonalRidge
from tests.frames import (
    column,
    daily,
    day,
    create_df,
    get_physical_plan,
    generate_weekly_sales,
)


def full_refit(dates, sales) -> np.ndarray:
    train_days = np.array(list(dates), "datetime64[D]").astype(int)
    days = np.append(train_days, train_days.max() + np.arange(1, 29))[:, None]
    angles = (
        2 * np.pi * days * np.append(np.arange(1, 4) / 7, np.arange(1, 11) / 365.25)
    )
    design = np.hstack([days**0, days / 365.25, np.sin(angles), np.cos(angles)])
    weights = np.linalg.lstsq(
        np.vstack([design[:-28], np.eye(28)[1:]]), np.append(list(sales), np.zeros(27))
    )[0]
    return (design[-28:] @ weights).clip(0)


def reports(spark, *rows: tuple):
    records = [
        (report_id, datetime.datetime(2024, 5, 1), series_id, day(offset), sales)
        for report_id, series_id, offset, sales in rows
    ]
    return create_df(
        spark,
        records,
        "report_id long, reported_at timestamp_ntz, id string, date date, sales int",
    )


def test_backtest_forecast_matches_full_refit(spark):
    sales = generate_weekly_sales(128)
    fold = Fold(1, day(99))
    df = daily(spark, {"a": sales, "new": [None] * 100 + [1]})
    forecast_df = SeasonalRidge().forecast(fold.train(df), fold.targets(df))
    np.testing.assert_allclose(
        column(forecast_df, "prediction"),
        [*full_refit(map(day, range(100)), sales[:100]), 0],
    )


def test_computes_sums_without_exploding_rows(spark):
    sums_df = SeasonalRidge().sums(
        daily(spark, {"a": [3, None, 5, 9]}).selectExpr(
            "*", "if(sales = 9, -1, 1) AS sign"
        )
    )
    assert "Generate" not in get_physical_plan(sums_df)
    products = np.reshape(sums_df.first().products, (28, 29))
    assert (products[0, 0], products[0, -1]) == (1 + 1 - 1, 3 + 5 - 9)
