"""Test backtest fold generation and the lag leakage audit."""

from __future__ import annotations

from pathlib import Path

import pytest
from shelfcast.evaluation.folds import Fold, lag_leakage, spread_folds, tail_folds
from tests.frames import daily, day, generate_weekly_sales

FOLDS = [Fold(1, day(20), 7), Fold(2, day(24), 7)]


@pytest.fixture(scope="module")
def rows(spark):
    return daily(spark, {"a": generate_weekly_sales(40), "b": [None] * 22 + [4] * 18})


@pytest.mark.parametrize(
    "n, count, min_train_days, cutoffs",
    [
        (1899, 3, 365, [987, 1610]),
        (688, 3, 365, [584]),
        (400, 2, 90, [275]),
        (400, 1, 90, []),
        (50, 3, 365, []),
        (10, 3, 1, []),
        (34, 3, 0, [1, 3, 5]),
    ],
)
def test_spread_folds(n, count, min_train_days, cutoffs):
    folds = spread_folds(
        [day(2 * index) for index in range(n)], count, 28, min_train_days
    )
    assert folds == [
        Fold(number, day(2 * index)) for number, index in enumerate(cutoffs, start=1)
    ]


def test_tail_folds_end_on_last_date_and_preserve_fold_numbers():
    assert tail_folds([day(n) for n in range(100)], min_train_days=44) == [
        Fold(2, day(43)),
        Fold(3, day(71)),
    ]
    assert tail_folds([]) == []


def test_lag_leakage_includes_folds_without_test_rows(rows):
    assert lag_leakage(rows, [Fold(1, day(99))], [7]).collect() == [
        (1, 7, day(99), 0, 0, None)
    ]
