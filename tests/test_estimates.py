"""Test that conformal intervals, sketches and ensemble weights stay within their error bounds."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from shelfcast.evaluation.blending import fit_weights
from shelfcast.evaluation.conformal import (
    ConformalIntervals,
    calibrate,
    calibrate_by_sketch,
    calibrate_targets,
)
from shelfcast.evaluation.folds import Fold
from shelfcast.models.baselines import SeriesMean
from shelfcast.queries import accuracy, insights, shared_sql, uncertainty
from tests.compare import run_sql
from tests.frames import column, daily, day, create_df


@pytest.mark.parametrize("percent", [0, 100, -5, 120])
def test_rejects_out_of_range_coverage_targets(spark, percent):
    with pytest.raises(ValueError, match="strictly between"):
        ConformalIntervals(SeriesMean(), percent / 100)
    with pytest.raises(ValueError, match="strictly between"):
        calibrate_targets(spark.range(1), [], [90, percent])


def test_intervals_require_calibration_on_non_null_sales(spark):
    sales_df = daily(spark, {"a": [1, None]})
    fold = Fold(1, day(0))
    with pytest.raises(RuntimeError, match="calibration first"):
        ConformalIntervals(SeriesMean()).forecast(sales_df, sales_df)
    with pytest.raises(ValueError, match="no known sales"):
        ConformalIntervals(SeriesMean()).calibrated(
            fold.train(sales_df), fold.targets(sales_df)
        )


def test_small_calibration_sets_use_max_score_unless_strict(spark):
    pairs_df = create_df(
        spark,
        [(n, k, 0) for n in (1, 18, 19, 100) for k in range(n)],
        "size int, sales int, prediction int",
    )
    assert column(calibrate(pairs_df, ["size"]), "q_hat", ["size"]) == pytest.approx(
        [0, 17, 18, 99 * 0.96]
    )
    assert column(calibrate(pairs_df, ["size"], strict=True), "q_hat", ["size"])[
        :3
    ] == [None, None, 18]


def test_intervals_reach_target_coverage_on_held_out_skewed_demand(spark):
    rng = np.random.default_rng(8)
    sales_df = daily(
        spark, {str(n): rng.lognormal(1, 1, 100) for n in range(100)}, "double"
    )
    calibration_fold = Fold(1, day(43))
    test_fold = Fold(2, day(71))
    conformal = ConformalIntervals(SeriesMean(), 0.9).calibrated(
        calibration_fold.train(sales_df), calibration_fold.targets(sales_df)
    )
    report = conformal.report(
        conformal.forecast(test_fold.train(sales_df), test_fold.targets(sales_df))
    ).first()
    assert report.empirical_coverage == pytest.approx(0.9, abs=0.025)
    assert conformal.q_hat < report.mean_interval_width <= 2 * conformal.q_hat


def assert_conformal_quantile_in_bounds(q_hat: float, scores) -> None:
    scores, n = np.sort(scores), len(scores)
    min_rank = min(n, -(-95 * (n + 1) // 100))
    assert (
        scores[min_rank - 1]
        <= q_hat
        <= scores[min(n, min_rank + 1 + math.ceil(0.001 * n)) - 1]
    )


def test_sketch_never_underestimates_conformal_quantile(spark):
    rng = np.random.default_rng(6)
    groups = {
        n: rng.exponential(size=n)
        for n in (1, 2, 19, 20, 39, 40, 100, 1999, 2000, 9999, 150_000)
    }
    rows = [(n, 0, score) for n, scores in groups.items() for score in scores]
    results = calibrate_by_sketch(
        create_df(spark, rows, "n int, sales int, prediction double").repartition(8),
        ["n"],
    )
    for n, n_scores, q_hat in results.collect():
        assert n_scores == n
        assert_conformal_quantile_in_bounds(q_hat, groups.pop(n))
    assert not groups


def test_approx_conformal_quantiles_of_forecast_log_are_within_bounds(
    spark, odd_tables
):
    exact = run_sql(
        odd_tables,
        f"WITH {shared_sql.PAIRS} SELECT model, fold, list(error) AS e FROM pairs GROUP BY ALL",
    )
    scores = {(row["model"], row["fold"]): row["e"] for row in exact.to_pylist()}
    for model, fold, n_scores, q_hat in uncertainty.approx_conformal_quantile(
        spark, odd_tables
    ).collect():
        assert n_scores == len(scores[model, fold])
        assert_conformal_quantile_in_bounds(q_hat, scores.pop((model, fold)))
    assert not scores


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approx_sales_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"WITH {shared_sql.DAILY} SELECT store_id, cat_id, list_sort(list(sales)) AS v FROM known GROUP BY ALL"
    exact = {
        (row["store_id"], row["cat_id"]): row["v"]
        for row in run_sql(data_dir, query).to_pylist()
    }
    for store, category, n, *estimates in insights.approx_sales_quantiles(
        spark, data_dir
    ).collect():
        values = exact.pop((store, category))
        assert n == len(values)
        for level, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in values[
                    max(0, int((level - 0.001) * n) - 1) : math.ceil(
                        (level + 0.001) * n
                    )
                    + 1
                ]
            )
    assert not exact


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approx_assortment_is_close_to_exact_distinct_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT ['state_month', 'state', 'month', 'all'][1 + grouping(state_id, month_end)], state_id, month_end,
            count(DISTINCT id), count(DISTINCT item_id)
        FROM (SELECT *, last_day(date) AS month_end FROM demand_daily WHERE sales > 0)
        GROUP BY CUBE (state_id, month_end)"""
    exact = {
        row[:3]: row[3:]
        for row in (tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())
    }
    for row in insights.approx_active_assortment(spark, data_dir).collect():
        assert row[3:] == pytest.approx(exact.pop(row[:3]), rel=0.03)
    assert not exact


@pytest.mark.parametrize(
    "case", ["inside", "edge", "perfect member", "identical members", "whole numbers"]
)
def test_fitted_weights_are_as_accurate_as_grid_search(spark, case):
    rng = np.random.default_rng(9)
    errors = rng.standard_t(3, (400, 3)) * [1, 2, 3]
    errors = {
        "inside": errors,
        "edge": np.column_stack([errors[:, :2], 3 * errors[:, :2].sum(axis=1)]),
        "perfect member": errors * [1, 0, 1],
        "identical members": errors[:, [0, 0, 0]],
        "whole numbers": errors[:9].round(),
    }[case]
    predictions_df = create_df(
        spark,
        [(0, list(row)) for row in errors],
        "sales int, predictions array<double>",
    )
    fitted = sorted(fit_weights(predictions_df, ["a", "b", "c"]).collect())
    weights = np.array([row.weight for row in fitted])
    grid = (
        np.array(
            [
                (a, b, 100 - a - b)
                for a, b in itertools.product(range(101), repeat=2)
                if a + b <= 100
            ]
        )
        / 100
    )
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert fitted[0].fit_mae == pytest.approx(np.abs(errors @ weights).mean())
    assert (
        fitted[0].fit_mae <= 1.0005 * np.abs(errors @ grid.T).mean(axis=0).min() + 1e-12
    )


def test_fit_weights_returns_no_rows_for_empty_input(spark):
    assert fit_weights(
        create_df(spark, [], "sales int, predictions array<double>"), ["a", "b"]
    ).isEmpty()


def test_forecast_log_weights_match_reported_mae_and_are_near_optimal(
    spark, odd_tables
):
    fitted = sorted(accuracy.ensemble_weight_fit(spark, odd_tables).collect())
    query = f"""
        WITH {shared_sql.PAIRS} SELECT list(residual ORDER BY model) AS errors FROM pairs
        WHERE NOT is_test AND model IN ('additive', 'boosted', 'recurrent', 'zeroshot')
        GROUP BY fold, id, date HAVING count(*) = 4"""
    errors = np.array(run_sql(odd_tables, query)["errors"].to_pylist())
    assert fitted[0].n_cases == len(errors)
    assert fitted[0].fit_mae == pytest.approx(
        np.abs(errors @ [row.weight for row in fitted]).mean()
    )
    random_weights = np.random.default_rng(0).dirichlet(np.ones(4), 50_000)
    assert (
        fitted[0].fit_mae
        <= 1.0005 * np.abs(errors @ random_weights.T).mean(axis=0).min()
    )
