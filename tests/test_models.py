"""Tests for each forecaster against a brute-force reference or a series with known future values."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shelfcast.evaluation.folds import Fold
from shelfcast.models.additive import TrendSeasonal
from shelfcast.models.arima import SeasonalArima
from shelfcast.models.base import FunctionForecaster
from shelfcast.models.baselines import GlobalMean, SeriesMean
from shelfcast.models.ensemble import Ensemble, normalize_weights
from shelfcast.models.per_series import PerSeriesModel, SeriesFunction
from shelfcast.models.pretrained import PretrainedSampler, pretrain
from shelfcast.models.recursive_boosted import RecursiveBoosted
from shelfcast.models.recursive_linear import RecursiveLinear
from shelfcast.models.recursive_pooled import RecursivePooled
from shelfcast.models.sampling import ResampledPaths
from shelfcast.models.sequence import GlobalSequence
from shelfcast.operators.history import (
    STEP_LAGS,
    split_holdout,
    build_future_dates,
    pack_history,
)
from shelfcast.sources.published import StoredTable
from shelfcast.sources.scratch import Workspace, checkpoint
from tests.compare import assert_same_rows
from tests.frames import (
    WEEKLY_PATTERN,
    as_series,
    column,
    daily,
    day,
    get_physical_plan,
    generate_weekly_sales,
)


def build_lag_examples(*series) -> tuple[np.ndarray, np.ndarray]:
    windows = np.vstack(
        [sliding_window_view(np.asarray(values, float), 29) for values in series]
    )
    return windows[:, [28 - lag for lag in STEP_LAGS]], windows[:, 28]


def forecast_recursively(values, predict_next) -> list[float]:
    values = list(values)
    for _ in range(28):
        values.append(
            max(0.0, predict_next(np.array([values[-lag] for lag in STEP_LAGS])))
        )
    return values[-28:]


@pytest.mark.parametrize(
    "model", [SeasonalArima(), TrendSeasonal(), RecursiveBoosted()], ids=type
)
def test_forecast_is_independent_of_other_series_in_batch(model):
    series = as_series(generate_weekly_sales(200))
    other_series = [
        as_series(generate_weekly_sales(700, seed=1, size=40)),
        as_series(np.zeros(60)),
        as_series(np.full(90, 5)),
    ]
    batch_forecasts = model.predict([*other_series, series])
    np.testing.assert_allclose(
        batch_forecasts[-1], model.predict([series])[0], atol=1e-7
    )
    for forecast, expected in zip(batch_forecasts[1:3], (0, 5)):
        np.testing.assert_allclose(forecast.reshape(28, -1)[:, 0], expected, atol=1e-4)


def test_arima_preserves_weekly_phase_across_gaps():
    days = np.delete(np.arange(420), [*range(100, 131), 400, 401, 402, 410])
    forecast = SeasonalArima().predict(
        [as_series(generate_weekly_sales(420, size=20)[days], days)]
    )[0]
    np.testing.assert_allclose(forecast, 20 * np.resize(WEEKLY_PATTERN, 28), rtol=0.08)


def test_arima_is_robust_to_outlier_date_in_distant_past():
    values = generate_weekly_sales(420, size=20)
    forecast = SeasonalArima().predict([as_series(values, [-700_000, *range(1, 420)])])[
        0
    ]
    np.testing.assert_allclose(
        forecast, SeasonalArima().predict([as_series(values)])[0], rtol=0.01
    )


def test_additive_model_does_not_extrapolate_short_trend_across_long_gap(spark):
    df = daily(spark, {"a": [*range(30), *[None] * 300, 1, 1]})
    fold = Fold(1, day(329))
    forecast_df = TrendSeasonal().forecast(fold.train(df), fold.targets(df))
    assert column(forecast_df, "prediction") == pytest.approx([30, 31], abs=0.1)


def test_yearly_seasonality_of_short_series_is_shrunk_but_not_dropped():
    def compute_yearly_range(length: int) -> float:
        days = np.arange(1100 - length, 1100)
        values = (
            50
            + 8 * np.sin(2 * np.pi * days / 365.25)
            + np.random.default_rng(0).normal(0, 5, length)
        )
        return np.ptp(
            TrendSeasonal().predict([as_series(values, days, horizon=365)])[0][:, 3]
        )

    assert (
        0
        < compute_yearly_range(60)
        < compute_yearly_range(200)
        < 0.75 * compute_yearly_range(1100)
    )
    assert compute_yearly_range(364) == pytest.approx(
        compute_yearly_range(368), rel=0.2
    )


@pytest.mark.parametrize("model", [SeasonalArima(), TrendSeasonal()], ids=type)
def test_fit_converges_before_max_iterations(model):
    batch = [
        as_series(generate_weekly_sales(days, days, size=5) + np.arange(days) // 40)
        for days in (90, 400, 900)
    ]
    forecasts = model.predict(batch)
    np.testing.assert_array_equal(
        forecasts, replace(model, max_iterations=10_000).predict(batch)
    )
    np.testing.assert_allclose(
        forecasts,
        replace(model, tolerance=model.tolerance / 100).predict(batch),
        atol=1,
    )
    assert not np.allclose(forecasts, replace(model, max_iterations=1).predict(batch))


def test_arima_ar1_matches_least_squares_autoregression():
    values = [0.0]
    for shock in np.random.default_rng(2).normal(size=3000):
        values.append(0.7 * values[-1] + shock)
    slope = np.dot(values[1:], values[:-1]) / np.dot(values[:-1], values[:-1])
    forecast = SeasonalArima((1, 0, 0), (0, 0, 0, 7)).predict(
        [as_series(values, horizon=3)]
    )[0]
    np.testing.assert_allclose(
        forecast, values[-1] * slope ** np.arange(1, 4), rtol=2e-3
    )


def test_arima_with_only_seasonal_differencing_matches_seasonal_naive():
    values = generate_weekly_sales(70)
    forecast = SeasonalArima((0, 0, 0), (0, 1, 0, 7)).predict([as_series(values)])[0]
    np.testing.assert_allclose(forecast, np.resize(values[-7:], 28))


def test_additive_model_recovers_components_despite_outlier():
    days = np.arange(1128)
    components = np.array(
        [
            50 + 0.03 * np.maximum(0, days - 500),
            np.resize(WEEKLY_PATTERN - WEEKLY_PATTERN.mean(), 1128),
        ]
    )
    components = np.vstack([components, 8 * np.sin(2 * np.pi * days / 365.25)])
    values = (
        components.sum(axis=0)
        + np.random.default_rng(4).normal(size=1128)
        + 300 * (days == 1090)
    )
    total, *estimated_components = (
        TrendSeasonal().predict([as_series(values[:1100])])[0].T
    )
    np.testing.assert_allclose(estimated_components, components[:, 1100:], atol=0.7)
    np.testing.assert_allclose(total, sum(estimated_components))


def test_boosted_trees_match_exhaustive_split_search():
    def build_tree(inputs, residuals, depth):
        def compute_split_sse(left_mask):
            return sum(
                child.var() * len(child)
                for child in (residuals[left_mask], residuals[~left_mask])
            )

        candidates = [
            (compute_split_sse(inputs[:, feature] <= threshold), feature, threshold)
            for feature in range(4)
            for threshold in thresholds
            if depth
            and 10 <= (inputs[:, feature] <= threshold).sum() <= len(inputs) - 10
        ]
        if not candidates:
            return lambda row: 0.3 * residuals.mean()
        _, feature, threshold = min(candidates)
        masks = inputs[:, feature] <= threshold, inputs[:, feature] > threshold
        left, right = (
            build_tree(inputs[mask], residuals[mask], depth - 1) for mask in masks
        )
        return lambda row: left(row) if row[feature] <= threshold else right(row)

    def predict(row):
        return sales.mean() + sum(tree(row) for tree in trees)

    values = generate_weekly_sales(250)
    thresholds = (np.unique(values)[1:] + np.unique(values)[:-1]) / 2
    (examples, sales), trees = build_lag_examples(values), []
    for _ in range(8):
        trees.append(
            build_tree(examples, sales - [predict(row) for row in examples], depth=3)
        )
    forecast = RecursiveBoosted(trees=8, learning_rate=0.3).predict(
        [as_series(values)]
    )[0]
    np.testing.assert_allclose(forecast, forecast_recursively(values, predict))


@pytest.mark.parametrize(
    "series",
    [
        pytest.param(
            {
                "a": generate_weekly_sales(90),
                "b": generate_weekly_sales(60, 1, 3) - 20,
                "short": generate_weekly_sales(42),
            },
            id="noisy",
        ),
        pytest.param({"a": np.resize(WEEKLY_PATTERN, 70)}, id="collinear"),
        pytest.param({"a": np.full(50, 3)}, id="constant"),
    ],
)
def test_linear_model_matches_minimum_norm_least_squares(spark, series):
    inputs, sales = build_lag_examples(*series.values())
    *slopes, intercept = np.linalg.lstsq(
        np.column_stack([inputs, np.ones(len(sales))]), sales
    )[0]
    expected = [
        (
            forecast_recursively(values, lambda row: row @ slopes + intercept)
            if len(values) >= 43
            else [values.mean()] * 28
        )
        for values in series.values()
    ]
    history_df = pack_history(daily(spark, series))
    forecast_df = RecursiveLinear().forecast_history(
        history_df, build_future_dates(history_df)
    )
    np.testing.assert_allclose(
        column(forecast_df, "prediction"), np.ravel(expected), atol=1e-8
    )


def test_pooled_recursive_model_matches_reference_loop_without_python_udfs(
    spark, monkeypatch
):
    series = {
        "a": generate_weekly_sales(200),
        "b": generate_weekly_sales(43, 1, 30),
        "short": generate_weekly_sales(42),
    }
    history_df = checkpoint(pack_history(daily(spark, series)))
    estimator = RecursivePooled(trees=2, min_leaf_rows=5)
    model, expected = estimator.fit(history_df), []
    for values in (list(series["a"]), list(series["b"])):
        for _ in range(28):
            scale = np.mean(values[-28:]) + 1
            inputs = Vectors.dense(
                [*(values[-lag] / scale for lag in STEP_LAGS), scale]
            )
            values.append(max(0, scale * model.predict(inputs)))
        expected += values[-28:]
    plans, original_advance = [], Workspace.advance
    monkeypatch.setattr(
        Workspace,
        "advance",
        lambda workspace, state: plans.append(get_physical_plan(state))
        or original_advance(workspace, state),
    )
    forecast_df = estimator.forecast_history(history_df, build_future_dates(history_df))
    np.testing.assert_allclose(
        column(forecast_df, "prediction"), expected + [series["short"].mean()] * 28
    )
    assert len(plans) == 5 and "Python" not in "".join(
        [*plans, get_physical_plan(forecast_df)]
    )
    assert (
        column(
            estimator.forecast_history(
                history_df.limit(0), build_future_dates(history_df, 1)
            ),
            "fallback",
        )
        == [True] * 3
    )


def test_sequence_model_minimizes_huber_loss_over_all_windows(spark):
    series = {
        name: generate_weekly_sales(days, days)
        for name, days in (("a", 400), ("b", 300), ("c", 56), ("short", 55))
    }
    series["a"][::37] = 60
    network = GlobalSequence(tolerance=1e-7).fit(pack_history(daily(spark, series)))
    windows = np.vstack(
        [
            sliding_window_view((v - v.mean()) / v.std(), 56)
            for v in series.values()
            if len(v) >= 56
        ]
    )
    inputs = network.encode(windows[:, :28])
    residuals = windows[:, 28:] - inputs @ network.readout
    assert np.abs(inputs.T @ residuals.clip(-1, 1)).max() / len(windows) < 1e-3
    assert np.abs(inputs.T @ residuals).max() / len(windows) > 1e-2


def test_resampled_paths_sample_same_weekday_and_ignore_partitioning_and_duplicates(
    spark,
):
    series = {
        "long": np.arange(70),
        "mondays": [n if n % 7 == 0 else None for n in range(140)],
        "short": [-1, -2],
    }
    df = daily(spark, series)

    def summarize_paths(df, model=ResampledPaths()):
        history_df = pack_history(df)
        return model.summarize(history_df, build_future_dates(history_df)).toArrow()

    path_summary = summarize_paths(df)
    assert_same_rows(path_summary, summarize_paths(df.union(df).repartition(5)))
    assert sorted(path_summary["mean"].to_pylist()) != sorted(
        summarize_paths(df, ResampledPaths(seed=1))["mean"].to_pylist()
    )
    for row in path_summary.to_pylist():
        samples, stats = row["samples"], [
            row[name] for name in ("mean", "median", "q10", "q90")
        ]
        if row["id"] == "short":
            assert samples is None and stats == [-1.5] * 4
        else:
            assert len(samples) == 20
            assert {n % 7 for n in samples} == {
                row["date"].weekday() if row["id"] == "long" else 0
            }
            assert stats == pytest.approx(
                [np.mean(samples), *np.quantile(samples, [0.5, 0.1, 0.9])]
            )


@pytest.fixture(scope="module")
def pretrained(spark, tmp_path_factory) -> PretrainedSampler:
    path = str(tmp_path_factory.mktemp("pretrained"))
    corpus_df = daily(
        spark,
        {
            str(seed): generate_weekly_sales(500, seed, size=1 + seed)
            for seed in range(8)
        },
    )
    StoredTable(spark, path).replace(pretrain(corpus_df))
    return PretrainedSampler(path, paths=200)


def test_pretrained_model_generalizes_to_unseen_scale_and_phase(spark, pretrained):
    sales = generate_weekly_sales(140, size=100)
    unseen_df = pack_history(daily(spark, {"old": sales[3:], "young": sales[4:21]}))
    forecast_df = pretrained.forecast_history(
        unseen_df, build_future_dates(unseen_df, 7)
    )
    np.testing.assert_allclose(
        column(forecast_df, "prediction"), np.tile(100 * WEEKLY_PATTERN, 2), rtol=0.25
    )


def test_pretrained_model_preserves_peak_weekday_across_gaps(spark, pretrained):
    sales = [
        None if n in (110, 131, 136, 143, 144) else 30 if n % 7 == 2 else 10
        for n in range(154)
    ]
    history_df, holdout_df = split_holdout(
        pack_history(daily(spark, {"a": sales})), F.lit(12)
    )
    forecast_df = pretrained.forecast_history(history_df, holdout_df)
    np.testing.assert_allclose(
        column(forecast_df, "prediction"), column(holdout_df, "sales"), rtol=0.15
    )


def test_pretrained_model_uses_full_history_without_clipping(spark, pretrained):
    history_df = pack_history(
        daily(spark, {"a": [*[70, 0, 0, 0, 0, 0, 0] * 40, *[10] * 28]})
    )
    monday, *other_days = column(
        pretrained.forecast_history(history_df, build_future_dates(history_df, 7)),
        "prediction",
    )
    assert monday > 5 * max(other_days)
    pretrained_df = pretrain(
        daily(
            spark,
            {str(units): [1] * 30 + [units] for units in (10**3, 10**6, 2**31 - 1)},
        )
    )
    assert pretrained_df.filter("next > 100").select("next").distinct().count() == 3


class FaultyModel(PerSeriesModel):
    """Stub that fails the batch if any series starts with 13 and predicts NaN for a series with a negative first value."""

    def predict(self, batch):
        if any(series.values[0] == 13 for series in batch):
            raise ArithmeticError("unlucky")
        return [np.sqrt(series.values[0]) * series.steps for series in batch]


def test_fallback_applies_only_to_failing_series(spark):
    series = {"a": [13, 15, 0], "b": [-1, 5, 0], "c": [None, None, 0]} | {
        f"fine {n}": [4, 0, 0] for n in range(30)
    }
    df, fold = daily(spark, series), Fold(1, day(1))
    forecast_rows = sorted(
        FaultyModel().forecast(fold.train(df), fold.targets(df)).collect()
    )
    assert [row.prediction for row in forecast_rows] == [14, 2, 0] + [2] * 30
    assert [row.id for row in forecast_rows if row.fallback] == ["a", "b", "c"]


def test_series_function_receives_date_indexed_sales(spark):
    df = daily(spark, {"a": range(10)})
    fold = Fold(1, day(7))
    model = SeriesFunction(lambda sales, dates: sales[dates.shift(-7, "D")])
    assert column(model.forecast(fold.train(df), fold.targets(df)), "prediction") == [
        1,
        2,
    ]


def test_function_forecaster_joins_by_key_without_target_leakage(spark):
    def predict_first_step(train_df, targets_df):
        assert "sales" not in targets_df.columns
        return targets_df.filter("step = 1").withColumn("prediction", F.lit(3.0))

    df = daily(spark, {"a": [1, 2, 3]})
    fold = Fold(1, day(0))
    assert column(
        FunctionForecaster(predict_first_step).forecast(
            fold.train(df), fold.targets(df)
        ),
        "prediction",
    ) == [3, 0]


def test_weights_are_normalized_only_when_sum_is_outside_tolerance():
    assert normalize_weights({"a": 1, "b": 3}) == {"a": 0.25, "b": 0.75}
    assert normalize_weights({"a": 0.5, "b": 0.5005}) == {"a": 0.5, "b": 0.5005}


@pytest.mark.parametrize(
    "reweight, expected", [(False, 0.25 * 2 + 0.25 * 4), (True, 3)]
)
def test_ensemble_skips_failed_member(spark, caplog, reweight, expected):
    failing_model = FunctionForecaster(
        lambda train_df, targets_df: targets_df.withColumn(
            "prediction", F.raise_error("no").cast("double")
        )
    )
    members = {"own": SeriesMean(), "overall": GlobalMean(), "broken": failing_model}
    df = daily(spark, {"a": [2, 0], "b": [6]})
    fold = Fold(1, day(0))
    ensemble = Ensemble(members, {"own": 1, "overall": 1, "broken": 2}, reweight)
    forecast_df = ensemble.forecast(fold.train(df), fold.targets(df))
    assert forecast_df.select(*members, "prediction").collect() == [
        (2, 4, None, expected)
    ]
    assert "broken failed" in caplog.text
