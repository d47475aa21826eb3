"""Out-of-sample accuracy tests for the fitted forecast models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from shelfcast.models.ensemble import ENSEMBLE_WEIGHTS, SERVING_WEIGHTS
from shelfcast.models.recursive_boosted import RecursiveBoosted
from shelfcast.queries import forecasts, shared_sql
from shelfcast.sources.scratch import checkpoint
from tests.compare import run_sql

# Upper bound on each holdout query's MAE, as a fraction of the series-mean baseline's MAE.
ERROR_LIMITS = {
    forecasts.global_boosted_forecast: 0.8,
    forecasts.ensemble_forecast: 0.8,
    forecasts.seasonal_arima_forecast: 0.8,
    forecasts.trend_seasonal_forecast: 0.8,
    forecasts.global_sequence_forecast: 0.85,
    forecasts.recursive_boosted_forecast: 0.9,
    forecasts.pooled_recursive_forecast: 0.85,
}
# Queries that forecast the next four weeks, mapped to their point forecast column.
OUTLOOK_QUERIES = {
    forecasts.boosted_batch_scoring: "prediction",
    forecasts.serve_series_forecasts: "forecast",
    forecasts.serve_ensemble_forecasts: "forecast",
    forecasts.recursive_linear_forecast: "prediction",
    forecasts.resampled_path_forecast: "mean",
}
OTHER_QUERIES = (
    forecasts.holdout_model_comparison,
    forecasts.model_outlook_table,
    forecasts.series_residual_histogram,
    forecasts.pretrained_zero_shot_forecast,
)


@pytest.fixture(scope="module")
def result(spark, medium_tables):
    """Run all queries concurrently and yield a function that returns a query's result."""

    def run_query(query) -> pd.DataFrame:
        return query(spark, medium_tables).toArrow().to_pandas()

    pool = ThreadPoolExecutor(4)
    queries = (
        forecasts.boosted_feature_importance,
        *ERROR_LIMITS,
        *OUTLOOK_QUERIES,
        *OTHER_QUERIES,
    )
    futures = {query: pool.submit(run_query, query) for query in queries}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def known(medium_tables) -> pd.DataFrame:
    statement = f"""
        WITH {shared_sql.DAILY} SELECT id, date, sales, date > max(date) OVER () - 28 AS is_held
        FROM known ORDER BY id, date"""
    return run_sql(medium_tables, statement).to_pandas()


@pytest.mark.parametrize("query", ERROR_LIMITS)
def test_holdout_forecasts_beat_series_mean_baseline(result, known, query):
    pdf = result(query).sort_values(["id", "date"], ignore_index=True)
    assert pdf[["id", "date", "sales"]].equals(
        known[known.is_held].drop(columns="is_held").reset_index(drop=True)
    )
    assert np.isfinite(pdf.prediction).all() and (pdf.prediction >= 0).all()
    baseline = (
        pdf.id.map(known[~known.is_held].groupby("id").sales.mean()).fillna(0).clip(0)
    )
    assert (pdf.sales - pdf.prediction).abs().mean() < ERROR_LIMITS[query] * (
        pdf.sales - baseline
    ).abs().mean()


@pytest.mark.parametrize(
    "query, needed",
    [
        (forecasts.seasonal_arima_forecast, 28),
        (forecasts.recursive_boosted_forecast, 43),
        (forecasts.pooled_recursive_forecast, 43),
        (forecasts.global_sequence_forecast, 56),
    ],
)
def test_only_short_series_fall_back_to_series_mean(result, known, query, needed):
    pdf = result(query)
    train_sales = known[~known.is_held].groupby("id").sales
    assert (pdf.fallback == (pdf.id.map(train_sales.size()).fillna(0) < needed)).all()
    fallback_pdf = pdf[pdf.fallback]
    np.testing.assert_allclose(
        fallback_pdf.prediction,
        fallback_pdf.id.map(train_sales.mean()).fillna(0).clip(0),
    )


def test_zero_shot_paths_cover_holdout_for_every_series_with_history(result, known):
    pdf = result(forecasts.pretrained_zero_shot_forecast)
    train_means = known[~known.is_held].groupby("id").sales.mean()
    assert pdf.groupby("id").date.nunique().to_dict() == dict.fromkeys(
        train_means.index, 28
    )
    assert pdf.date.nunique() == 28 and pdf.date.max() == known.date.max()
    assert (pdf[["mean", "median", "q10", "q90"]] >= 0).all(axis=None)
    holdout_pdf = pdf.merge(known)
    assert (holdout_pdf.sales - holdout_pdf["median"]).abs().mean() < 0.9 * (
        holdout_pdf.sales - holdout_pdf.id.map(train_means).clip(0)
    ).abs().mean()
    assert (
        0.7
        <= holdout_pdf.sales.between(holdout_pdf.q10, holdout_pdf.q90).mean()
        <= 0.92
    )


def test_additive_components_sum_to_forecast(result):
    pdf = result(forecasts.trend_seasonal_forecast).dropna()
    np.testing.assert_allclose(
        pdf.prediction, (pdf.trend + pdf.weekly + pdf.yearly).clip(0), atol=1e-9
    )
    for _, series in pdf.assign(day=pd.to_datetime(pdf.date).dt.dayofyear).groupby(
        "id"
    ):
        assert series.groupby(series.day % 7).weekly.agg(np.ptp).max() < 1e-9
        assert (
            len(series) < 3
            or np.ptp(np.diff(series.trend) / np.diff(series.day)) < 1e-9
        )


def test_ensemble_is_weighted_sum_of_members(result):
    pdf = result(forecasts.ensemble_forecast).set_index(["id", "date"])
    np.testing.assert_allclose(
        pdf.prediction,
        sum(weight * pdf[name] for name, weight in ENSEMBLE_WEIGHTS.items()),
    )
    member_queries = {
        "boosted": forecasts.global_boosted_forecast,
        "additive": forecasts.trend_seasonal_forecast,
        "recurrent": forecasts.global_sequence_forecast,
    }
    for name, query in member_queries.items():
        member_predictions = result(query).set_index(["id", "date"]).prediction
        np.testing.assert_allclose(pdf[name], member_predictions[pdf.index], atol=1e-6)


def test_boosted_model_top_features_include_lag_or_rolling_feature(result):
    ranking = result(forecasts.boosted_feature_importance).sort_values("rank")
    assert list(ranking["rank"]) == list(range(1, 21))
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance_pct.sum() == pytest.approx(100)
    )
    assert ranking.feature[:5].str.match("lag_|rolling_").any()
    assert not {"sales", "wm_yr_wk", "price_lag1", "snap_ca", "lag_7", "step"} & set(
        ranking.feature
    )


@pytest.mark.parametrize("query", OUTLOOK_QUERIES)
def test_outlooks_cover_every_series_and_track_recent_sales(result, known, query):
    predictions = result(query).groupby("id")[OUTLOOK_QUERIES[query]]
    recent_means = known.groupby("id").tail(28).groupby("id").sales.mean()
    assert set(predictions.count()) == {28}
    assert predictions.mean()[recent_means.index].corr(recent_means) > 0.9
    assert predictions.mean()[recent_means.index].mean() == pytest.approx(
        recent_means.mean(), rel=0.25
    )


def test_served_intervals_have_one_half_width_per_series(result, known):
    pdf = result(forecasts.serve_series_forecasts)
    assert (pdf.q_hat.isna() == (pdf.id.map(known.groupby("id").size()) < 3)).all()
    assert pdf.groupby("id").q_hat.nunique().max() == 1
    np.testing.assert_allclose(pdf.lower, (pdf.forecast - pdf.q_hat).clip(0))
    np.testing.assert_allclose(pdf.upper, pdf.forecast + pdf.q_hat)


def test_intervals_meet_coverage_on_per_series_holdout(result, known):
    pdf = result(forecasts.holdout_model_comparison)
    lengths = known.groupby("id").size()
    assert pdf.groupby("id").size().to_dict() == dict.fromkeys(
        lengths.index[lengths > 56], 5
    )
    assert (pdf.mean_width.notna() == (pdf.id.map(lengths) > 80)).all()
    assert set(pdf[pdf.model_type == "Zero-shot"].model) == {"zeroshot"}
    assert (
        pdf[pdf.model_type == "Trained"].groupby("model").coverage_pct.mean().min() > 90
    )


def test_outlook_table_matches_served_forecasts(result):
    outlook_pdf = result(forecasts.model_outlook_table)
    served_pdf = result(forecasts.serve_series_forecasts)
    assert len(outlook_pdf) == 5 * len(served_pdf)
    joined_pdf = outlook_pdf[outlook_pdf.model == "boosted"].merge(
        served_pdf.astype({"date": str}), on=["id", "date"], how="right"
    )
    np.testing.assert_allclose(
        joined_pdf.forecast_x, joined_pdf.forecast_y, atol=0.0051
    )


def test_served_ensemble_is_weighted_sum_of_served_members(result):
    members = result(forecasts.model_outlook_table).pivot(
        index=["id", "date"], columns="model", values="forecast"
    )
    served = (
        result(forecasts.serve_ensemble_forecasts)
        .astype({"date": str})
        .set_index(["id", "date"])
        .forecast
    )
    assert SERVING_WEIGHTS == {"boosted": 0.45, "recurrent": 0.30, "zeroshot": 0.25}
    np.testing.assert_allclose(
        served[members.index],
        members[[*SERVING_WEIGHTS]] @ [*SERVING_WEIGHTS.values()],
        atol=0.0051,
    )


def test_residual_histogram_counts_sum_to_holdout_size_per_series(result, known):
    bin_counts = result(forecasts.series_residual_histogram).groupby("id").n_pairs
    lengths = known.groupby("id").size()
    assert bin_counts.sum().to_dict() == dict.fromkeys(lengths.index[lengths > 56], 28)
    assert set(bin_counts.size()) == {20}
