"""Tests for the outputs of the coverage benchmark, dashboard model cards and nightly pipeline."""

from __future__ import annotations
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.config import Config
from shelfcast.models.sequence import GlobalSequence
from shelfcast.queries import forecasts
from shelfcast.sources.published import VersionedOutput
from shelfcast.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.frames import daily

SMALL_MODELS = {
    "boosted": {"trees": 2, "leaves": 16},
    "recursive_boosted": {"trees": 30, "learning_rate": 0.15},
    "arima": {"exact": False},
}


def written(spark, config: Config, name: str) -> pd.DataFrame:
    return pd.read_parquet(VersionedOutput(spark, config.path(name)).current()[-1].path)


def conformal_width(errors: pd.Series) -> float:
    return errors.abs().quantile(
        min(1, np.ceil(0.95 * (len(errors) + 1)) / len(errors))
    )


@pytest.fixture
def broken_network(monkeypatch):
    monkeypatch.setattr(GlobalSequence, "fit", lambda *_: 1 / 0)


def test_model_card_falls_back_to_series_mean_when_fit_fails(
    spark, odd_tables, broken_network
):
    cards_df = forecasts.dashboard_model_cards(
        spark, odd_tables, models=["recurrent"], horizon=7
    )
    expected_df = (
        Tables(spark, odd_tables)
        .values()
        .groupBy("id")
        .agg(F.greatest(F.avg("sales"), F.lit(0.0)).alias("forecast_mean"))
    )
    assert_same_rows(cards_df.select("id", "forecast_mean"), expected_df)
