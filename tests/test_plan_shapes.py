"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from itertools import accumulate

import pytest

from shelfcast.models.sampling import ResampledPaths
from shelfcast.operators.history import build_future_dates, pack_history
from shelfcast.queries import accuracy, features, insights, upkeep
from shelfcast.sources.tables import Tables
from shelfcast.sources.uploads import MATRIX, validate_lines, parse_matrix_cells
from tests.frames import get_physical_plan


def get_plan_operators(df) -> list[str]:
    """Return the operator names in the physical plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_deduplicates_before_first_shuffle(spark, small_tables):
    operators = get_plan_operators(features.lag_features(spark, small_tables))
    assert operators[:3] == ["Scan", "HashAggregate", "Exchange"]


def test_rolling_features_read_three_columns_and_sort_once(spark, small_tables):
    df = features.rolling_features(spark, small_tables)
    assert "ReadSchema: struct<id:string,date:date,sales:int>" in get_physical_plan(df)
    assert get_plan_operators(df).count("Sort") == 1


def test_sequence_windows_shuffle_once(spark, small_tables):
    assert (
        get_plan_operators(features.sequence_windows(spark, small_tables)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [insights.monthly_volume, insights.sales_histogram, upkeep.series_gap_report],
)
def test_per_series_aggregations_shuffle_once(spark, small_tables, query):
    assert get_plan_operators(query(spark, small_tables)).count("Exchange") == 1


def test_price_join_precedes_explode_and_avoids_shuffled_hash_join(spark, small_tables):
    operators = get_plan_operators(features.price_features(spark, small_tables))
    assert "Exchange" not in operators[operators.index("Generate") :]
    assert "ShuffledHashJoin" not in get_plan_operators(
        insights.weekly_revenue(spark, small_tables)
    )


def test_scoring_pushes_down_forecast_log_date_range(spark, small_tables):
    plan = get_physical_plan(accuracy.fold_metrics(spark, small_tables))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,.*LessThanOrEqual\(date,", plan
    )


def get_lambda_bodies(df) -> list[str]:
    """Return the text of every lambda function in the physical plan."""
    plan, bodies = get_physical_plan(df), []
    for match in re.finditer(r"lambdafunction(?=\()", plan):
        depths = accumulate(
            {"(": 1, ")": -1}.get(char, 0) for char in plan[match.end() :]
        )
        bodies.append(plan[match.end() :][: list(depths).index(0)])
    return bodies


def test_arrays_are_not_recomputed_per_element(spark, small_tables):
    tables = Tables(spark, small_tables)
    validation_lambdas = get_lambda_bodies(
        parse_matrix_cells(validate_lines(tables.uploads(), MATRIX))
    )
    assert validation_lambdas and not [
        body for body in validation_lambdas if "split(" in body
    ]
    history_df = pack_history(tables.raw_daily())
    sampling_lambdas = get_lambda_bodies(
        ResampledPaths().summarize(history_df, build_future_dates(history_df))
    )
    assert sampling_lambdas and not [
        body
        for body in sampling_lambdas
        if ".day" in body and "lambdafunction" not in body
    ]
