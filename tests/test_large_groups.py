"""Tests that the fallback plans for groups or lookups too large for one task return the same results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.broadcasts import BROADCAST_THRESHOLD_KEY
from shelfcast.operators.joins import materialize_lookup
from shelfcast.operators.ranking import GROUP_LIMIT_KEY, group_quantiles, with_rank
from shelfcast.queries import features, features_sql, uncertainty, uncertainty_sql
from tests.compare import assert_same_rows, run_sql
from tests.frames import create_df, get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(setting):
    setting(GROUP_LIMIT_KEY, 0)
    setting(BROADCAST_THRESHOLD_KEY, 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_ranks_are_contiguous_across_range_partitions(spark):
    df = spark.range(900).select(F.when(F.col("id") % 3 > 0, "hot").alias("key"), "id")
    ranked_pdf = with_rank(df, ["key"], "id").toPandas().sort_values("id")
    for _, group in ranked_pdf.groupby("key", dropna=False):
        assert list(group.before) == list(range(len(group)))
        assert set(group.group_size) == {len(group)}


def test_quantiles_are_exact_with_ties_and_tiny_groups(spark):
    rng = np.random.default_rng(5)
    groups = {
        "hot": rng.normal(size=3000),
        "ties": rng.poisson(0.4, 1000) * 1.0,
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    df = create_df(
        spark,
        [(key, x) for key, values in groups.items() for x in [*values, None]],
        "key string, x double",
    )
    levels = {
        f"at_{percent}": lambda _, percent=percent: percent / 100
        for percent in (0, 37, 95, 100)
    }
    results = group_quantiles(df, ["key"], F.col("x"), levels).collect()
    assert len(results) == len(groups)
    for key, *actual in results:
        values = groups[key]
        assert actual == pytest.approx(
            [len(values), np.mean(values), *np.percentile(values, [0, 37, 95, 100])]
        )


def test_lookup_is_broadcast_only_below_threshold(spark, setting):
    df = spark.range(100)
    assert "Broadcast" not in get_physical_plan(
        df.join(materialize_lookup(spark.range(10)), "id")
    )
    setting(BROADCAST_THRESHOLD_KEY, 1000)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(materialize_lookup(spark.range(10)), "id")
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            uncertainty.sample_path_summary,
            uncertainty_sql.SAMPLE_PATH_SUMMARY,
            id="paths",
        ),
        pytest.param(
            uncertainty.conformal_quantiles,
            uncertainty_sql.CONFORMAL_QUANTILES,
            id="conformal",
        ),
        pytest.param(
            uncertainty.conformal_by_series,
            uncertainty_sql.CONFORMAL_BY_SERIES,
            id="by series",
        ),
        pytest.param(
            features.target_encoding, features_sql.TARGET_ENCODING, id="means"
        ),
        pytest.param(features.label_encoding, features_sql.LABEL_ENCODING, id="labels"),
    ],
)
def test_queries_match_reference_sql(spark, odd_tables, query, statement):
    assert_same_rows(query(spark, odd_tables), run_sql(odd_tables, statement))
