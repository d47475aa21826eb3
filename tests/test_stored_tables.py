"""Tests for published tables and the jobs that merge into them."""

from __future__ import annotations

import datetime
import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfcast.operators.rolling import add_lags, add_rolling
from shelfcast.plans.refresh import FeatureStore
from shelfcast.session import run_concurrently
from shelfcast.sources import scratch
from shelfcast.sources.buckets import SeriesBuckets
from shelfcast.sources.published import StoredTable, find_superseded_versions
from tests.compare import assert_same_rows
from tests.frames import daily, day, create_df, get_physical_plan, generate_weekly_sales

TABLE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), ["key"], TABLE_SCHEMA)


def content(table: StoredTable) -> dict:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, table):
    assert content(table) == {}
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, table.path).read()


def test_upsert_keeps_latest_value_and_writes_plain_parquet(spark, table):
    table.replace(create_df(spark, [("a", 0), ("kept", 9)], TABLE_SCHEMA))
    for value in range(1, 5):
        table.upsert(
            create_df(spark, [("a", value), (f"new {value}", None)], TABLE_SCHEMA)
        )
        assert content(table) == {"a": value, "kept": 9} | {
            f"new {n}": None for n in range(1, value + 1)
        }
    assert len(table.current()) == len(table.superseded()) == 1
    assert dict(spark.read.parquet(table.current()[0].path).collect()) == content(table)


def test_upsert_is_idempotent_per_label(spark, table):
    table.upsert(create_df(spark, [("a", 1)], TABLE_SCHEMA), "monday")
    table.upsert(create_df(spark, [("a", 2)], TABLE_SCHEMA), "monday")
    assert content(table) == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [("a", 1)], TABLE_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("value", F.raise_error("lost")))
    assert content(table) == {"a": 1}
    table.replace(create_df(spark, [("b", 2)], TABLE_SCHEMA))
    assert content(table) == {"b": 2}


def test_refresh_rewrites_only_affected_rows_and_matches_full_rebuild(spark, tmp_path):
    def create_store(name: str) -> FeatureStore:
        return FeatureStore(
            spark, str(tmp_path / name), lags=(1, 3), windows=(4,), shift=2
        )

    final_df = daily(
        spark,
        {
            "a": generate_weekly_sales(60),
            "untouched": generate_weekly_sales(60),
            "new": [None],
        },
    )
    is_series_a = F.col("id") == "a"
    initial_df = final_df.filter(
        (F.col("id") != "new") & ~(is_series_a & (F.col("date") == day(10)))
    )
    initial_df = initial_df.withColumn(
        "sales", F.when(~(is_series_a & (F.col("date") == day(40))), F.col("sales"))
    )
    updates_df = final_df.filter(
        (is_series_a & F.col("date").isin(day(10), day(25), day(40)))
        | (F.col("id") == "new")
    )
    refreshed = create_store("refreshed")
    rebuilt = create_store("rebuilt")
    refreshed.build(initial_df)
    rebuilt.build(final_df)

    stale_keys = sorted(refreshed.stale_rows(updates_df).select("id", "date").collect())
    assert stale_keys == [
        *(("a", day(n)) for n in [*range(10, 16), *range(40, 46)]),
        ("new", day(0)),
    ]
    refreshed.refresh(updates_df)
    assert_same_rows(refreshed.table.read(), rebuilt.table.read())
    assert refreshed.stale_rows(updates_df).isEmpty()


def get_scanned_partitions(df) -> set[str]:
    """Return the quarters referenced by the physical plan's partition filters."""
    return set(
        re.findall(
            r"\b202\d[1-4]\b",
            re.sub(
                r"#\d+",
                "",
                " ".join(re.findall("PartitionFilters: .*", get_physical_plan(df))),
            ),
        )
    )


def test_bucketed_table_avoids_window_and_join_shuffles_across_sessions(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = daily(
        spark, {str(seed): generate_weekly_sales(60, seed) for seed in range(20)}
    )
    with pytest.raises(FileNotFoundError):
        SeriesBuckets(spark, str(tmp_path / "written")).read()
    written_df = SeriesBuckets(spark, str(tmp_path / "written")).replace(
        df.repartition("id")
    )
    # The copy is not registered in the catalog, which simulates reading the original from a new session.
    copied_df = SeriesBuckets(
        spark, str(shutil.copytree(tmp_path / "written", tmp_path / "it's a copy"))
    ).read()
    for bucketed_df in (written_df, copied_df):
        features_df = add_rolling(add_lags(bucketed_df))
        assert "Exchange" not in get_physical_plan(
            features_df.join(written_df.groupBy("id").count(), "id")
        )
        assert "SelectedBucketsCount: 1 out of" in get_physical_plan(
            features_df.filter("id = '7'")
        )
    assert_same_rows(features_df, add_rolling(add_lags(df)))


def test_versions_from_earlier_run_are_listed_but_not_deleted(spark, tmp_path):
    earlier, later = (
        StoredTable(spark, str(tmp_path / "served" / "model")) for _ in range(2)
    )
    for table in (earlier, later, later):
        table.replace(spark.range(1))
    later.expire()
    assert find_superseded_versions(spark, str(tmp_path)) == [
        f"{later.path}/00000001-full"
    ]
    assert later.read().count() == 1


def test_staged_data_is_deleted_on_context_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    retained_df = scratch.materialize(spark.range(1))
    with scratch.expiring_stages(spark), scratch.Workspace(spark) as workspace:
        assert workspace.stage(scratch.materialize(retained_df)).count() == 1
    assert len(list(tmp_path.glob("*/*"))) == retained_df.count() == 1


def test_context_deletes_data_staged_by_its_own_jobs_but_not_by_other_threads(spark):
    df = daily(spark, {"a": [1], "b": [2]})
    with ThreadPoolExecutor(1) as pool:
        pool.submit(df.count).result()
        with scratch.expiring_stages(spark):
            other_thread_df = pool.submit(scratch.materialize, df).result()
            scoped_df = run_concurrently(
                spark, {"job": lambda: scratch.checkpoint_by_key(df, "id")}
            )["job"]
            assert (
                scoped_df.sparkSession is spark
                and "Exchange" not in get_physical_plan(scoped_df.groupBy("id").count())
            )
            assert scoped_df.count() == 2
    assert other_thread_df.count() == 2
    with pytest.raises(Exception, match="FileNotFound"):
        scoped_df.count()


def test_refresh_scans_only_required_partitions_despite_long_gaps(spark, tmp_path):
    refreshed, rebuilt = (
        FeatureStore(spark, str(tmp_path / name)) for name in ("refreshed", "rebuilt")
    )
    final_df = daily(
        spark,
        {
            "steady": generate_weekly_sales(900),
            "paused": [*generate_weekly_sales(120), *[None] * 779, 1],
        },
    ).dropna()
    refreshed.build(final_df.filter(F.col("date") < day(899)))
    rebuilt.build(final_df)
    for series_id, expected_partitions in (
        ("steady", {"20244", "20251", "20252"}),
        ("paused", {"20231", "20232", "20252"}),
    ):
        updates_df = final_df.filter(
            (F.col("date") == day(899)) & (F.col("id") == series_id)
        )
        assert (
            get_scanned_partitions(refreshed.stale_rows(updates_df))
            == expected_partitions
        )
        refreshed.refresh(updates_df)
    assert_same_rows(refreshed.table.read(), rebuilt.table.read())
