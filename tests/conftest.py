from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from shelfcast.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Compilation and memory page allocation dominate runtime on tiny inputs, so reduce both.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_settings(spark, {name: str(value)})
        )


@pytest.fixture
def lose_executors_after(spark, monkeypatch):
    """Simulate executor loss by dropping all cached blocks and shuffle outputs every N calls to a method."""
    java_context = spark.sparkContext._jsc

    def simulate_executor_loss() -> None:
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def patch_method(target_class: type, method_name: str, every: int = 1) -> list[str]:
        original_method = getattr(target_class, method_name)
        calls = []

        def wrapper(*args, **kwargs):
            result = original_method(*args, **kwargs)
            if len(calls) % every == 0:
                simulate_executor_loss()
            calls.append(method_name)
            return result

        monkeypatch.setattr(target_class, method_name, wrapper)
        return calls

    return patch_method


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)
