"""Spark session configuration and job execution helpers."""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from operator import add
from typing import TypeVar

from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")
Rows = TypeVar("Rows", DataFrame, RDD)

# Performance settings that never affect query results.
TUNING_CONF = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which makes wide feature rows several times slower to process.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Concurrent writers let a task write up to this many period partitions without sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
}
_STATIC_CONF = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints, which streaming jobs create for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_FAN_IN = 32
# Number of series, each with a few years of daily rows, that a task can sort and featurize without spilling.
SERIES_PER_TASK = 400


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**_STATIC_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, _shuffle_partitions(spark))
    for key, value in get_missing_tuning_conf(spark).items():
        spark.conf.set(key, value)
    return spark


def get_missing_tuning_conf(spark: SparkSession) -> dict[str, str]:
    """Return the ``TUNING_CONF`` entries that are not explicitly set on the session."""
    return {
        key: value
        for key, value in TUNING_CONF.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) != settings[key]
    }
    for key in previous_conf:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to the core count instead of 200 in local mode."""
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def task_count(spark: SparkSession, num_series: int = 0) -> int:
    """Return the task count for a small but compute-heavy stage whose partitions AQE would otherwise coalesce.

    If the stage explodes series into daily rows, pass ``num_series`` to scale the task count accordingly.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        _shuffle_partitions(spark),
        math.ceil(num_series / SERIES_PER_TASK),
    )


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


@contextmanager
def cached(rows: Rows) -> Iterator[Rows]:
    """Persist a DataFrame or RDD and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def tree_sum(partial_sums: RDD):
    """Sum one array per partition with ``treeReduce``, using enough depth to limit fan-in to a few dozen."""
    return partial_sums.treeReduce(
        add, int(math.log(partial_sums.getNumPartitions(), _FAN_IN)) + 1
    )


def _submit_jobs(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]], max_workers: int
) -> dict[Name, Future[Result]]:
    with ThreadPoolExecutor(max_workers) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]], max_workers: int = 4
) -> dict[Name, Result]:
    """Run independent jobs concurrently. Wait for all to finish, then raise the first failure, if any."""
    return {
        name: future.result()
        for name, future in _submit_jobs(spark, jobs, max_workers).items()
    }


def run_skipping_failures(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]], max_workers: int = 4
) -> dict[Name, Result]:
    """Run independent jobs concurrently. Failed jobs are logged and omitted from the result."""
    results = {}
    for name, future in _submit_jobs(spark, jobs, max_workers).items():
        try:
            results[name] = future.result()
        except Exception:
            log.exception("%s failed and is skipped", name)
    return results
