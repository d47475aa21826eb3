"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local, session_settings, task_count
from shelfcast.sources.files import resolve_hadoop_path

# Upstream shuffle files are no longer needed once an intermediate result is written.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Directories created in each open ``expiring_stages`` scope. A thread-local property identifies the innermost scope.
_pending_cleanup: dict[str, list[str]] = {}
_BLOCK = "shelfcast.expiringStages"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/shelfcast/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet, so that later reads can use column pruning and predicate pushdown."""
    path = new_scratch_path(rows.sparkSession, "stage")
    _register_for_cleanup(rows.sparkSession, path)
    return _written(rows, path)


@contextmanager
def expiring_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize`` and ``checkpoint_by_key`` outputs on exit. Use it around a whole job."""
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    outer_scope_id, _pending_cleanup[scope_id] = sc.getLocalProperty(_BLOCK), []
    sc.setLocalProperty(_BLOCK, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_BLOCK, outer_scope_id)
        for path in _pending_cleanup.pop(scope_id):
            _delete_directory(spark, path)


def _register_for_cleanup(spark: SparkSession, own_folder: str) -> None:
    _pending_cleanup.get(spark.sparkContext.getLocalProperty(_BLOCK), []).append(
        own_folder
    )


def _delete_directory(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to truncate their lineage. Use for results that are read back in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _get_checkpoint_path(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()


class Workspace:
    """A temporary directory for one job's intermediate results, deleted when the ``with`` block exits.

    Any result used after the block must be written elsewhere first, for example with ``materialize``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "work")
        self._state = None

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        for folder in filter(None, (self._folder, self._state)):
            _delete_directory(self.spark, folder)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write rows to the workspace and read them back, freeing the disk space used by their shuffle files."""
        with session_settings(self.spark, _DROP_SHUFFLES):
            return _written(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next iteration state, preserving partitioning and order, and delete the previous one."""
        state = checkpoint(state)
        previous_path = self._state
        self._state = _get_checkpoint_path(state)
        if previous_path:
            _delete_directory(self.spark, previous_path)
        return state


def checkpoint_by_key(rows: DataFrame, key: str, series: int = 0) -> DataFrame:
    """Checkpoint rows partitioned and sorted by ``key``, so that later joins and windows on it need no shuffle.

    For packed daily data, pass the series count as ``series`` to scale the number of partitions.
    """
    spark = rows.sparkSession
    isolated_session = rows.sparkSession.newSession()
    # A checkpoint loses its partitioning and ordering under AQE, or if its key is an alias that gets optimized away.
    # Disable AQE in a separate session so that queries on other threads are unaffected.
    for name, value in (
        spark.conf.getAll | {"spark.sql.adaptive.enabled": "false"} | _DROP_SHUFFLES
    ).items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    partitioned = (
        _bind_to_session(rows, isolated_session)
        .withColumnRenamed(key, "_key")
        .repartition(task_count(spark, series), "_key")
    )
    checkpointed = checkpoint(partitioned.sortWithinPartitions("_key"))
    _register_for_cleanup(spark, _get_checkpoint_path(checkpointed))
    return _bind_to_session(checkpointed, spark).withColumnRenamed("_key", key)


def _bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"shelfcast_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
