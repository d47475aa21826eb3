"""Versioned job outputs with atomic commits, so readers never see partial writes.

Each write goes to a new numbered directory under the output path and becomes visible once its commit
marker exists. A failed job therefore leaves the previous result intact, and a job can read a table
while it writes the next version. Each output supports one writer at a time.

A long-running writer, such as a stream, expires the old versions that it wrote itself. Versions
from earlier runs are never deleted; ``superseded`` lists them for use by a retention policy.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.broadcasts import filter_by_keys
from shelfcast.sources import files
from shelfcast.sources.csv_files import quoted, read_csv, write_csv
from shelfcast.sources.scratch import Workspace

log = logging.getLogger(__name__)

COMMIT_MARKER = "_FINISHED"
FULL, PART = "full", "part"
_VERSION_FOLDER_PATTERN = re.compile(rf"(\d+)-({FULL}|{PART})(?:-(.+))?")


class Version(NamedTuple):
    """A single write: either a full snapshot or an increment on top of earlier versions."""

    number: int
    kind: str
    label: str | None
    path: str


class VersionedOutput:
    """Manages the versions stored under one output path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: set[str] = set()

    def _versions(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_names(self.spark, self.path),
            ),
        )
        return [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _is_finished(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{COMMIT_MARKER}")

    def publish(
        self,
        write_fn: Callable[[Version], None],
        kind: str = FULL,
        label: str | None = None,
    ) -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        number = 1 + max((version.number for version in self._versions()), default=0)
        name = "-".join(filter(None, (f"{number:08d}", kind, label)))
        version = Version(number, kind, label, f"{self.path}/{name}")
        write_fn(version)
        files.write_text(self.spark, f"{version.path}/{COMMIT_MARKER}", "")
        self._written.add(version.path)
        log.info("Published %s", version.path)
        return version.path

    def current(self) -> list[Version]:
        """Return the latest committed snapshot and the increments committed after it, oldest first."""
        active = []
        for version in filter(self._is_finished, reversed(self._versions())):
            active.append(version)
            if version.kind == FULL:
                break
        return active[::-1]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            version.label == label and self._is_finished(version)
            for version in self._versions()
        )

    def superseded(self) -> list[str]:
        """Return the paths that readers no longer need: replaced versions and aborted writes."""
        active = self.current()
        latest = active[-1].number if active else 0
        return [
            version.path
            for version in self._versions()
            if version.number < latest and version not in active
        ]

    def expire(self) -> None:
        """Delete the superseded versions published by this instance."""
        for path in self._written.intersection(self.superseded()):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)


def find_superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the superseded versions of all outputs under ``folder``."""
    names = files.list_folders(spark, folder)
    if any(map(_VERSION_FOLDER_PATTERN.fullmatch, names)):
        return VersionedOutput(spark, folder).superseded()
    return [
        path
        for name in names
        for path in find_superseded_versions(spark, f"{folder}/{name}")
    ]


class StoredTable(VersionedOutput):
    """A Parquet table that supports replace, append and, given a ``key``, upsert.

    The current version directories contain exactly the table's rows, so any Parquet reader can read them
    directly. With a ``schema``, a table that has never been written reads as empty.
    """

    _upserted = FULL

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if schema else None

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        df = self._conform(df)
        path = self.publish(lambda version: self._write(df, version), FULL, label)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .select(*map(quoted, df.columns))
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, unless a write with the same label has already been committed."""
        if not (label and self.has(label)):
            self.publish(
                lambda version: self._write(self._conform(df), version), PART, label
            )

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert rows, replacing all stored rows with the same key. Idempotent per label, like ``append``.

        The rows are merged with those from ``read_near`` and written as a new version. Versions superseded by this
        instance's previous upsert are deleted, so their readers have only the time between the two upserts to finish.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by.")
        if label and self.has(label):
            return
        with Workspace(self.spark) as workspace:
            df = workspace.advance(self._conform(df))
            self.expire()
            unmatched_df = filter_by_keys(
                self.read_near(df), df.select(*self.key), "left_anti"
            )
            self.publish(
                lambda version: self._write(df.unionByName(unmatched_df), version),
                self._upserted,
                label,
            )

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        paths = [version.path for version in self.current()]
        return self._reader().parquet(*paths) if paths else self._empty()

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows whose keys appear in ``df``. By default, read the whole table."""
        return self.read()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema) if self.schema else self.spark.read

    def _write(self, df: DataFrame, version: Version) -> None:
        df.write.parquet(version.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*columns).limit(0)


def publish_report(report: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Publish a small report, such as one row per model, as a single CSV file and read it back."""
    spark = report.sparkSession
    sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    version_path = VersionedOutput(spark, path).publish(
        lambda version: write_csv(sorted_df, version.path)
    )
    return read_csv(spark, version_path, report.schema, multiline=True).fillna("")
