"""Storage for daily rows, bucketed by series so that downstream jobs avoid a shuffle.

Spark only uses bucketing for catalog tables. The session's in-memory catalog is sufficient: each version's
name encodes its bucket count, so any later session can re-register the table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from shelfcast.session import task_count
from shelfcast.sources.files import resolve_hadoop_path
from shelfcast.sources.published import VersionedOutput, Version

_LABEL = "buckets"


class SeriesBuckets(VersionedOutput):
    """Parquet files bucketed by ``id`` and sorted by ``id`` and ``date``, also readable as plain Parquet.

    Per-series windows and aggregations, and joins on ``id`` to a table with the same bucket count, need no shuffle.
    Each bucket is then read by one task, so use enough buckets. The calendar bounds the size of any single series.
    """

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` with one bucket per shuffle partition and return the stored table.

        The input is not repartitioned. If it is already partitioned by ``id``, like ``SalesMatrix.to_long`` output,
        each task writes one bucket; otherwise each task writes a file for every bucket.
        """
        num_buckets = task_count(self.spark)

        def write_version(version: Version) -> None:
            writer = df.write.bucketBy(num_buckets, "id").sortBy("id", "date")
            writer.saveAsTable(
                self._name(version), format="parquet", path=self._location(version)
            )

        self.publish(write_version, label=f"{num_buckets}{_LABEL}")
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest version through the catalog so that the optimizer can use its bucketing."""
        if not (versions := self.current()):
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        table_name = self._name(versions[-1])
        num_buckets = int(versions[-1].label.removesuffix(_LABEL))
        if not self.spark.catalog.tableExists(table_name):
            location = (
                self._location(versions[-1]).replace("\\", "\\\\").replace("'", "\\'")
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({self.spark.read.parquet(versions[-1].path).schema.toDDL()}) "
                f"USING parquet CLUSTERED BY (id) SORTED BY (id, date) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
        return self.spark.table(table_name)

    def _location(self, version: Version) -> str:
        """Return the fully qualified path, since the catalog resolves relative paths against the warehouse."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, version.path)
        return fs.makeQualified(hadoop_path).toString()

    def _name(self, version: Version) -> str:
        return f"shelfcast_{hashlib.sha256(self._location(version).encode()).hexdigest()[:24]}"
