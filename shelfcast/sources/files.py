"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
