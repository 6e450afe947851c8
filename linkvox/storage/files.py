"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and authority so it resolves consistently on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of files matching a glob relative to `folder`. Intended for small result sets."""
    file_system, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
        if status.isFile()
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def claim(spark: SparkSession, folder: str, name: str) -> bool:
    """Atomically create `folder` with the marker file `name`. Return False if another writer created it first.

    Uses an atomic rename of a staging folder, which never overwrites a non-empty folder.
    """
    file_system, hadoop_path = _resolve(spark, folder)
    if file_system.exists(hadoop_path):
        return False
    staging_folder = f"{hadoop_path.getParent().toString()}/_draft-{name}"
    create_marker(spark, f"{staging_folder}/{name}")
    file_system.rename(_resolve(spark, staging_folder)[1], hadoop_path)
    return name in list_names(spark, folder)
