"""Helpers for folders and small files on any file system that Spark can read."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Placeholder that Spark uses in partition folder names for an empty or null value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, with scheme and host, so it resolves the same way on every node."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def is_local_filesystem(spark: SparkSession, location: str) -> bool:
    """Return whether a location is on the local file system (the ``file`` scheme)."""
    file_system, _ = resolve_hadoop_path(spark, location)
    return file_system.getUri().getScheme() == "file"


def has_partition_folders(spark: SparkSession, parent: str) -> bool:
    """Return whether any ``<column>=<value>`` folder exists directly under ``parent``."""
    file_system, pattern = resolve_hadoop_path(spark, f"{parent}/*=*")
    return bool(file_system.globStatus(pattern))


def list_partition_values(spark: SparkSession, parent: str, column: str) -> list[str]:
    """Return the partition values of the ``<column>=<value>`` folders directly under ``parent``."""
    file_system, pattern = resolve_hadoop_path(spark, f"{parent}/{column}=*")
    names = [
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    ]
    return [
        unquote(name.split("=", 1)[1]).replace(_HIVE_DEFAULT_PARTITION, "")
        for name in names
    ]


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders directly under ``parent`` that contain a ``_SUCCESS`` marker."""
    file_system, marker_pattern = resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_pattern) or []
    )
