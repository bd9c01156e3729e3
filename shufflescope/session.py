"""SparkSession setup for the CLI, and configuration helpers for the library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_CONF = "spark.shufflescope.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation takes longer than the operation itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resources come from ``settings`` or from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size of a file scan, in bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside the block and restore the previous ones afterwards."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_property(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a local property on the Spark jobs submitted inside the block. It appears in their events."""
    spark.sparkContext.setLocalProperty(key, value)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(key, None)


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, at_once: int
) -> list:
    """Call ``action`` on each item, with up to ``at_once`` calls running Spark jobs concurrently.

    Results are returned in input order. After a failure, calls that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        # Each call gets its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
