"""Count and sum aggregations by key with different shuffle costs. Totals are 64-bit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shufflescope.session import get_shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 16


def count_by_key(frame: DataFrame, key: str) -> DataFrame:
    """Count rows per key as ``n``, with map-side partial aggregation."""
    return frame.groupBy(key).agg(count("*").alias("n"))


def sum_by_key(frame: DataFrame, key: str, value: str) -> DataFrame:
    """Sum ``value`` per key as ``total``, with map-side partial aggregation."""
    return frame.groupBy(key).agg(F.sum(value).alias("total"))


def group_then_sum(frame: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the same totals as :func:`sum_by_key`, but shuffle every value without map-side aggregation.

    Keys are salted to spread their values across all partitions, and only the subtotals are merged,
    so no task receives all rows of a hot key. The input must be read from files with no upstream shuffle;
    otherwise a retried task may assign rows to different salt buckets.
    """
    n_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(frame.sparkSession)
    salted_df = frame.select(
        key,
        value,
        pmod(xxhash64(monotonically_increasing_id()), lit(n_buckets)).alias("_share"),
    )
    subtotals = (
        salted_df.repartition(key, "_share")
        .groupBy(key, "_share")
        .agg(F.sum(value).alias("subtotal"))
    )
    return sum_by_key(subtotals, key, "subtotal")


def salted_totals(
    frame: DataFrame, key: str, value: str, row_id: Sequence[str], n_buckets: int = 64
) -> DataFrame:
    """Compute ``n`` and ``total`` per key using two-phase aggregation over ``n_buckets`` salt buckets.

    The salt is a hash of the ``row_id`` columns rather than a random number, so a retried task
    assigns each row to the same bucket.
    """
    salt = pmod(xxhash64(*row_id), lit(n_buckets)).alias("salt")
    subtotals = frame.groupBy(key, salt).agg(
        count("*").alias("n"), F.sum(value).alias("total")
    )
    return subtotals.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
