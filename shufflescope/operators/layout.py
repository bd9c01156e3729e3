"""Skew-resistant global sorting and hash partitioning that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

PARTITION_ID = "partition_id"


def range_sort(
    frame: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Sort globally by ``keys``: range partition, then sort within each partition.

    Range partitioning cannot split equal keys, so it also uses ``spread_by``, which should uniquely
    identify a row. Without it, a hot key goes to a single task. If ``partitions`` is omitted, adaptive
    execution chooses the partition count.
    """
    range_cols = [*keys, *spread_by]
    partitioned = (
        frame.repartitionByRange(partitions, *range_cols)
        if partitions
        else frame.repartitionByRange(*range_cols)
    )
    return partitioned.sortWithinPartitions(*keys)


def sort_scan(
    scan: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Apply :func:`range_sort` to rows without an id, splitting equal keys by input position.

    The rows must come from a file scan with no shuffle in between. Only then does a retried task
    assign each row the same position, and so send it to the same partition.
    """
    indexed = scan.withColumn("_place", monotonically_increasing_id())
    return range_sort(indexed, keys, ["_place"], partitions).drop("_place")


def hash_partition(frame: DataFrame, key: str, partitions: int) -> DataFrame:
    """Assign a ``partition_id`` by hashing the key and cluster the rows by it, without sorting.

    Write the result partitioned by that column. A large partition is split across tasks, so the
    number of partitions does not limit parallelism.
    """
    return frame.withColumn(PARTITION_ID, _hash_partition_id(key, partitions)).hint(
        "rebalance", PARTITION_ID
    )


def hash_partition_and_sort(
    frame: DataFrame, key: str, partitions: int, row_id: Sequence[str]
) -> DataFrame:
    """Like :func:`hash_partition`, but each partition is sorted by key when its files are read in name order."""
    return range_sort(
        frame.withColumn(PARTITION_ID, _hash_partition_id(key, partitions)),
        [PARTITION_ID, key],
        row_id,
    )


def _hash_partition_id(key: str, partitions: int) -> Column:
    if partitions < 1:
        raise ValueError(f"A layout needs at least one partition, not {partitions}.")
    return pmod(xxhash64(key), lit(partitions)).cast("int")
