"""Write hash-partitioned Parquet tables with one directory per partition.

These layouts are the table-level equivalents of a hash shuffle, which only co-locates equal keys, and
a sort shuffle, which also sorts them. Both use the session's shuffle manager.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shufflescope.operators.layout import (
    PARTITION_ID,
    hash_partition,
    hash_partition_and_sort,
)
from shufflescope.sources.output import create_writer
from shufflescope.sources.positions import part_file_number, with_file_position


def write_hash_partitioned(
    df: DataFrame, key: str, partitions: int, path: str, overwrite: bool = False
) -> DataFrame:
    """Write rows hash-partitioned by ``key`` and read them back with their ``partition_id``."""
    return _write_and_reload(hash_partition(df, key, partitions), path, overwrite)


def write_sorted_partitions(
    df: DataFrame,
    key: str,
    partitions: int,
    row_id: Sequence[str],
    path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write hash partitions sorted by ``key`` and read the rows back with a 1-based ``position`` per partition."""
    stored_df = _write_and_reload(
        hash_partition_and_sort(df, key, partitions, row_id), path, overwrite
    )
    return with_file_position(
        stored_df, "position", within=[PARTITION_ID], file_order=[part_file_number()]
    )


def _write_and_reload(
    partitioned_df: DataFrame, path: str, overwrite: bool
) -> DataFrame:
    create_writer(partitioned_df, overwrite).partitionBy(PARTITION_ID).parquet(path)
    return partitioned_df.sparkSession.read.schema(partitioned_df.schema).parquet(path)
