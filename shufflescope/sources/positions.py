"""Compute row positions across a sequence of files without sorting, shuffling or copying the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    regexp_extract,
    shiftright,
    substring_index,
)

from shufflescope.sources.file_lists import count_files
from shufflescope.workspace import materialize

# With 128 MiB splits, this many offsets cover about 120 TiB.
_MAX_BROADCAST_SPLITS = 1_000_000
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_BITS = 33


def file_path() -> Column:
    """Return the decoded file path, for use in ``file_columns`` and ``file_order`` of :func:`with_file_position`."""
    # Paths are URL-encoded, except that a plus sign is literal.
    return expr("url_decode(replace(_file, '+', '%2B'))")


def file_name() -> Column:
    """Return the last segment of :func:`file_path`."""
    return substring_index(file_path(), "/", -1)


def part_file_number() -> Column:
    """Return the index of the partition that Spark wrote the file from, parsed from :func:`file_name`."""
    return regexp_extract(file_name(), r"\Apart-([0-9]+)", 1).try_cast("int")


def with_file_position(
    scan: DataFrame,
    position_column: str,
    within: Sequence[str] = (),
    first: int = 1,
    file_order: Sequence[Column] = (),
    file_columns: Mapping[str, Column] | None = None,
    may_grow: bool = False,
) -> DataFrame:
    """Add ``position_column``, numbering a file scan's rows from ``first`` in storage order, and any ``file_columns``.

    Files are ordered by ``file_order`` and then by path. Numbering restarts for each value of the ``within``
    columns, which must be constant per file. One pass counts the rows in each split, and a second applies the
    split offsets. Set ``may_grow`` if files can grow between passes; they are then read once and materialized.
    """
    file_columns = file_columns or {}
    scan_with_ids = scan.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _row",
    )
    pinned_scan, num_partitions = _with_pinned_splits(scan_with_ids)
    rows = (materialize(pinned_scan) if may_grow else pinned_scan).withColumn(
        "_task", shiftright("_row", ROW_BITS)
    )
    splits = (
        rows.groupBy(
            "_file",
            "_split",
            "_task",
            *(column for column in within if column not in file_columns),
        )
        .agg(F.min("_row").alias("_first_row"), F.max("_row").alias("_last_row"))
        .withColumns(file_columns)
    )
    split_window = Window.partitionBy(*within).orderBy(*file_order, "_file", "_split")
    cumulative_row_count = (
        expr("sum(_last_row - _first_row + 1)")
        .over(split_window)
        .alias("_rows_through")
    )
    offsets = materialize(
        splits.select(
            "_task", "_first_row", "_last_row", *file_columns, cumulative_row_count
        )
    )
    # Only a file's last split can share a partition, so the split count is at most partitions plus files.
    if num_partitions + count_files(scan) <= _MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    position = expr(f"_rows_through - (_last_row - _row) - 1 + {first}").alias(
        position_column
    )
    rows_with_offsets = rows.join(offsets, "_task").filter(
        "_row BETWEEN _first_row AND _last_row"
    )
    return rows_with_offsets.select(*scan.columns, *file_columns, position)


def _with_pinned_splits(scan: DataFrame) -> tuple[DataFrame, int]:
    """Return the scan with its input splits fixed, and its number of partitions.

    Spark sizes splits from the cluster's parallelism at query time, so row IDs could otherwise differ between queries.
    """
    spark = scan.sparkSession
    internal_rdd = scan._jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, scan._jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark), internal_rdd.getNumPartitions()
