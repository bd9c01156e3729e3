"""Read and write headerless, unquoted text files, with one row per line in a ``line`` column."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from shufflescope.functions.fields import (
    RECORD_FIELDS,
    format_pair,
    parse_formatted_key,
    parse_formatted_value,
)
from shufflescope.sources.folders import get_qualified_uri, has_partition_folders
from shufflescope.sources.output import create_writer
from shufflescope.sources.positions import (
    ROW_BITS,
    file_path,
    part_file_number,
    with_file_position,
)

RECORD_SCHEMA = "id BIGINT, value INT, skew_key INT"

# Readers strip one byte-order mark (BOM) from the start of a file.
_BYTE_ORDER_MARK = "\ufeff"
_BOM_LINES_PER_FILE = 10_000


def read_lines(
    spark: SparkSession, path: str | list[str], **options: bool | str
) -> DataFrame:
    """Read lines from a text file or recursively from a directory. ``options`` are passed to Spark's reader."""
    return (
        spark.read.schema("line STRING")
        .options(recursiveFileLookup=True, **options)
        .text(path)
    )


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read an output directory's lines with their 1-based ``position`` and source ``partition_id``."""
    part_number = part_file_number()
    lines = read_lines(spark, path)
    return with_file_position(
        lines,
        "position",
        file_order=[part_number],
        file_columns={"partition_id": part_number},
    )


def read_partitioned_text(
    spark: SparkSession, path: str, schema: str, whole_files: bool = False
) -> DataFrame:
    """Read text from ``<column>=<value>`` partitions. ``schema`` lists the partition columns and one text column."""
    df = spark.read.schema(schema).text(path, wholetext=whole_files)
    if has_partition_folders(spark, path):
        return df
    if df.inputFiles():
        raise ValueError(
            f"The files in {path} must lie in <column>=<value> folders for: {schema}"
        )
    return df.limit(0)


def read_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Read ``dataset`` and ``line`` from ``<path>/dataset=<tag>/``. Filters on the tag use partition pruning."""
    lines = read_partitioned_text(spark, path, "line STRING, dataset STRING")
    return lines.select(dataset_tag_column().alias("dataset"), "line")


def dataset_tag_column() -> Column:
    """Return the ``dataset`` partition value, restoring the empty tag that Spark reads as null."""
    return coalesce("dataset", lit(""))


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``record_lines`` table from text files partitioned by dataset."""
    lines = with_file_position(
        read_datasets(spark, path), "line_no", ["dataset"], first=0
    )
    return lines.select("dataset", "line_no", "line")


def read_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``pair_lines`` table from a directory of pair files. ``file_name`` is relative to ``path``."""
    depth = urlsplit(get_qualified_uri(spark, path)).path.rstrip("/").count("/")
    file_columns = {
        "file_name": regexp_replace(
            file_path(), rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{depth}}}", ""
        )
    }
    lines = with_file_position(
        read_lines(spark, path),
        "line_no",
        ["file_name"],
        first=0,
        file_columns=file_columns,
    )
    return lines.select("file_name", "line_no", "line")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Typed records from generated ``id,value,skew_key`` files. A malformed line is an error."""
    return spark.read.schema(RECORD_SCHEMA).csv(path, mode="FAILFAST")


def read_generated_datasets(spark: SparkSession, path: str) -> DataFrame:
    """Read typed records and their ``dataset`` tag from generated files partitioned by dataset."""
    records = spark.read.schema(f"{RECORD_SCHEMA}, dataset STRING").csv(
        path, mode="FAILFAST"
    )
    return records.select(dataset_tag_column().alias("dataset"), *RECORD_FIELDS)


def read_totals(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Parse aggregated ``(key,value)`` output into key and value columns, keeping the original ``line``."""
    line = col("line")
    return read_lines(spark, path).select(
        parse_formatted_key(line).alias(key),
        parse_formatted_value(line).alias(value),
        line,
    )


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the ``line`` column unchanged. Sort order is preserved when the files are read in name order.

    If a file's first line starts with a BOM, an extra BOM is prepended so the original is preserved on read.
    """
    line = col("line")
    is_first_line = monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1) == 0
    escaped_line = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )
    writer = create_writer(
        lines.select(escaped_line.otherwise(line).alias("line")), overwrite
    )
    writer.option("maxRecordsPerFile", 0).text(path)


def export_lines(
    lines: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    lines_per_file: int = 0,
) -> None:
    """Export a table's lines to a new directory. Line contents round-trip exactly, but order is not preserved."""
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    plain_df, bom_df = (
        lines.filter(condition).select(*partition_cols, "line")
        for condition in (~has_bom, has_bom)
    )
    create_writer(plain_df).option("maxRecordsPerFile", lines_per_file).partitionBy(
        *partition_cols
    ).text(path)
    if not bom_df.isEmpty():
        # Write BOM-prefixed lines to separate files with an extra leading BOM. Each file is written as a single row.
        chunked_df = bom_df.withColumn(
            "file", expr(f"monotonically_increasing_id() div {_BOM_LINES_PER_FILE}")
        )
        content = concat(lit(_BYTE_ORDER_MARK), array_join(collect_list("line"), "\n"))
        files_df = (
            chunked_df.groupBy(*partition_cols, "file")
            .agg(content.alias("line"))
            .drop("file")
        )
        files_df.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
            *partition_cols
        ).text(path)


def write_totals(
    totals: DataFrame, path: str, key: str, value: str, overwrite: bool = False
) -> None:
    """Write an aggregate as ``(key,value)`` lines."""
    write_lines(totals.select(format_pair(key, value).alias("line")), path, overwrite)


def write_records(records: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write records as headerless CSV, partitioned by ``dataset`` if that column is present."""
    partition_cols = [column for column in records.columns if column == "dataset"]
    lines = records.select(
        *partition_cols, concat_ws(",", *RECORD_FIELDS).alias("line")
    )
    create_writer(lines, overwrite).partitionBy(partition_cols).text(path)
