"""Streaming file sources, and backfills that replay stored tables through them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from shufflescope.sources.file_lists import count_files, read_binary_files
from shufflescope.sources.schemas import TABLE_SCHEMAS
from shufflescope.sources.tables import load_table
from shufflescope.sources.text import export_lines
from shufflescope.workspace import create_scratch_folder

BACKFILL_BATCHES = 3

# These tables are ingested as headerless text files; all others use Parquet.
_TEXT_TABLES = ("record_lines", "pair_lines")


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's rows from files arriving in ``path``, regardless of file age."""
    reader = spark.readStream.option("maxFileAge", "36500d").option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table in _TEXT_TABLES:
        return reader.text(path).withColumnRenamed("value", "line")
    return reader.schema(TABLE_SCHEMAS[table]).parquet(path)


def backfill(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay a stored table as a file stream in approximately ``num_batches`` micro-batches."""
    df = load_table(spark, data_dir, table)
    path = f"{create_scratch_folder(spark, 'backfill')}/{table}"
    rows_per_file = math.ceil(df.count() / num_batches)
    if table in _TEXT_TABLES:
        export_lines(df, path, lines_per_file=rows_per_file)
    else:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return read_table_stream(
        spark,
        path,
        table,
        math.ceil(count_files(read_binary_files(spark, path)) / num_batches),
    )
