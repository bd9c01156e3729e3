"""Shared helpers for writing output folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from shufflescope.sources.folders import path_exists


def create_writer(df: DataFrame, overwrite: bool = False) -> DataFrameWriter:
    """Create a writer that adds a ``_SUCCESS`` marker and fails on an existing folder unless ``overwrite`` is set."""
    return (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only the rows whose keys are not yet in the Parquet table, so that loads are idempotent."""
    spark = df.sparkSession
    if path_exists(spark, path):
        existing_df = spark.read.schema(df.schema).parquet(path)
        df = df.join(existing_df, list(keys), "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)
