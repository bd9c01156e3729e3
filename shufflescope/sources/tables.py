"""Load tables from a benchmark data directory.

Each table is stored either as ``<name>.parquet`` or as raw files under ``<name>/``: text files,
event logs, JSON documents or CSV. Jobs request the format they need, and the data is loaded or
converted from whichever source exists.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shufflescope.sources import history_files, text
from shufflescope.sources.csv_tables import write_and_reload_csv, read_csv
from shufflescope.sources.event_files import read_event_log
from shufflescope.sources.folders import path_exists
from shufflescope.sources.schemas import TABLE_SCHEMAS
from shufflescope.workspace import create_scratch_folder

_RAW_READERS = {
    "record_lines": text.read_record_files,
    "pair_lines": text.read_pair_files,
    "event_log": read_event_log,
    "applications": history_files.read_applications,
    "app_polls": history_files.read_app_polls,
    "stage_lists": history_files.read_stage_lists,
    "stage_details": history_files.read_stage_details,
    "runtime_runs": partial(read_csv, schema=TABLE_SCHEMAS["runtime_runs"]),
    "shuffle_runs": partial(read_csv, schema=TABLE_SCHEMAS["shuffle_runs"]),
    "spill_runs": partial(read_csv, schema=TABLE_SCHEMAS["spill_runs"]),
}

_JSON_TABLE_KEYS = {
    "event_log": ["app_id", "line_no"],
    "stage_details": ["app_id", "stage_id", "attempt_id"],
}


def uses_raw_source(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether a table is read from raw files. Parquet takes precedence."""
    return (
        table_name in _RAW_READERS
        and not path_exists(spark, f"{data_dir}/{table_name}.parquet")
        and path_exists(spark, f"{data_dir}/{table_name}")
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory with its declared schema."""
    if uses_raw_source(spark, data_dir, table_name):
        return _RAW_READERS[table_name](spark, f"{data_dir}/{table_name}")
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return (
        _ensure_parallelism(df, _JSON_TABLE_KEYS[table_name])
        if table_name in _JSON_TABLE_KEYS
        else df
    )


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load multiple tables in the given order."""
    return [load_table(spark, data_dir, table_name) for table_name in table_names]


def get_text_dir(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a directory of headerless text files for ``record_lines`` or ``pair_lines``, exporting if needed."""
    if uses_raw_source(spark, data_dir, table_name):
        return f"{data_dir}/{table_name}"
    export_dir = f"{create_scratch_folder(spark, 'export')}/{table_name}"
    text.export_lines(load_table(spark, data_dir, table_name), export_dir)
    return export_dir


def get_datasets_dir(spark: SparkSession, data_dir: str) -> str:
    """Return a directory of record text files partitioned as ``dataset=<tag>/``, exporting if needed."""
    if uses_raw_source(spark, data_dir, "record_lines"):
        return f"{data_dir}/record_lines"
    export_dir = f"{create_scratch_folder(spark, 'export')}/record_lines"
    text.export_lines(
        load_table(spark, data_dir, "record_lines"), export_dir, ["dataset"]
    )
    return export_dir


def load_run_csv(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a run table from CSV, the report output format. A Parquet source is exported to CSV first."""
    df = load_table(spark, data_dir, table_name)
    if uses_raw_source(spark, data_dir, table_name):
        return df
    return write_and_reload_csv(
        df, f"{create_scratch_folder(spark, 'export')}/{table_name}"
    )


def _ensure_parallelism(df: DataFrame, partition_keys: list[str]) -> DataFrame:
    # JSON compresses well, so a few input splits can hold too much parsing work to leave to a few cores.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_keys)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
