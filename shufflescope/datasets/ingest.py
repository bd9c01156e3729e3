"""Load raw record lines into a typed table, quarantining malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shufflescope.functions.fields import RECORD_FIELDS, field_count
from shufflescope.operators.parsing import all_not_null, with_record
from shufflescope.sources.text import dataset_tag_column

STATUS_OK = "ok"

_STORED_SCHEMA = "line_no BIGINT, status STRING, id INT, value INT, skew_key INT, line STRING, dataset STRING"


def validate_records(lines: DataFrame) -> DataFrame:
    """Validate each line and set its ``status`` to 'ok', 'field_count' or 'bad_integer'.

    The three integer fields are populated only for valid lines, and the raw text only for invalid ones.
    """
    is_valid = all_not_null(*RECORD_FIELDS)
    status = (
        when(is_valid, STATUS_OK)
        .when(field_count(col("line")) == len(RECORD_FIELDS), "bad_integer")
        .otherwise("field_count")
    )
    return with_record(lines).select(
        "dataset",
        "line_no",
        status.alias("status"),
        *(when(is_valid, col(field)).alias(field) for field in RECORD_FIELDS),
        when(~is_valid, col("line")).alias("line"),
    )


def load_records(lines: DataFrame, table_path: str) -> None:
    """Load the datasets in ``lines`` with dynamic partition overwrite, leaving other datasets unchanged.

    Valid records and quarantined lines share the partition ``<table_path>/dataset=<tag>/``. One pass writes
    both and a reload overwrites both, so reloading a repaired file leaves no stale quarantined rows.
    """
    writer = (
        validate_records(lines)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("dataset").parquet(table_path)


def read_loaded_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Read every loaded line with its status. Filtering on ``dataset`` enables partition pruning."""
    stored_df = spark.read.schema(_STORED_SCHEMA).parquet(table_path)
    return stored_df.select(
        dataset_tag_column().alias("dataset"),
        "line_no",
        "status",
        *RECORD_FIELDS,
        "line",
    )


def read_valid_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the typed records that passed validation."""
    return (
        read_loaded_lines(spark, table_path)
        .filter(col("status") == STATUS_OK)
        .drop("status", "line")
    )


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the quarantined lines with their raw text and rejection reason."""
    return (
        read_loaded_lines(spark, table_path)
        .filter(col("status") != STATUS_OK)
        .drop(*RECORD_FIELDS)
    )
