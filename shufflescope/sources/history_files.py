"""Read JSON documents exported from a history server, one document per file.

Bodies are kept as text, so a malformed document never fails a scan. Documents do not include their
application ID, so the IDs come from the partition folders::

    <lists>/app_id=<id>/<any name>
    <details>/app_id=<id>/stage_id=<n>/attempt_id=<n>/<any name>

A zero-byte file has an empty body, so it counts as unreadable like any other truncated document.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    max_by,
    regexp_extract,
    replace,
    struct,
    transform,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from shufflescope.functions.documents import parse_json_array
from shufflescope.sources.file_lists import find_empty_files, read_binary_files
from shufflescope.sources.positions import file_name, file_path
from shufflescope.sources.schemas import APPLICATION_JSON, TABLE_SCHEMAS
from shufflescope.sources.text import read_partitioned_text
from shufflescope.workspace import materialize

_log = logging.getLogger(__name__)


def read_stage_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``stage_lists`` table: each application's list of stage attempts."""
    return _read_documents(spark, path, TABLE_SCHEMAS["stage_lists"])


def read_stage_details(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``stage_details`` table: each stage attempt's map of tasks."""
    return _read_documents(spark, path, TABLE_SCHEMAS["stage_details"])


def read_app_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``app_polls`` table from saved pages of the application list.

    ``poll_id`` is the last number in the file name, or a hash of the path if there is none.
    ``fetched_at`` is the file's modification time, or the Unix epoch for an empty file.
    """
    pages = spark.read.schema("body STRING").text(
        path, wholetext=True, recursiveFileLookup=True
    )
    non_empty_pages = pages.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_modification_time AS fetched_at",
        "body",
    )
    empty_pages = find_empty_files(read_binary_files(spark, path)).selectExpr(
        "_file", "timestamp_seconds(0)", "''"
    )
    page_number = regexp_extract(file_name(), r"([0-9]+)[^0-9]*\z", 1).try_cast("long")
    return non_empty_pages.union(empty_pages).select(
        coalesce(page_number, xxhash64("_file")).alias("poll_id"), "fetched_at", "body"
    )


def read_applications(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``applications`` table from the pages of one listing, keeping the latest record per application.

    Logs a warning if any pages are unreadable. Use ``audits.find_unreadable_documents`` to identify them.
    """
    entries = parse_json_array("body", APPLICATION_JSON).alias("entries")
    pages = materialize(
        read_app_polls(spark, path).select("fetched_at", "poll_id", entries)
    )
    if unreadable_count := pages.filter(col("entries").isNull()).count():
        _log.warning(
            "Unreadable pages in %s: %d. The applications on them are missing.",
            path,
            unreadable_count,
        )
    applications = pages.select("fetched_at", "poll_id", inline("entries"))
    app_struct = struct(
        "name", transform("attempts", _to_attempt_struct).alias("attempts")
    )
    return (
        applications.filter(col("id").isNotNull())
        .groupBy(col("id").alias("app_id"))
        .agg(
            max_by(app_struct, struct("fetched_at", "poll_id", app_struct)).alias(
                "latest"
            )
        )
        .select("app_id", "latest.*")
    )


def _read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    def extract_partition_value(name: str) -> Column:
        encoded_value = regexp_extract(file_path(), f"(?s).*/{name}=([^/]*)/", 1)
        return coalesce(
            try_url_decode(replace(encoded_value, lit("+"), lit("%2B"))), encoded_value
        )

    id_fields = [field for field in StructType.fromDDL(schema) if field.name != "body"]
    documents = read_partitioned_text(spark, path, schema, whole_files=True).select(
        *(field.name for field in id_fields), "body"
    )
    empty_files = find_empty_files(read_binary_files(spark, path))
    return documents.union(
        empty_files.select(
            *(
                extract_partition_value(field.name).try_cast(field.dataType)
                for field in id_fields
            ),
            lit(""),
        )
    )


def _to_attempt_struct(attempt: Column) -> Column:
    return struct(
        attempt["startTime"].alias("start_time"),
        attempt["endTime"].alias("end_time"),
        attempt["sparkUser"].alias("spark_user"),
        attempt["completed"].alias("completed"),
    )
