"""Decode and flatten saved history-server documents.

An unreadable body decodes to null and never fails a job. The reports and audits take decoded
documents, so a job that runs several of them only needs to decode once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, map_keys, posexplode

from shufflescope.functions.columns import array_sum, evaluate_once, zero_if_null
from shufflescope.functions.documents import parse_json_array, parse_json_object
from shufflescope.functions.times import to_gmt_timestamp
from shufflescope.sources.csv_tables import write_csv
from shufflescope.sources.schemas import (
    APPLICATION_JSON,
    STAGE_DETAIL_JSON,
    STAGE_JSON,
    STAGE_SPILL_JSON,
)
from shufflescope.workspace import materialize

ATTEMPT_KEY = ["app_id", "stage_id", "attempt_id"]


def decode_polls(polls: DataFrame) -> DataFrame:
    """Replace ``body`` with ``content``: the page's array of applications."""
    return _decode(polls, parse_json_array("body", APPLICATION_JSON))


def decode_stage_lists(stage_lists: DataFrame) -> DataFrame:
    """Replace ``body`` with ``content``: the application's array of stage attempts."""
    return _decode(stage_lists, parse_json_array("body", STAGE_JSON))


def decode_stage_details(stage_details: DataFrame) -> DataFrame:
    """Replace ``body`` with ``content``: a struct with the stage attempt's map of tasks."""
    return _decode(stage_details, parse_json_object("body", STAGE_DETAIL_JSON))


def decode_stage_spills(stage_details: DataFrame) -> DataFrame:
    """Like :func:`decode_stage_details`, but parse only the two counters that :func:`sum_task_spills` needs."""
    return _decode(stage_details, parse_json_object("body", STAGE_SPILL_JSON))


def unreadable(decoded: DataFrame) -> DataFrame:
    """Return the distinct keys of the documents that could not be decoded."""
    return decoded.filter(col("content").isNull()).drop("content").distinct()


def report_unreadable(
    decoded: DataFrame, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Write the keys of unreadable documents as CSV and return all documents, materialized to avoid decoding twice."""
    materialized = materialize(decoded)
    write_csv(unreadable(materialized), output_path, overwrite)
    return materialized


def explode_poll_entries(polls: DataFrame) -> DataFrame:
    """Explode each readable page into one row per application, with its first attempt's timestamps as raw strings."""
    exploded = polls.select(
        "poll_id", "fetched_at", posexplode("content").alias("place", "entry")
    )
    attempt = get("entry.attempts", 0)
    return exploded.select(
        "poll_id",
        "fetched_at",
        (col("place") + 1).alias("position"),
        col("entry.id").alias("app_id"),
        col("entry.name").alias("name"),
        zero_if_null(array_size("entry.attempts")).alias("n_attempts"),
        attempt["startTime"].alias("start_time"),
        attempt["endTime"].alias("end_time"),
        attempt["completed"].alias("completed"),
    )


def extract_applications(polls: DataFrame) -> DataFrame:
    """Return one typed row per application on each readable page, deduplicating redelivered pages."""
    return (
        explode_poll_entries(polls)
        .select(
            "poll_id",
            "position",
            "app_id",
            "name",
            "n_attempts",
            to_gmt_timestamp(col("start_time")).alias("started_at"),
            to_gmt_timestamp(col("end_time")).alias("ended_at"),
            "completed",
        )
        .distinct()
    )


def extract_stages(stage_lists: DataFrame) -> DataFrame:
    """Return one row per listed stage attempt. An empty or unreadable list yields a placeholder at ``position`` 0."""
    exploded = stage_lists.selectExpr(
        "app_id",
        "content IS NOT NULL AS readable",
        "posexplode_outer(content) AS (place, stage)",
    )
    return exploded.selectExpr(
        "app_id",
        "coalesce(place + 1, 0) AS position",
        "readable",
        "stage.stageId AS stage_id",
        "stage.attemptId AS attempt_id",
        "stage.status",
        "IF(place IS NULL, NULL, coalesce(stage.shuffleReadBytes, 0)) AS read_bytes",
        "IF(place IS NULL, NULL, coalesce(stage.shuffleWriteBytes, 0)) AS write_bytes",
    )


def extract_tasks(stage_details: DataFrame) -> DataFrame:
    """Return one row per task in each readable stage detail. Missing counters default to 0."""
    tasks = stage_details.selectExpr(
        *ATTEMPT_KEY, "explode(content.tasks) AS (id, task)"
    )
    return tasks.selectExpr(
        *ATTEMPT_KEY,
        "try_cast(id AS BIGINT) AS task_id",
        "task.host",
        "coalesce(task.taskMetrics.executorRunTime, 0) AS run_ms",
        "coalesce(task.taskMetrics.memoryBytesSpilled, 0) AS memory_spill_bytes",
        "coalesce(task.taskMetrics.diskBytesSpilled, 0) AS disk_spill_bytes",
    )


def sum_task_shuffle_bytes(stage_details: DataFrame) -> DataFrame:
    """Return the task count and shuffle byte totals for each readable stage detail.

    The sums are computed within each document, which avoids exploding or shuffling task rows.
    """
    read_bytes = _sum_task_metric(
        "shuffleReadMetrics.remoteBytesRead"
    ) + _sum_task_metric("shuffleReadMetrics.localBytesRead")
    return stage_details.filter("content IS NOT NULL").select(
        *ATTEMPT_KEY,
        zero_if_null(array_size(map_keys("content.tasks")))
        .cast("long")
        .alias("n_tasks"),
        read_bytes.alias("task_read_bytes"),
        _sum_task_metric("shuffleWriteMetrics.bytesWritten").alias("task_write_bytes"),
    )


def sum_task_spills(stage_details: DataFrame) -> DataFrame:
    """Sum memory and disk spill within each readable stage detail, like :func:`sum_task_shuffle_bytes`."""
    return stage_details.filter("content IS NOT NULL").select(
        *ATTEMPT_KEY,
        _sum_task_metric("memoryBytesSpilled").alias("memory_spill_bytes"),
        _sum_task_metric("diskBytesSpilled").alias("disk_spill_bytes"),
    )


def _sum_task_metric(metric: str) -> Column:
    return array_sum(f"map_values(content.tasks).taskMetrics.{metric}")


def _decode(documents: DataFrame, content: Column) -> DataFrame:
    return documents.select("*", evaluate_once(content).alias("content")).drop("body")
