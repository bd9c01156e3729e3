"""Build application, stage and task tables from event logs, similar to those in the Spark History Server."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, when

from shufflescope.eventlog import events
from shufflescope.eventlog.events import (
    ATTEMPT_KEY,
    LINE_KEY,
    VOLUME_COUNTERS,
    first_event,
    is_kind,
    succeeded,
)
from shufflescope.functions.columns import sum_where
from shufflescope.sources.output import append_new_rows
from shufflescope.workspace import materialize

TASK_FIELDS = [
    "stage_id",
    "attempt_id",
    "task_id",
    "host",
    "reason",
    "launch_ms",
    "finish_ms",
    *VOLUME_COUNTERS,
]


def applications(log: DataFrame) -> DataFrame:
    """Return one row per application, with its name, user, start and end times, and malformed line count."""
    lines = (
        events.decode_lines(log, "name", "spark_user", "timestamp_ms")
        .drop("line")
        .distinct()
    )
    apps = lines.groupBy("app_id").agg(
        first_event(
            events.APPLICATION_START, "name", "spark_user", "timestamp_ms"
        ).alias("start"),
        first_event(events.APPLICATION_END, "timestamp_ms").alias("end"),
        count("*").alias("n_lines"),
        count_if("damaged").alias("bad_lines"),
    )
    return apps.select(
        "app_id",
        "start.name",
        "start.spark_user",
        col("start.timestamp_ms").alias("start_ms"),
        col("end.timestamp_ms").alias("end_ms"),
        col("end").isNotNull().alias("finished"),
        "n_lines",
        "bad_lines",
    )


def build_stage_attempts(log: DataFrame) -> DataFrame:
    """Return one row per stage attempt, with its status and shuffle bytes summed over all its task-end events."""
    kinds = [events.TASK_END, events.STAGE_SUBMITTED, events.STAGE_COMPLETED]
    fields = [
        "stage_id",
        "attempt_id",
        "failure_reason",
        "reason",
        "read_bytes",
        "write_bytes",
    ]
    is_task_end = is_kind(events.TASK_END)
    is_stage_completed = is_kind(events.STAGE_COMPLETED)
    status = (
        when(bool_or(is_stage_completed & col("failure_reason").isNotNull()), "FAILED")
        .when(bool_or(is_stage_completed), "COMPLETE")
        .otherwise("ACTIVE")
    )
    return (
        events.read_events(log, kinds, *fields)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            status.alias("status"),
            count_if(is_task_end).alias("task_ends"),
            count_if(is_task_end & ~succeeded()).alias("failed_ends"),
            sum_where(is_task_end, "read_bytes").alias("read_bytes"),
            sum_where(is_task_end, "write_bytes").alias("write_bytes"),
        )
    )


def load_tasks(log: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append task-end events to a Parquet table, quarantine malformed lines, and return the table.

    The load is idempotent: previously loaded lines are skipped, so logs can be reloaded as they grow.
    """
    is_malformed = col("damaged")
    decoded = events.decode_lines(log, *TASK_FIELDS).filter(
        is_malformed | is_kind(events.TASK_END)
    )
    lines = materialize(
        decoded.withColumn("line", when(is_malformed, col("line")))
        .drop("kind")
        .distinct()
    )
    tasks = lines.filter(~is_malformed).select(*LINE_KEY, *TASK_FIELDS)
    append_new_rows(
        lines.filter(is_malformed).select(*LINE_KEY, "line"), quarantine_path, LINE_KEY
    )
    append_new_rows(tasks, table_path, LINE_KEY)
    return log.sparkSession.read.schema(tasks.schema).parquet(table_path)
