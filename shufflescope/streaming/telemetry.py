"""Streaming cluster metrics from event logs that may contain late or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count_if,
    explode,
    lit,
    timestamp_millis,
    when,
)

from shufflescope.eventlog import events
from shufflescope.eventlog.events import LINE_KEY, first_event, is_kind
from shufflescope.eventlog.runs import RUN_FIELDS, RUN_KINDS, run_totals
from shufflescope.functions.columns import floor_div, sum_where
from shufflescope.functions.times import MS_PER_MINUTE
from shufflescope.streaming.live_table import LiveTable


def runs(log: DataFrame, folder: str) -> LiveTable:
    """Build a live table of state, runtime, shuffle volume and spill per application."""
    run_events = events.read_raw_events(log, RUN_KINDS, *RUN_FIELDS).dropDuplicates(
        LINE_KEY
    )
    return LiveTable(
        run_totals(run_events).drop("start_ms", "end_ms"), ["app_id"], folder
    )


def shuffle_windows(log: DataFrame, folder: str, minutes: int = 10) -> LiveTable:
    """Aggregate task ends, active applications, shuffle traffic and spill in tumbling windows of task finish time.

    Streaming aggregations do not support exact distinct counts. To count applications, each task end event
    emits an extra row with a null line number; deduplication leaves one such row per application and window.
    """
    metrics = ["read_bytes", "write_bytes", "disk_spill_bytes"]
    window_ms = minutes * MS_PER_MINUTE
    exploded_df = events.read_raw_events(
        log, [events.TASK_END], "finish_ms", *metrics
    ).select(
        timestamp_millis(floor_div(F.col("finish_ms"), window_ms) * window_ms).alias(
            "window_start"
        ),
        "app_id",
        explode(array("line_no", lit(None))).alias("line_no"),
        *metrics,
    )
    is_task = F.col("line_no").isNotNull()
    window_totals = (
        exploded_df.dropDuplicates(["window_start", *LINE_KEY])
        .groupBy("window_start")
        .agg(
            count_if(is_task).alias("task_ends"),
            count_if(~is_task).alias("n_apps"),
            *(sum_where(is_task, metric).alias(metric) for metric in metrics),
        )
    )
    return LiveTable(window_totals, ["window_start"], folder)


def open_tasks(log: DataFrame, folder: str) -> LiveTable:
    """Build a live table of tasks that have started but not ended.

    Ended tasks stay in state because start and end events may arrive out of order. Duplicate rows
    affect neither aggregate, so no separate deduplication state is needed.
    """
    task_key = ["app_id", "task_id"]
    detail_cols = ["stage_id", "attempt_id", "host", "launch_ms"]
    tasks = (
        events.read_raw_events(
            log, [events.TASK_START, events.TASK_END], "task_id", *detail_cols
        )
        .groupBy(*task_key)
        .agg(
            when(
                ~bool_or(is_kind(events.TASK_END)),
                first_event(events.TASK_START, *detail_cols),
            ).alias("open")
        )
    )

    def select_open_tasks(stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(F.col("open").isNotNull()).select(
            *task_key, *(f"open.{col}" for col in detail_cols)
        )

    return LiveTable(tasks, task_key, folder, view=select_open_tasks)
