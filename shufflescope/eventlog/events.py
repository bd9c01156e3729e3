"""Parse event log lines into typed events.

Callers specify the event types and fields they need. Lines are pre-filtered by event type before
JSON parsing, and only the requested fields are decoded and shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shufflescope.functions.columns import evaluate_once
from shufflescope.functions.documents import parse_json_object

APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"

# Job property that identifies the benchmark run when several runs share one application.
RUN_PROPERTY = "shufflescope.run"
# Job property that marks the pass in which a run quarantines its malformed lines.
QUARANTINE_PROPERTY = "shufflescope.quarantine"

LINE_KEY = ["app_id", "line_no"]
ATTEMPT_KEY = ["app_id", "stage_id", "attempt_id"]


@dataclass(frozen=True)
class _Field:
    """An event field: the first non-null value among its JSON paths, or their sum if it is a counter."""

    data_type: str
    paths: tuple[str, ...]
    is_counter: bool

    def sql(self) -> str:
        values = [f"event.`{path.replace('/', '`.`')}`" for path in self.paths]
        if self.is_counter:
            return " + ".join(f"coalesce({value}, 0)" for value in values)
        return f"coalesce({', '.join(values)})"


def _value_field(data_type: str, *paths: str) -> _Field:
    return _Field(data_type, paths, is_counter=False)


def _task_metric_field(*paths: str) -> _Field:
    return _Field(
        "BIGINT", tuple(f"Task Metrics/{path}" for path in paths), is_counter=True
    )


FIELDS = {
    "kind": _value_field("STRING", "Event"),
    "name": _value_field("STRING", "App Name"),
    "spark_user": _value_field("STRING", "User"),
    "timestamp_ms": _value_field("BIGINT", "Timestamp"),
    "run_name": _value_field("STRING", f"Properties/{RUN_PROPERTY}"),
    "quarantine": _value_field("STRING", f"Properties/{QUARANTINE_PROPERTY}"),
    "job_id": _value_field("INT", "Job ID"),
    "job_time_ms": _value_field("BIGINT", "Submission Time", "Completion Time"),
    "job_stage_ids": _value_field("ARRAY<INT>", "Stage IDs"),
    "stage_id": _value_field("INT", "Stage ID", "Stage Info/Stage ID"),
    "attempt_id": _value_field(
        "INT", "Stage Attempt ID", "Stage Info/Stage Attempt ID"
    ),
    "planned_tasks": _value_field("BIGINT", "Stage Info/Number of Tasks"),
    "parent_ids": _value_field("ARRAY<INT>", "Stage Info/Parent IDs"),
    "submitted_ms": _value_field("BIGINT", "Stage Info/Submission Time"),
    "completed_ms": _value_field("BIGINT", "Stage Info/Completion Time"),
    "failure_reason": _value_field("STRING", "Stage Info/Failure Reason"),
    "task_id": _value_field("BIGINT", "Task Info/Task ID"),
    "host": _value_field("STRING", "Task Info/Host"),
    "launch_ms": _value_field("BIGINT", "Task Info/Launch Time"),
    "finish_ms": _value_field("BIGINT", "Task Info/Finish Time"),
    "reason": _value_field("STRING", "Task End Reason/Reason"),
    "reported_run_ms": _value_field("BIGINT", "Task Metrics/Executor Run Time"),
    "run_ms": _task_metric_field("Executor Run Time"),
    "cpu_ns": _task_metric_field("Executor CPU Time"),
    "gc_ms": _task_metric_field("JVM GC Time"),
    "fetch_wait_ms": _task_metric_field("Shuffle Read Metrics/Fetch Wait Time"),
    "input_bytes": _task_metric_field("Input Metrics/Bytes Read"),
    "remote_bytes": _task_metric_field("Shuffle Read Metrics/Remote Bytes Read"),
    "local_bytes": _task_metric_field("Shuffle Read Metrics/Local Bytes Read"),
    "read_bytes": _task_metric_field(
        "Shuffle Read Metrics/Remote Bytes Read",
        "Shuffle Read Metrics/Local Bytes Read",
    ),
    "read_records": _task_metric_field("Shuffle Read Metrics/Total Records Read"),
    "write_bytes": _task_metric_field("Shuffle Write Metrics/Shuffle Bytes Written"),
    "memory_spill_bytes": _task_metric_field("Memory Bytes Spilled"),
    "disk_spill_bytes": _task_metric_field("Disk Bytes Spilled"),
}

VOLUME_COUNTERS = [
    "read_bytes",
    "write_bytes",
    "memory_spill_bytes",
    "disk_spill_bytes",
]


def decode_lines(log: DataFrame, *fields: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line into its event type (``kind``) and the requested fields.

    ``damaged`` flags lines that are not valid JSON objects. ``keep`` lists extra columns of ``log`` to pass through.
    """
    selected = {name: FIELDS[name] for name in ("kind", *fields)}
    decoded = log.withColumn(
        "event",
        evaluate_once(parse_json_object("line", _json_type(list(selected.values())))),
    )
    columns = [f"{field.sql()} AS {name}" for name, field in selected.items()]
    return decoded.selectExpr(
        *LINE_KEY, "line", *keep, "event IS NULL AS damaged", *columns
    )


def read_raw_events(log: DataFrame, kinds: Sequence[str], *fields: str) -> DataFrame:
    """Return events of the given types without deduplicating them. Supports streaming DataFrames."""
    # Pre-filter by substring: a matching line must contain the event type name, unless it uses Unicode escapes.
    may_match = reduce(
        operator.or_, (col("line").contains(text) for text in (*kinds, "\\u"))
    )
    events = decode_lines(log.filter(may_match), *fields)
    return events.filter(col("kind").isin(*kinds)).select(*LINE_KEY, "kind", *fields)


def read_events(log: DataFrame, kinds: Sequence[str], *fields: str) -> DataFrame:
    """Return distinct events of the given types. Deduplication runs after decoding, when rows are narrow."""
    return read_raw_events(log, kinds, *fields).distinct()


def task_ends(log: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated task-end events, regardless of end reason."""
    return read_raw_events(log, [TASK_END], *fields).drop("kind").distinct()


def read_successful_tasks(log: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated task-end events for successful tasks."""
    return (
        read_raw_events(log, [TASK_END], "reason", *fields)
        .filter(succeeded())
        .drop("kind", "reason")
        .distinct()
    )


def succeeded() -> Column:
    """Return a predicate matching successful task-end events. Requires the ``reason`` column."""
    return col("reason").eqNullSafe("Success")


def is_kind(kind: str) -> Column:
    """Return a predicate matching events of the given type."""
    return col("kind") == kind


def first_event(kind: str, *fields: str) -> Column:
    """Aggregate each group to a struct of ``fields`` from its first event of the given type, by line number."""
    return F.min(when(is_kind(kind), struct("line_no", *fields)))


def _json_type(fields: Sequence[_Field]) -> str:
    tree: dict = {}
    for field in fields:
        for path in field.paths:
            *parents, leaf = path.split("/")
            reduce(lambda node, name: node.setdefault(name, {}), parents, tree)[
                leaf
            ] = field.data_type
    return _struct_type(tree)


def _struct_type(tree: dict) -> str:
    fields = (
        f"`{name}`: {_struct_type(dtype) if isinstance(dtype, dict) else dtype}"
        for name, dtype in tree.items()
    )
    return f"STRUCT<{', '.join(fields)}>"
