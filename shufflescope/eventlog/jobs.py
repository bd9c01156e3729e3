"""Infer an application's jobs from its stage dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
)

from shufflescope.eventlog import events
from shufflescope.eventlog.events import is_kind
from shufflescope.functions.columns import sum_where
from shufflescope.operators.components import connected_components
from shufflescope.workspace import materialize

_COUNTERS = ["read_bytes", "write_bytes", "disk_spill_bytes"]


def build_job_report(log: DataFrame) -> DataFrame:
    """Return one row per job: a weakly connected component of the stage graph, keyed by its smallest stage ID.

    Parent IDs with no matching stage in the log are ignored. A job is finished if every stage completed
    successfully at least once. Counters include all task-end events, regardless of end reason.
    """
    stages = materialize(_summarize_stages(log))
    raw_edges = stages.select(
        "app_id", col("stage_id").alias("left"), explode("parent_ids").alias("right")
    )
    edges = raw_edges.join(
        stages.select("app_id", col("stage_id").alias("right")),
        ["app_id", "right"],
        "semi",
    )
    components = connected_components(edges, ["app_id"]).withColumnRenamed(
        "node", "stage_id"
    )
    return (
        stages.join(components, ["app_id", "stage_id"], "left")
        .groupBy("app_id", coalesce("component", "stage_id").alias("job"))
        .agg(
            F.min("stage_id").alias("first_stage_id"),
            count("*").alias("n_stages"),
            bool_and("finished").alias("finished"),
            F.min("start_ms").alias("start_ms"),
            (F.max("end_ms") - F.min("start_ms")).alias("runtime_ms"),
            *(F.sum(counter).alias(counter) for counter in ["task_ends", *_COUNTERS]),
        )
        .drop("job")
    )


def _summarize_stages(log: DataFrame) -> DataFrame:
    kinds = [events.TASK_END, events.STAGE_SUBMITTED, events.STAGE_COMPLETED]
    fields = [
        "stage_id",
        "parent_ids",
        "submitted_ms",
        "completed_ms",
        "failure_reason",
        *_COUNTERS,
    ]
    is_task_end = is_kind(events.TASK_END)
    return (
        events.read_events(log, kinds, *fields)
        .dropna(subset="stage_id")
        .groupBy("app_id", "stage_id")
        .agg(
            # A stage's events share the same parent list, so collect_set does not grow with the event count.
            array_distinct(flatten(collect_set("parent_ids"))).alias("parent_ids"),
            bool_or(
                is_kind(events.STAGE_COMPLETED) & col("failure_reason").isNull()
            ).alias("finished"),
            F.min("submitted_ms").alias("start_ms"),
            F.max("completed_ms").alias("end_ms"),
            count_if(is_task_end).alias("task_ends"),
            *(sum_where(is_task_end, counter).alias(counter) for counter in _COUNTERS),
        )
    )
