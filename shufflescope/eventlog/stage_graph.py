"""Analysis of the stage DAG, in which each stage depends on the shuffle output of its parents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    greatest,
    lit,
    struct,
    when,
)

from shufflescope.eventlog import events
from shufflescope.functions.columns import zero_if_null
from shufflescope.operators.dags import longest_paths, reachability_totals
from shufflescope.workspace import materialize

# A sort shuffle writes a data file and an index file for each map task.
_SORT_FILES_PER_MAPPER = 2


def count_shuffle_files(log: DataFrame) -> DataFrame:
    """Count the files each shuffle needs as a hash shuffle (one per mapper-reducer pair) and as a sort shuffle."""
    fields = ["attempt_id", "planned_tasks", "parent_ids"]
    first_submission = F.min(
        struct("attempt_id", "line_no", "planned_tasks", "parent_ids")
    )
    stages = materialize(
        events.read_raw_events(log, [events.STAGE_SUBMITTED], "stage_id", *fields)
        .groupBy("app_id", "stage_id")
        .agg(first_submission.alias("first"))
        .select("app_id", "stage_id", "first.planned_tasks", "first.parent_ids")
    )
    task_count = col("planned_tasks")
    map_stages = stages.select(
        "app_id",
        col("stage_id").alias("parent_stage_id"),
        task_count.alias("map_tasks"),
    )
    reduce_stages = stages.select(
        "app_id",
        "stage_id",
        task_count.alias("reduce_tasks"),
        explode(array_distinct("parent_ids")).alias("parent_stage_id"),
    )
    return reduce_stages.join(map_stages, ["app_id", "parent_stage_id"]).select(
        "app_id",
        "stage_id",
        "parent_stage_id",
        "map_tasks",
        "reduce_tasks",
        (col("map_tasks") * col("reduce_tasks")).alias("hash_files"),
        (col("map_tasks") * _SORT_FILES_PER_MAPPER).alias("sort_files"),
    )


def find_critical_paths(log: DataFrame) -> DataFrame:
    """Find the longest path by duration ending at each completed stage. Durations include failed attempts."""
    duration = greatest(col("completed_ms") - col("submitted_ms"), lit(0))
    stages = _aggregate_completed_stages(
        log, ["submitted_ms", "completed_ms"], F.sum(duration).alias("weight")
    )
    return longest_paths(stages).withColumnsRenamed(
        {
            "graph": "app_id",
            "node": "stage_id",
            "weight": "stage_ms",
            "path": "path_ms",
            "via": "critical_parent",
        }
    )


def compute_failure_impact(log: DataFrame) -> DataFrame:
    """Count the upstream stages, upstream tasks and downstream stages of each stage with a failed attempt."""
    failed_attempt_id = when(col("failure_reason").isNotNull(), col("attempt_id"))
    stages = _aggregate_completed_stages(
        log,
        ["attempt_id", "planned_tasks", "failure_reason"],
        zero_if_null(F.max("planned_tasks")).alias("weight"),
        count_distinct(failed_attempt_id).alias("failed_attempts"),
    )
    return reachability_totals(stages, col("failed_attempts") > 0).select(
        col("graph").alias("app_id"),
        col("node").alias("stage_id"),
        "failed_attempts",
        col("ancestors").alias("upstream_stages"),
        col("ancestor_weight").alias("upstream_tasks"),
        col("descendants").alias("downstream_stages"),
    )


def _aggregate_completed_stages(
    log: DataFrame, fields: list[str], *aggregates: Column
) -> DataFrame:
    # A stage's attempts share the same parent list, so collect_set does not grow with the attempt count.
    parents = array_distinct(flatten(collect_set("parent_ids")))
    return (
        events.read_events(
            log, [events.STAGE_COMPLETED], "stage_id", "parent_ids", *fields
        )
        .dropna(subset="stage_id")
        .groupBy(col("app_id").alias("graph"), col("stage_id").alias("node"))
        .agg(parents.alias("parents"), *aggregates)
    )
