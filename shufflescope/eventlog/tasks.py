"""Task-level performance metrics: skew, stragglers, retry overhead, time breakdown and concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from shufflescope.eventlog import events
from shufflescope.eventlog.events import ATTEMPT_KEY, first_event, is_kind, succeeded
from shufflescope.functions.columns import sum_where
from shufflescope.functions.labels import LABELS, RUN_PREFIX, parse_run_labels
from shufflescope.operators.medians import aggregate_with_medians
from shufflescope.operators.ordered import with_running_sum
from shufflescope.workspace import materialize

_NS_PER_MS = 1_000_000


def compute_stage_skew(log: DataFrame) -> DataFrame:
    """Compute shuffle read and run time skew across the successful tasks of each stage attempt."""
    tasks = events.read_successful_tasks(
        log, "stage_id", "attempt_id", "read_bytes", "run_ms"
    ).drop("line_no")
    stages = aggregate_with_medians(
        tasks,
        ATTEMPT_KEY,
        {"median_read_bytes": "read_bytes", "median_run_ms": "run_ms"},
        count("*").alias("n_tasks"),
        F.sum("read_bytes").alias("read_bytes"),
        F.max("read_bytes").alias("max_read_bytes"),
        F.max("run_ms").alias("max_run_ms"),
    )
    return stages.select(
        *ATTEMPT_KEY,
        "n_tasks",
        "median_read_bytes",
        "max_read_bytes",
        "median_run_ms",
        "max_run_ms",
        try_divide("max_read_bytes", "read_bytes").alias("top_read_share"),
        try_divide("max_run_ms", "median_run_ms").alias("time_skew"),
    )


def find_stragglers(
    log: DataFrame, factor: float = 1.5, min_tasks: int = 3
) -> DataFrame:
    """Return successful tasks whose run time exceeds ``factor`` times the median for their stage attempt.

    ``cause`` is 'data_skew' if the task also read more than ``factor`` times the median bytes, otherwise 'other'.
    """
    fields = [
        "stage_id",
        "attempt_id",
        "task_id",
        "host",
        "run_ms",
        "read_bytes",
        "input_bytes",
    ]
    task_ends = events.read_successful_tasks(log, *fields)
    data_bytes = col("read_bytes") + col("input_bytes")
    tasks = materialize(
        task_ends.withColumn("data_bytes", data_bytes).drop("read_bytes", "input_bytes")
    )
    medians = {"median_run_ms": "run_ms", "median_data_bytes": "data_bytes"}
    stages = aggregate_with_medians(
        tasks,
        ATTEMPT_KEY,
        medians,
        count("*").alias("peers"),
        F.max("run_ms").alias("max_run_ms"),
    )
    threshold_ms = factor * col("median_run_ms")
    # With both join sides materialized, AQE can broadcast the stages or split a large stage's skewed partition.
    straggler_stages = materialize(
        stages.filter((col("peers") >= min_tasks) & (col("max_run_ms") > threshold_ms))
    )
    cause = when(
        col("data_bytes") > factor * col("median_data_bytes"), "data_skew"
    ).otherwise("other")
    return (
        tasks.join(straggler_stages, ATTEMPT_KEY)
        .filter(col("run_ms") > threshold_ms)
        .select(
            *tasks.drop("data_bytes").columns,
            "median_run_ms",
            "data_bytes",
            cause.alias("cause"),
        )
    )


def compute_time_breakdown(log: DataFrame, prefix: str = RUN_PREFIX) -> DataFrame:
    """Compute the share of task time spent on CPU, GC and shuffle fetch wait per manager, workload and size."""
    time_metrics = ["run_ms", "cpu_ns", "gc_ms", "fetch_wait_ms"]
    is_task_end = is_kind(events.TASK_END)
    runs = (
        events.read_events(
            log, [events.TASK_END, events.APPLICATION_START], "name", *time_metrics
        )
        .groupBy("app_id")
        .agg(
            first_event(events.APPLICATION_START, "name")["name"].alias("name"),
            count_if(is_task_end).alias("task_ends"),
            *(sum_where(is_task_end, metric).alias(metric) for metric in time_metrics),
        )
        .filter(col("name").startswith(f"{prefix}-") & (col("task_ends") > 0))
    )
    run_ms = F.sum("run_ms")
    return (
        runs.select(*parse_run_labels("name"), "task_ends", *time_metrics)
        .dropna(subset=LABELS)
        .groupBy(*LABELS)
        .agg(
            count("*").alias("n_apps"),
            F.sum("task_ends").alias("task_ends"),
            run_ms.alias("run_ms"),
            try_divide(F.sum(col("cpu_ns") / _NS_PER_MS), run_ms).alias("cpu_share"),
            try_divide(F.sum("gc_ms"), run_ms).alias("gc_share"),
            try_divide(F.sum("fetch_wait_ms"), run_ms).alias("fetch_wait_share"),
        )
    )


def compute_retry_overhead(log: DataFrame) -> DataFrame:
    """Compute the run time and shuffle volume of unsuccessful tasks per application."""
    is_unsuccessful = ~succeeded()
    task_ends = events.task_ends(
        log, "stage_id", "attempt_id", "reason", "run_ms", "read_bytes", "write_bytes"
    )
    return task_ends.groupBy("app_id").agg(
        count("*").alias("task_ends"),
        count_if(is_unsuccessful).alias("wasted_ends"),
        count_distinct(when(col("attempt_id") > 0, col("stage_id"))).alias(
            "retried_stages"
        ),
        sum_where(is_unsuccessful, "run_ms").alias("wasted_run_ms"),
        sum_where(is_unsuccessful, "read_bytes").alias("wasted_read_bytes"),
        sum_where(is_unsuccessful, "write_bytes").alias("wasted_write_bytes"),
        try_divide(sum_where(is_unsuccessful, "run_ms"), F.sum("run_ms")).alias(
            "wasted_time_share"
        ),
    )


def compute_concurrency(log: DataFrame) -> DataFrame:
    """Compute each application's peak task concurrency, busy time and time with exactly one task running.

    Uses a sweep line: each launch is +1 and each finish is -1, so the running sum over time is the concurrency.
    """
    launch = col("launch_ms")
    finish = col("finish_ms")
    task_ends = events.read_raw_events(
        log, [events.TASK_END], "task_id", "launch_ms", "finish_ms"
    )
    intervals = (
        task_ends.filter(finish > launch)
        .select("app_id", "task_id", launch, finish)
        .distinct()
    )

    def make_delta(timestamp: Column, change: int, duration: Column) -> Column:
        return struct(
            timestamp.alias("at_ms"),
            lit(change).alias("change"),
            duration.alias("task_ms"),
        )

    deltas = intervals.select(
        "app_id",
        inline(
            array(
                make_delta(launch, 1, finish - launch), make_delta(finish, -1, lit(0))
            )
        ),
    )
    net_deltas = deltas.groupBy("app_id", "at_ms").agg(
        F.sum("change").alias("change"),
        count_if(col("change") > 0).alias("launches"),
        F.sum("task_ms").alias("task_ms"),
    )
    concurrency = with_running_sum(
        net_deltas, ["app_id"], ["at_ms"], col("change"), "level"
    )
    running_after = col("level")
    running_before = col("level") - col("change")

    def sum_duration_where(condition_before: Column, condition_after: Column) -> Column:
        # Total duration is the sum of the matching intervals' end times minus the sum of their start times.
        return F.sum(
            col("at_ms") * (condition_before.cast("int") - condition_after.cast("int"))
        )

    return concurrency.groupBy("app_id").agg(
        F.sum("launches").alias("n_intervals"),
        F.sum("task_ms").alias("task_ms"),
        F.max(running_after).alias("peak_tasks"),
        min_by("at_ms", struct(-running_after, "at_ms")).alias("peak_at_ms"),
        sum_duration_where(running_before > 0, running_after > 0).alias("busy_ms"),
        sum_duration_where(running_before == 1, running_after == 1).alias("solo_ms"),
    )
