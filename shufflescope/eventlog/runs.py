"""Per-run runtime, shuffle volume and spill metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, try_divide, when

from shufflescope.eventlog import events
from shufflescope.eventlog.events import (
    ATTEMPT_KEY,
    VOLUME_COUNTERS,
    first_event,
    is_kind,
    succeeded,
)
from shufflescope.functions.columns import zero_if_null, sum_where
from shufflescope.functions.labels import RUN_PREFIX, parse_run_labels
from shufflescope.functions.times import format_gmt_timestamp
from shufflescope.functions.units import SHUFFLE_DECIMALS, to_mib
from shufflescope.sources.csv_tables import write_csv
from shufflescope.sources.schemas import REPORT_COLUMNS
from shufflescope.workspace import materialize

RUN_KINDS = [events.TASK_END, events.APPLICATION_START, events.APPLICATION_END]
RUN_FIELDS = ["name", "timestamp_ms", *VOLUME_COUNTERS]


def run_totals(run_events: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``RUN_KINDS`` events with ``RUN_FIELDS`` by application. Supports streaming DataFrames."""
    is_task_end = is_kind(events.TASK_END)
    totals = run_events.groupBy("app_id").agg(
        first_event(events.APPLICATION_START, "name", "timestamp_ms").alias("start"),
        first_event(events.APPLICATION_END, "timestamp_ms").alias("end"),
        count_if(is_task_end).alias("task_ends"),
        *(
            sum_where(is_task_end, counter).alias(counter)
            for counter in VOLUME_COUNTERS
        ),
    )
    return totals.selectExpr(
        "app_id",
        "start.name",
        "start.timestamp_ms AS start_ms",
        "end.timestamp_ms AS end_ms",
        "end IS NOT NULL AS finished",
        "end.timestamp_ms - start.timestamp_ms AS runtime_ms",
        "task_ends",
        *VOLUME_COUNTERS,
    )


def build_run_report(log: DataFrame, prefix: str = RUN_PREFIX) -> DataFrame:
    """Report labels, timings, and shuffle and spill MiB for each application whose name starts with ``prefix``."""
    runs = run_totals(events.read_events(log, RUN_KINDS, *RUN_FIELDS)).filter(
        col("name").startswith(prefix)
    )
    return runs.select(_report_columns())


def write_run_tables(
    report: DataFrame, output_dir: str, overwrite: bool = False
) -> DataFrame:
    """Materialize a report, write it as the CSV tables ``runtime/``, ``shuffle/`` and ``spill/``, and return it."""
    materialized = materialize(report)
    for table, columns in REPORT_COLUMNS.items():
        write_csv(materialized.select(columns), f"{output_dir}/{table}", overwrite)
    return materialized


def compute_tagged_run_totals(log: DataFrame) -> DataFrame:
    """Aggregate timings and counters for runs that share an application, keyed by the run property on their jobs.

    A run spans from the submission of its first job to the end of its last; untagged jobs are ignored. Its
    quarantine pass counts only toward ``quarantine_ms``. ``shuffled_records`` and ``max_task_records`` are
    the total and per-task maximum of the shuffle records read by its successful tasks.
    """
    job_kinds = [events.JOB_START, events.JOB_END]
    counters = ["run_ms", *VOLUME_COUNTERS]
    fields = [
        "run_name",
        "quarantine",
        "job_id",
        "job_time_ms",
        "stage_id",
        "attempt_id",
        "reason",
        "read_records",
    ]
    kinds = [events.TASK_END, events.STAGE_SUBMITTED, *job_kinds]
    run_events = materialize(events.read_events(log, kinds, *fields, *counters))
    run_key = ["app_id", "name"]
    is_job_event = col("kind").isin(job_kinds)
    is_workload = col("is_work")
    # Only job-start and stage-submitted events carry the properties; grouping propagates them to related events.
    tags = F.max("run_name").alias("name"), F.max("quarantine").isNull().alias(
        "is_work"
    )

    run_timings = (
        run_events.filter(is_job_event)
        .groupBy("app_id", "job_id")
        .agg(
            *tags,
            F.min("job_time_ms").alias("start"),
            F.max("job_time_ms").alias("end"),
        )
        .groupBy(*run_key)
        .agg(
            F.min(when(is_workload, col("start"))).alias("start_ms"),
            F.max(when(is_workload, col("end"))).alias("end_ms"),
            zero_if_null(F.sum(when(~is_workload, col("end") - col("start")))).alias(
                "quarantine_ms"
            ),
        )
    )
    records_read = when(succeeded(), col("read_records")).otherwise(0)
    max_cols = {"longest_ms": col("run_ms"), "max_task_records": records_read}
    sum_cols = {
        "task_ends": is_kind(events.TASK_END).cast("long"),
        "shuffled_records": records_read,
    }
    aggs = [F.max(name).alias(name) for name in max_cols] + [
        F.sum(name).alias(name) for name in [*sum_cols, *counters]
    ]
    stages = (
        run_events.filter(~is_job_event)
        .withColumns(max_cols | sum_cols)
        .groupBy(*ATTEMPT_KEY)
        .agg(*tags, *aggs)
    )
    return run_timings.join(
        stages.filter(is_workload).groupBy(*run_key).agg(*aggs), run_key
    )


def build_tagged_run_report(log: DataFrame) -> DataFrame:
    """Format :func:`compute_tagged_run_totals` like :func:`build_run_report`, adding task time and skew metrics.

    The start time and run name are appended to ``app_id``, so it is unique per run and still sorts by start time.
    """
    runs = compute_tagged_run_totals(log).withColumn(
        "app_id", concat_ws("-", "app_id", "start_ms", "name")
    )
    return runs.select(
        *_report_columns(),
        "task_ends",
        (col("run_ms") / 1000).alias("task_sec"),
        (col("longest_ms") / 1000).alias("longest_task_sec"),
        try_divide("max_task_records", "shuffled_records").alias("max_task_share"),
        (col("quarantine_ms") / 1000).alias("quarantine_sec"),
    )


def _report_columns() -> list[Column | str]:
    start, end = col("start_ms"), col("end_ms")
    return [
        "app_id",
        "name",
        *parse_run_labels("name"),
        format_gmt_timestamp(start).alias("start_time"),
        format_gmt_timestamp(end).alias("end_time"),
        ((end - start) / 1000).alias("runtime_sec"),
        to_mib(col("read_bytes"), SHUFFLE_DECIMALS).alias("shuffle_read_mb"),
        to_mib(col("write_bytes"), SHUFFLE_DECIMALS).alias("shuffle_write_mb"),
        to_mib(col("memory_spill_bytes")).alias("spill_memory_mb"),
        to_mib(col("disk_spill_bytes")).alias("spill_disk_mb"),
    ]
