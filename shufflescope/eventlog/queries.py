"""Queries over the event logs in a data directory. Lines are deduplicated, and malformed lines are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shufflescope.eventlog import events, hosts, jobs, runs, stage_graph, tables, tasks
from shufflescope.sources.tables import load_table
from shufflescope.workspace import create_scratch_folder


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each log line with its event type, stage and task, and flag malformed lines."""
    return (
        events.decode_lines(
            _load_event_log(spark, data_dir), "stage_id", "attempt_id", "task_id"
        )
        .drop("line")
        .distinct()
    )


def event_log_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the application list from the logs, and count each log's malformed lines."""
    return tables.applications(_load_event_log(spark, data_dir))


def event_log_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of stage attempts, with status and shuffle counters."""
    return tables.build_stage_attempts(_load_event_log(spark, data_dir))


def event_log_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all task-end events into a typed Parquet table, and quarantine malformed lines."""
    folder = create_scratch_folder(spark, "tasks")
    return tables.load_tasks(
        _load_event_log(spark, data_dir), f"{folder}/table", f"{folder}/quarantine"
    )


def event_log_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the runtime, shuffle and spill tables for all benchmark runs, and return the combined report."""
    report = runs.write_run_tables(
        runs.build_run_report(_load_event_log(spark, data_dir)),
        create_scratch_folder(spark, "report"),
    )
    return report.drop("start_time", "end_time")


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure shuffle read and run time skew across the tasks of each stage attempt."""
    return tasks.compute_stage_skew(_load_event_log(spark, data_dir))


def straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List straggler tasks and flag those caused by data skew."""
    return tasks.find_stragglers(_load_event_log(spark, data_dir))


def task_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down task time into CPU, garbage collection and shuffle fetch wait for each benchmark configuration."""
    return tasks.compute_time_breakdown(_load_event_log(spark, data_dir))


def retry_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each application's totals came from failed or killed tasks."""
    return tasks.compute_retry_overhead(_load_event_log(spark, data_dir))


def task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each application's task concurrency and the time spent with only one task running."""
    return tasks.compute_concurrency(_load_event_log(spark, data_dir))


def host_shuffle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily shuffle traffic and spill across hosts."""
    return hosts.compute_daily_load(_load_event_log(spark, data_dir))


def approx_task_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail task run times per host, with and without spill."""
    return hosts.estimate_run_time_percentiles(_load_event_log(spark, data_dir))


def shuffle_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of files a hash shuffle and a sort shuffle would need for each logged shuffle."""
    return stage_graph.count_shuffle_files(_load_event_log(spark, data_dir))


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the critical path ending at each stage, which is a lower bound on the run's duration."""
    return stage_graph.find_critical_paths(_load_event_log(spark, data_dir))


def failed_stage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the upstream work and the downstream stages of every stage that had a failed attempt."""
    return stage_graph.compute_failure_impact(_load_event_log(spark, data_dir))


def session_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each application's jobs from stage dependencies, and report their runtime, shuffle and spill."""
    return jobs.build_job_report(_load_event_log(spark, data_dir))


def _load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "event_log")
