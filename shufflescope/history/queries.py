"""Queries over the history-server telemetry in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from shufflescope.functions.labels import parse_run_labels
from shufflescope.functions.times import to_gmt_timestamp
from shufflescope.functions.units import SHUFFLE_DECIMALS, to_mib
from shufflescope.history import applications, audits, documents, reports
from shufflescope.history.application_table import ApplicationTable
from shufflescope.history.publish import Report
from shufflescope.sources.history_files import read_app_polls
from shufflescope.sources.tables import uses_raw_source, load_table, load_tables
from shufflescope.streaming.arrivals import backfill
from shufflescope.workspace import create_scratch_folder

_SELECTED_RUN_COLUMNS = ["position", "app_id", "name", "started_at"]


def runtime_report(
    spark: SparkSession, data_dir: str, latest: int | None = None
) -> DataFrame:
    """Write the runtime table: labels, start, end and duration per application, optionally for the latest N only."""
    return Report(create_scratch_folder(spark, "report"), latest).write_runtime(
        load_table(spark, data_dir, "applications")
    )


def shuffle_volume_report(
    spark: SparkSession, data_dir: str, latest: int | None = None
) -> DataFrame:
    """Write the shuffle table: MiB read and written per benchmark run, optionally for the latest N only."""
    tables = load_tables(spark, data_dir, "applications", "stage_lists")
    return Report(create_scratch_folder(spark, "report"), latest).write_shuffle(*tables)


def spill_report(
    spark: SparkSession, data_dir: str, latest: int | None = None
) -> DataFrame:
    """Write the spill table: MiB spilled per benchmark run, optionally for the latest N only."""
    tables = load_tables(
        spark, data_dir, "applications", "stage_lists", "stage_details"
    )
    return Report(create_scratch_folder(spark, "report"), latest).write_spill(*tables)


def scan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved application list pages into typed rows, and report unreadable pages."""
    report_path = f"{create_scratch_folder(spark, 'scan')}/unreadable"
    return documents.extract_applications(
        documents.report_unreadable(_load_polls(spark, data_dir), report_path)
    )


def scan_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stage lists into one row per stage attempt, distinguishing empty lists from unreadable ones."""
    return documents.extract_stages(_load_stage_lists(spark, data_dir))


def scan_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stage details into one row per task, with run time and spill, and report unreadable details."""
    report_path = f"{create_scratch_folder(spark, 'scan')}/unreadable"
    return documents.extract_tasks(
        documents.report_unreadable(_load_stage_details(spark, data_dir), report_path)
    )


def unreadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved pages, stage lists and stage details that could not be decoded."""
    pages_by_table = {"app_polls": _load_polls(spark, data_dir)}
    if uses_raw_source(spark, data_dir, "applications"):
        pages_by_table["applications"] = documents.decode_polls(
            read_app_polls(spark, f"{data_dir}/applications")
        )
    return audits.find_unreadable_documents(
        pages_by_table,
        _load_stage_lists(spark, data_dir),
        _load_stage_details(spark, data_dir),
    )


def filter_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the application list to benchmark runs by name prefix."""
    return _load_benchmark_runs(spark, data_dir).select("app_id", "name")


def parse_run_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every application name into manager, workload and size tag."""
    return load_table(spark, data_dir, "applications").select(
        "app_id", "name", *parse_run_labels("name")
    )


def parse_gmt_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the start and end timestamps of every application attempt."""
    attempts = load_table(spark, data_dir, "applications").select(
        "app_id", posexplode("attempts")
    )
    return attempts.select(
        "app_id",
        (col("pos") + 1).alias("position"),
        to_gmt_timestamp(col("col.start_time")).alias("started_at"),
        to_gmt_timestamp(col("col.end_time")).alias("ended_at"),
    )


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of every finished benchmark run."""
    return reports.build_runtime_table(_load_benchmark_runs(spark, data_dir)).dropna(
        subset="runtime_sec"
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 36 latest benchmark runs (the size of one sweep)."""
    return applications.get_latest_applications(
        _load_benchmark_runs(spark, data_dir)
    ).select(_SELECTED_RUN_COLUMNS)


def earliest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 36 earliest benchmark runs (the size of one sweep)."""
    return applications.get_earliest_applications(
        _load_benchmark_runs(spark, data_dir)
    ).select(_SELECTED_RUN_COLUMNS)


def detect_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's benchmark runs into sweeps, splitting on gaps of more than 30 minutes."""
    return applications.sessionize_runs(_load_benchmark_runs(spark, data_dir))


def join_app_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join benchmark runs to their stage attempts, keeping runs without readable stages."""
    return reports.join_application_stages(
        _load_benchmark_runs(spark, data_dir), _load_stage_lists(spark, data_dir)
    )


def join_stage_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join benchmark runs that have a readable stage list to their stage attempts and tasks."""
    runs = _load_benchmark_runs(spark, data_dir)
    return reports.join_application_tasks(
        runs, _load_stage_lists(spark, data_dir), _load_stage_details(spark, data_dir)
    )


def shuffle_io_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shuffle bytes per application with a readable stage list, including non-benchmark applications."""
    return reports.shuffle_totals(_load_stage_lists(spark, data_dir))


def spill_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spilled bytes per application with a readable stage list, including non-benchmark applications."""
    return reports.spill_totals(
        _load_stage_lists(spark, data_dir), _load_stage_details(spark, data_dir)
    )


def bytes_to_mib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every stage attempt's shuffle volume to MiB, rounded to the same precision as the run tables."""
    stages = documents.extract_stages(_load_stage_lists(spark, data_dir)).filter(
        col("position") > 0
    )
    return stages.select(
        *documents.ATTEMPT_KEY,
        to_mib(col("read_bytes"), SHUFFLE_DECIMALS).alias("shuffle_read_mb"),
        to_mib(col("write_bytes"), SHUFFLE_DECIMALS).alias("shuffle_write_mb"),
    )


def telemetry_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and unreadable documents to refetch, since run totals are silently undercounted without them."""
    all_applications = load_table(spark, data_dir, "applications")
    return audits.find_documents_to_refetch(
        all_applications,
        _load_stage_lists(spark, data_dir),
        _load_stage_details(spark, data_dir),
    )


def stage_task_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stage attempt's shuffle counters with its task totals to detect missing tasks and counters."""
    return audits.reconcile_stages(
        _load_stage_lists(spark, data_dir), _load_stage_details(spark, data_dir)
    )


def top_spilling_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's top three tasks by disk spill."""
    return audits.get_top_spilling_tasks(_load_stage_details(spark, data_dir))


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table from the application list, upsert later polls in micro-batches and return the result."""
    table = ApplicationTable(spark, create_scratch_folder(spark, "applications"))
    table.start_from(load_table(spark, data_dir, "applications"))
    table.follow(
        backfill(spark, data_dir, "app_polls"), availableNow=True
    ).awaitTermination()
    return table.read()


def _load_benchmark_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return applications.filter_benchmark_runs(
        load_table(spark, data_dir, "applications")
    )


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.decode_polls(load_table(spark, data_dir, "app_polls"))


def _load_stage_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.decode_stage_lists(load_table(spark, data_dir, "stage_lists"))


def _load_stage_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.decode_stage_details(load_table(spark, data_dir, "stage_details"))
