"""Backfill live tables from a data directory in micro-batches. Each query returns its table after the last batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shufflescope.sources.tables import load_table
from shufflescope.streaming import progress, telemetry, totals
from shufflescope.streaming.arrivals import backfill
from shufflescope.workspace import create_scratch_folder


def stream_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count records per key as record files arrive."""
    return totals.record_counts(
        backfill(spark, data_dir, "record_lines"), create_scratch_folder(spark, "live")
    ).catch_up()


def stream_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sum values per key as pair files arrive, upserting only the affected keys."""
    return totals.pair_sums(
        backfill(spark, data_dir, "pair_lines"), create_scratch_folder(spark, "live")
    ).catch_up()


def stream_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's state, runtime, shuffle volume and spill as event logs arrive."""
    return telemetry.runs(
        backfill(spark, data_dir, "event_log"), create_scratch_folder(spark, "live")
    ).catch_up()


def stream_shuffle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shuffle traffic and spill in ten-minute tumbling windows, including late-arriving rows."""
    return telemetry.shuffle_windows(
        backfill(spark, data_dir, "event_log"), create_scratch_folder(spark, "live")
    ).catch_up()


def stream_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match task start and end events as logs arrive to find running, hung or lost tasks."""
    return telemetry.open_tasks(
        backfill(spark, data_dir, "event_log"), create_scratch_folder(spark, "live")
    ).catch_up()


def stream_campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each campaign against its planned grid as success markers appear."""
    result_files = backfill(spark, data_dir, "result_files")
    campaigns = load_table(spark, data_dir, "campaigns")
    return progress.campaign_progress(
        result_files, create_scratch_folder(spark, "live"), campaigns
    ).catch_up()
