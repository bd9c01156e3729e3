"""Build the three run tables (runtime, shuffle volume and spill), each with one row per application.

Filter the applications first, for example with ``filter_benchmark_runs`` and ``get_latest_applications``.
Stage lists and details must already be decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from shufflescope.functions.columns import array_sum, zero_if_null
from shufflescope.functions.labels import parse_run_labels
from shufflescope.functions.times import elapsed_seconds, to_gmt_timestamp
from shufflescope.functions.units import SHUFFLE_DECIMALS, to_mib
from shufflescope.history.applications import first_attempt
from shufflescope.history.documents import (
    ATTEMPT_KEY,
    extract_stages,
    extract_tasks,
    sum_task_spills,
)


def build_runtime_table(applications: DataFrame) -> DataFrame:
    """Return labels, raw start and end times, and duration. Duration is null for unfinished runs or invalid times."""
    start = first_attempt("start_time")
    end = first_attempt("end_time")
    return applications.select(
        "app_id",
        "name",
        *parse_run_labels("name"),
        start.alias("start_time"),
        end.alias("end_time"),
        elapsed_seconds(to_gmt_timestamp(start), to_gmt_timestamp(end)).alias(
            "runtime_sec"
        ),
    )


def shuffle_totals(stage_lists: DataFrame) -> DataFrame:
    """Sum shuffle bytes read and written over all stage attempts in each readable list, regardless of status."""
    return stage_lists.filter("content IS NOT NULL").select(
        "app_id",
        array_sum("content.shuffleReadBytes").alias("read_bytes"),
        array_sum("content.shuffleWriteBytes").alias("write_bytes"),
    )


def build_shuffle_table(applications: DataFrame, stage_lists: DataFrame) -> DataFrame:
    """Return shuffle MiB read and written. Runs without a readable stage list get zeros and ``complete`` false."""
    return applications.join(shuffle_totals(stage_lists), "app_id", "left").select(
        "app_id",
        "name",
        *parse_run_labels("name"),
        to_mib(zero_if_null("read_bytes"), SHUFFLE_DECIMALS).alias("shuffle_read_mb"),
        to_mib(zero_if_null("write_bytes"), SHUFFLE_DECIMALS).alias("shuffle_write_mb"),
        col("read_bytes").isNotNull().alias("complete"),
    )


def spill_totals(stage_lists: DataFrame, stage_details: DataFrame) -> DataFrame:
    """Sum spilled bytes per readable stage list. ``complete`` is true if every listed attempt has readable details."""
    is_complete = (col("position") == 0) | col("disk_spill_bytes").isNotNull()
    return (
        extract_stages(stage_lists)
        .filter("readable")
        .join(sum_task_spills(stage_details), ATTEMPT_KEY, "left")
        .groupBy("app_id")
        .agg(
            F.sum(zero_if_null("memory_spill_bytes")).alias("memory_spill_bytes"),
            F.sum(zero_if_null("disk_spill_bytes")).alias("disk_spill_bytes"),
            bool_and(is_complete).alias("complete"),
        )
    )


def build_spill_table(
    applications: DataFrame, stage_lists: DataFrame, stage_details: DataFrame
) -> DataFrame:
    """Return MiB spilled. Runs without a readable stage list are excluded, because a zero would imply no spill."""
    return applications.join(spill_totals(stage_lists, stage_details), "app_id").select(
        "app_id",
        "name",
        *parse_run_labels("name"),
        to_mib(col("memory_spill_bytes")).alias("spill_memory_mb"),
        to_mib(col("disk_spill_bytes")).alias("spill_disk_mb"),
        "complete",
    )


def find_runs_without_stages(
    applications: DataFrame, stage_lists: DataFrame
) -> DataFrame:
    """Return the runs excluded by :func:`build_spill_table`, with ``problem`` set to 'missing' or 'unreadable'."""
    list_status = stage_lists.select(
        "app_id", col("content").isNotNull().alias("readable")
    )
    problem = when(col("readable").isNull(), "missing").when(
        ~col("readable"), "unreadable"
    )
    runs = applications.join(list_status, "app_id", "left").select(
        "app_id", "name", problem.alias("problem")
    )
    return runs.dropna(subset="problem")


def join_application_stages(
    applications: DataFrame, stage_lists: DataFrame
) -> DataFrame:
    """Left-join applications to their stage attempts. Unmatched applications keep one row with zero bytes."""
    stages = (
        extract_stages(stage_lists)
        .filter(col("position") > 0)
        .drop("position", "readable")
    )
    return (
        applications.select("app_id", "name")
        .join(stages, "app_id", "left")
        .fillna(0, ["read_bytes", "write_bytes"])
    )


def join_application_tasks(
    applications: DataFrame, stage_lists: DataFrame, stage_details: DataFrame
) -> DataFrame:
    """Join applications that have a readable stage list to the tasks of their listed stage attempts.

    Attempts without tasks and empty stage lists each produce one row with zero spill.
    """
    spill_cols = ["memory_spill_bytes", "disk_spill_bytes"]
    stages = extract_stages(stage_lists).filter("readable").select(*ATTEMPT_KEY)
    tasks = extract_tasks(stage_details).select(*ATTEMPT_KEY, "task_id", *spill_cols)
    attempts = applications.select("app_id", "name").join(stages, "app_id")
    return attempts.join(tasks, ATTEMPT_KEY, "left").fillna(0, spill_cols)
