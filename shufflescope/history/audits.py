"""Find missing, unreadable or inconsistent telemetry, and identify the tasks that spill the most."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, desc, lit, row_number, when

from shufflescope.history import documents
from shufflescope.history.documents import ATTEMPT_KEY
from shufflescope.operators.unions import union_all
from shufflescope.workspace import materialize


def find_documents_to_refetch(
    applications: DataFrame, stage_lists: DataFrame, stage_details: DataFrame
) -> DataFrame:
    """Return the server paths of stage lists and referenced stage details that are 'missing' or 'unreadable'."""
    details = stage_details.select(
        *ATTEMPT_KEY, col("content").isNotNull().alias("detail_readable")
    )
    expected_documents = applications.select("app_id").join(
        documents.extract_stages(stage_lists), "app_id", "left"
    )
    is_stage = col("position") > 0
    is_readable = when(is_stage, col("detail_readable")).otherwise(col("readable"))
    problem = when(is_readable.isNull(), "missing").when(~is_readable, "unreadable")
    return (
        expected_documents.join(details, ATTEMPT_KEY, "left")
        .select("app_id", _stage_path().alias("document"), problem.alias("problem"))
        .dropna(subset="problem")
        .distinct()
    )


def find_unreadable_documents(
    pages_by_table: Mapping[str, DataFrame],
    stage_lists: DataFrame,
    stage_details: DataFrame,
) -> DataFrame:
    """Return the ``source`` table and ``document`` path of every unreadable document, including unreferenced ones.

    ``pages_by_table`` maps each source table name to its decoded application list pages.
    """
    sources = [
        (name, decoded, concat(lit("polls/"), "poll_id"))
        for name, decoded in pages_by_table.items()
    ] + [
        ("stage_lists", stage_lists, concat("app_id", lit("/stages"))),
        ("stage_details", stage_details, concat_ws("/", "app_id", _stage_path())),
    ]
    return union_all(
        documents.unreadable(decoded).select(
            lit(name).alias("source"), path.alias("document")
        )
        for name, decoded, path in sources
    )


def reconcile_stages(stage_lists: DataFrame, stage_details: DataFrame) -> DataFrame:
    """Reconcile each listed stage attempt's shuffle counters with its task-level totals."""
    totals_match = (col("read_bytes") == col("task_read_bytes")) & (
        col("write_bytes") == col("task_write_bytes")
    )
    joined = documents.extract_stages(stage_lists).join(
        documents.sum_task_shuffle_bytes(stage_details), ATTEMPT_KEY
    )
    return joined.select(
        *ATTEMPT_KEY,
        "n_tasks",
        col("read_bytes").alias("stage_read_bytes"),
        "task_read_bytes",
        col("write_bytes").alias("stage_write_bytes"),
        "task_write_bytes",
        totals_match.alias("agrees"),
    )


def get_top_spilling_tasks(stage_details: DataFrame, n: int = 3) -> DataFrame:
    """Return each application's top ``n`` tasks by disk spill, with their share of its total disk spill.

    Spark applies the rank limit per partition before the shuffle, so even a very large application
    shuffles only a few rows from each partition.
    """
    task_key = [*ATTEMPT_KEY, "task_id"]
    tasks = documents.extract_tasks(stage_details).select(
        *task_key, "disk_spill_bytes", "memory_spill_bytes"
    )
    spilling_tasks = materialize(tasks.filter(col("disk_spill_bytes") > 0))
    rank_window = Window.partitionBy("app_id").orderBy(
        desc("disk_spill_bytes"), *task_key[1:]
    )
    top_tasks = spilling_tasks.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= n)
    totals = spilling_tasks.groupBy("app_id").agg(
        F.sum("disk_spill_bytes").alias("app_spill_bytes")
    )
    share = col("disk_spill_bytes") / col("app_spill_bytes")
    return top_tasks.join(totals, "app_id").select(
        "app_id", "position", *tasks.columns[1:], share.alias("share")
    )


def _stage_path() -> Column:
    return concat_ws("/", lit("stages"), "stage_id", "attempt_id")
