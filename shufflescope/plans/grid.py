"""Expand a campaign's parameter grid and track run completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    posexplode,
    substr,
    substring_index,
    when,
)

from shufflescope.archive.labels import repair_labels
from shufflescope.functions.columns import zero_if_null
from shufflescope.functions.labels import LABELS, output_label, run_name

GRID_CELL_KEYS = ["campaign_id", "size_tag", "manager", "workload"]

# Maps each array column of a plan to its label column, from the slowest varying to the fastest.
_DIMENSIONS = {"sizes": "size_tag", "managers": "manager", "workloads": "workload"}


def expand_campaign_grid(campaigns: DataFrame) -> DataFrame:
    """Return every combination of a campaign's sizes, managers and workloads, numbered in execution order.

    Each plan is exploded from its own row, without a join or a shuffle.
    """
    grid = campaigns.withColumn("index", lit(0))
    for array_col, label_col in _DIMENSIONS.items():
        grid = (
            grid.withColumn(array_col, array_distinct(array_compact(array_col)))
            .select("*", posexplode(array_col).alias("place", label_col))
            .withColumn("index", col("index") * array_size(array_col) + col("place"))
            .drop("place")
        )
    return grid.select(
        "campaign_id",
        (col("index") + 1).alias("run_no"),
        *_DIMENSIONS.values(),
        run_name(*LABELS).alias("run_name"),
        output_label(*LABELS).alias("output_label"),
    )


def open_cells(campaigns: DataFrame, runtime_runs: DataFrame) -> DataFrame:
    """Return the grid cells that have no finished run, with their number of unfinished runs."""
    run_status = (
        repair_labels(runtime_runs)
        .select(
            "app_id", *GRID_CELL_KEYS, col("runtime_sec").isNotNull().alias("finished")
        )
        .distinct()
        .groupBy(*GRID_CELL_KEYS)
        .agg(bool_or("finished").alias("finished"), count("*").alias("n_runs"))
    )
    cells = expand_campaign_grid(campaigns).join(run_status, GRID_CELL_KEYS, "left")
    pending_cells = cells.filter("finished IS NOT TRUE")
    return pending_cells.select(
        *GRID_CELL_KEYS, zero_if_null("n_runs").alias("unfinished_runs")
    )


def summarize_output_folders(result_files: DataFrame) -> DataFrame:
    """Summarize each output folder: success marker, data file count and size, and leftover temporary files."""
    path = col("file_path")
    folder = substring_index(path, "/", 1)
    relative_path = substr(path, length(folder) + 2)
    is_data_file = relative_path.startswith("part-") & ~relative_path.contains("/")
    return (
        result_files.filter(path.contains("/"))
        .select("campaign_id", "file_path", "bytes")
        .distinct()
        .groupBy("campaign_id", folder.alias("folder"))
        .agg(
            bool_or(path == success_marker_path(folder)).alias("succeeded"),
            count_if(is_data_file).alias("data_files"),
            F.sum(zero_if_null(when(is_data_file, col("bytes")))).alias("data_bytes"),
            bool_or(relative_path.startswith("_temporary/")).alias("has_leftovers"),
        )
    )


def success_marker_path(folder: Column | str) -> Column:
    """Return the path of the ``_SUCCESS`` marker that a completed job writes to its output folder."""
    return concat(folder, lit("/_SUCCESS"))
