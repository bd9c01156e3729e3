"""Clean the labels of archived run tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, when

from shufflescope.functions.labels import MANAGERS, WORKLOADS, parse_size_tag
from shufflescope.sources.csv_tables import write_csv
from shufflescope.workspace import materialize

# A benchmark cell identifies a run's configuration, independent of cluster and campaign.
CELL_KEY = ["manager", "workload", "size_num"]

# Spill measurements at these sizes (millions of records) are unreliable and excluded from the curves.
INVALID_SPILL_SIZES = (64,)


def repair_labels(runs: DataFrame) -> DataFrame:
    """Fix misparsed skewed-sort labels and flag the affected rows in a new ``repaired`` column.

    Tools that split a run name at every hyphen store ``sort-skew-64m`` as workload 'sort' with size
    'skew'. The correct size is recovered from the last segment of the name.
    """
    is_misparsed = col("size_tag").eqNullSafe("skew")
    return runs.withColumns(
        {
            "workload": when(is_misparsed, "sort-skew").otherwise(col("workload")),
            "size_tag": when(is_misparsed, substring_index("name", "-", -1)).otherwise(
                col("size_tag")
            ),
            "repaired": is_misparsed,
        }
    )


def write_repaired_runs(
    runs: DataFrame, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Deduplicate runs, repair their labels and write them to CSV. Return the rows with the ``repaired`` flag."""
    repaired_runs = materialize(repair_labels(runs.distinct()))
    write_csv(repaired_runs.drop("repaired"), output_path, overwrite)
    return repaired_runs


def with_size_num(runs: DataFrame) -> DataFrame:
    """Parse ``size_tag`` into ``size_num`` (millions of records), dropping rows that fail to parse."""
    return runs.withColumn("size_num", parse_size_tag("size_tag")).filter(
        "size_num IS NOT NULL"
    )


def select_runs_with_size(runs: DataFrame, *measures: str) -> DataFrame:
    """Return distinct runs with a valid size, selecting IDs, manager, workload, ``size_num`` and ``measures``."""
    return (
        with_size_num(runs)
        .select("app_id", "campaign_id", *CELL_KEY, *measures)
        .distinct()
    )


def select_labelled_runs(runs: DataFrame, *measures: str) -> DataFrame:
    """Like :func:`select_runs_with_size`, but also require a non-null manager and workload."""
    return select_runs_with_size(runs, *measures).filter(
        "manager IS NOT NULL AND workload IS NOT NULL"
    )


def select_standard_runs(runs: DataFrame, *measures: str) -> DataFrame:
    """Like :func:`select_runs_with_size`, but keep only the managers and workloads of a standard sweep."""
    return select_runs_with_size(runs, *measures).filter(
        col("manager").isin(*MANAGERS) & col("workload").isin(*WORKLOADS)
    )


def select_timed_runs(runtime_runs: DataFrame) -> DataFrame:
    """Return repaired, fully labelled runs with a positive ``runtime_sec``.

    Other runtime values indicate an unfinished run or a system clock adjustment.
    """
    return select_labelled_runs(repair_labels(runtime_runs), "runtime_sec").filter(
        col("runtime_sec") > 0
    )


def drop_sizes(
    runs: DataFrame, sizes: Sequence[int] = INVALID_SPILL_SIZES
) -> DataFrame:
    """Drop the runs whose ``size_num`` is one of ``sizes``."""
    return runs.filter(~col("size_num").isin(list(sizes)))
