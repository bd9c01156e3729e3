"""Run every record workload on every dataset and summarize the output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index, url_decode

from shufflescope.eventlog.events import RUN_PROPERTY
from shufflescope.functions.fields import (
    RECORD_FIELDS,
    parse_formatted_key,
    parse_int_field,
    line_size_bytes,
)
from shufflescope.functions.labels import RUN_PREFIX, WORKLOADS
from shufflescope.operators.unions import union_all
from shufflescope.session import job_property, run_concurrently
from shufflescope.sources.folders import list_partition_values
from shufflescope.sources.literals import create_dataframe
from shufflescope.sources.text import read_lines
from shufflescope.workloads.jobs import KEY_FIELDS, Destination, run_record_workload

# New runs are labeled "sort", the only shuffle manager since Spark 2.0.
DEFAULT_MANAGER = "sort"


@dataclass(frozen=True)
class Run:
    """A single run in a sweep. ``manager`` is only a label; the session determines shuffle behavior.

    An ``untreated`` sort skips skew mitigation, so each key goes to one task, and is marked in the run
    name. If ``partitions`` is None, adaptive query execution (AQE) chooses the sort's partition count.
    """

    manager: str
    workload: str
    size_tag: str
    untreated: bool = False
    partitions: int | None = None

    @property
    def name(self) -> str:
        return "-".join([RUN_PREFIX, *self._labels])

    @property
    def output_label(self) -> str:
        return "_".join(self._labels)

    @property
    def _labels(self) -> list[str]:
        return [
            self.manager,
            f"{self.workload}-untreated" if self.untreated else self.workload,
            self.size_tag,
        ]

    @property
    def folder(self) -> str:
        """The output label, URL-encoded to prevent path traversal through a size tag."""
        return quote(self.output_label, safe="")


def plan_runs(
    spark: SparkSession,
    datasets_dir: str,
    manager: str = DEFAULT_MANAGER,
    workloads: Sequence[str] = WORKLOADS,
) -> list[Run]:
    """Return the runs for each ``<datasets_dir>/dataset=<tag>/``, ordered by tag (8m before 16m), then workload."""
    tags = sorted(
        list_partition_values(spark, datasets_dir, "dataset"),
        key=lambda tag: (len(tag), tag),
    )
    return [Run(manager, workload, tag) for tag in tags for workload in workloads]


def add_baseline_sorts(runs: Sequence[Run], partitions: int) -> list[Run]:
    """Add a baseline without skew mitigation after each skewed sort, and give all runs the same partition count."""
    return [
        replace(run, untreated=is_baseline, partitions=partitions)
        for run in runs
        for is_baseline in ((False, True) if run.workload == "sort-skew" else (False,))
    ]


def run_benchmark(
    lines: DataFrame, run: Run, dest: Destination, spread_hot_keys: bool = True
) -> None:
    """Execute one run, writing to its own subdirectories of ``dest`` and tagging its Spark jobs with its name."""
    quarantine_dir = dest.quarantine and f"{dest.quarantine}/{run.folder}"
    run_dest = Destination(
        f"{dest.output}/{run.folder}", quarantine_dir, dest.overwrite
    )
    with job_property(lines.sparkSession, RUN_PROPERTY, run.name):
        run_record_workload(
            lines,
            run.workload,
            run_dest,
            spread_hot_keys and not run.untreated,
            run.partitions,
        )


def run_sweep(
    lines: DataFrame,
    runs: Sequence[Run],
    dest: Destination,
    at_once: int = 1,
    spread_hot_keys: bool = True,
) -> None:
    """Execute each run on its dataset's rows in ``lines``, which has ``dataset`` and ``line`` columns.

    With ``dest.overwrite``, rerunning an interrupted sweep replaces existing and partially written
    output. Keep ``at_once`` at 1 when timing runs, so that they do not compete for cluster resources.
    """

    def execute_run(run: Run) -> None:
        run_benchmark(
            lines.filter(col("dataset") == run.size_tag), run, dest, spread_hot_keys
        )

    run_concurrently(lines.sparkSession, execute_run, runs, at_once)


def summarize_outputs(
    spark: SparkSession, runs: Sequence[Run], dest: Destination
) -> DataFrame:
    """Read each run's files and return its rejected and output line counts, output bytes and key range."""
    runs_df = create_dataframe(
        spark,
        [
            (run.size_tag, run.workload, run.name, run.output_label, run.folder)
            for run in runs
        ],
        "dataset STRING, workload STRING, run_name STRING, output_label STRING, folder STRING",
    )
    output_stats = [
        _summarize_output_files(spark, dest.output, runs, workload)
        for workload in KEY_FIELDS
    ]
    rejected_stats = _group_lines_by_file(spark, dest.quarantine, runs).agg(
        count("*").alias("rejected_lines")
    )
    count_columns = ["rejected_lines", "output_lines", "output_bytes"]
    run_folder = url_decode(substring_index(substring_index("file", "/", -2), "/", 1))
    totals = (
        union_all([*output_stats, rejected_stats])
        .groupBy(run_folder.alias("folder"))
        .agg(
            *(F.sum(column).alias(column) for column in count_columns),
            F.min("min_key").alias("min_key"),
            F.max("max_key").alias("max_key"),
        )
    )
    return (
        runs_df.join(totals, "folder", "left").fillna(0, count_columns).drop("folder")
    )


def _summarize_output_files(
    spark: SparkSession, base_dir: str, runs: Sequence[Run], workload: str
) -> DataFrame:
    line = col("line")
    key = (
        parse_formatted_key(line)
        if workload == "reduce"
        else parse_int_field(line, RECORD_FIELDS.index(KEY_FIELDS[workload]))
    )
    return _group_lines_by_file(
        spark, base_dir, [run for run in runs if run.workload == workload]
    ).agg(
        count("*").alias("output_lines"),
        F.sum(line_size_bytes(line)).alias("output_bytes"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def _group_lines_by_file(
    spark: SparkSession, base_dir: str | None, runs: Sequence[Run]
) -> GroupedData:
    lines = read_lines(spark, [f"{base_dir}/{run.folder}" for run in runs if base_dir])
    return lines.groupBy(col("_metadata.file_path").alias("file"))
