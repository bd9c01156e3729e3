"""Run a benchmark sweep and compute its metrics from the captured Spark event log."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    try_divide,
)

from shufflescope.eventlog import events
from shufflescope.eventlog.events import is_kind, succeeded
from shufflescope.eventlog.runs import (
    build_tagged_run_report,
    compute_tagged_run_totals,
)
from shufflescope.functions.units import to_mib
from shufflescope.operators.parsing import with_record_fields
from shufflescope.sources.event_files import read_event_log
from shufflescope.sources.literals import create_dataframe
from shufflescope.workloads.jobs import KEY_FIELDS, Destination
from shufflescope.workloads.sweep import Run, run_sweep
from shufflescope.workspace import (
    materialize,
    release_materialized,
    create_scratch_folder,
)

_FLUSH_TIMEOUT_MS = 600_000


@contextmanager
def recorded_events(spark: SparkSession, folder: str) -> Iterator[None]:
    """Write a standard Spark event log for the jobs in the ``with`` block to an existing directory.

    ``spark.eventLog.enabled`` is read only at application startup, and that log is not complete until
    shutdown. Instead, this attaches an ``EventLoggingListener`` for the duration of the block. It uses
    the dedicated event log queue, so other listeners cannot cause its events to be dropped.
    """
    jvm, context = spark._jvm, spark._jsc.sc()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        context.applicationId(),
        context.applicationAttemptId(),
        jvm.org.apache.hadoop.fs.Path(folder).toUri(),
        context.getConf().set("spark.eventLog.compression.codec", "zstd"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().addToEventLogQueue(listener)
    try:
        yield
        context.listenerBus().waitUntilEmpty(_FLUSH_TIMEOUT_MS)
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def require_complete_log(log: DataFrame) -> None:
    """Raise if a single application's log has corrupt lines or is missing events for its tagged runs.

    Spark drops events when the listener queue overflows. Untagged jobs are allowed to start before
    the log begins or finish after it ends.
    """
    stage_fields = [
        "stage_id",
        "attempt_id",
        "planned_tasks",
        "failure_reason",
        "reason",
    ]
    events_df = materialize(
        events.decode_lines(
            log, "run_name", "job_id", "job_stage_ids", *stage_fields
        ).drop("line")
    )
    first_kind, first_job_id, first_stage_id = (
        events_df.dropna(subset="run_name")
        .agg(
            min_by("kind", "line_no"),
            F.min("job_id"),
            F.min(array_min("job_stage_ids")),
        )
        .first()
    )
    has_start, has_end = (
        bool_or(col("kind").isin(kinds))
        for kinds in (
            [events.JOB_START, events.STAGE_SUBMITTED],
            [events.JOB_END, events.STAGE_COMPLETED],
        )
    )
    has_all_tasks = (
        count_if(is_kind(events.TASK_START)) == count_if(is_kind(events.TASK_END))
    ) & (
        (count_if(succeeded()) >= coalesce(F.max("planned_tasks"), lit(0)))
        | (count("failure_reason") > 0)
    )
    is_complete = has_start & ((count("run_name") == 0) | has_end & has_all_tasks)
    incomplete_count = (
        events_df.filter(
            (col("job_id") >= lit(first_job_id))
            | (col("stage_id") >= lit(first_stage_id))
        )
        .groupBy("job_id", "stage_id", "attempt_id")
        .agg(is_complete.alias("is_whole"))
        .filter("NOT is_whole")
        .count()
    ) + (first_kind not in (None, events.JOB_START))
    corrupt_count = events_df.filter("damaged").count()
    release_materialized(events_df)
    if incomplete_count or corrupt_count:
        raise RuntimeError(
            f"The event log is incomplete: {incomplete_count} jobs or stages lack events, and {corrupt_count} lines are damaged."
            " A larger spark.scheduler.listenerbus.eventqueue.eventLog.capacity keeps events from being dropped."
        )


def capture_sweep_log(
    datasets: DataFrame,
    runs: Sequence[Run],
    to: Destination,
    spread_hot_keys: bool = True,
    warm_up: bool = True,
) -> DataFrame:
    """Execute the runs sequentially and return the captured event log after validating that it is complete.

    The runs share an application, so cold executors would inflate the earliest runtimes. To avoid this,
    ``warm_up`` executes the first dataset's runs once before recording, writing to a scratch directory.
    """
    spark = datasets.sparkSession
    if warm_up:
        warm_up_dir = create_scratch_folder(spark, "warm-up")
        warm_up_runs = [run for run in runs if run.size_tag == runs[0].size_tag]
        run_sweep(
            datasets,
            warm_up_runs,
            Destination(
                f"{warm_up_dir}/output", to.quarantine and f"{warm_up_dir}/quarantine"
            ),
        )
    log_dir = create_scratch_folder(spark, "events")
    with recorded_events(spark, log_dir):
        run_sweep(datasets, runs, to, spread_hot_keys=spread_hot_keys)
    log = materialize(read_event_log(spark, log_dir))
    require_complete_log(log)
    return log


def measure_sweep(
    datasets: DataFrame,
    runs: Sequence[Run],
    to: Destination,
    spread_hot_keys: bool = True,
    warm_up: bool = True,
) -> DataFrame:
    """Run :func:`capture_sweep_log` and report each run's labels, runtime, shuffle volume, spill and task times."""
    return build_tagged_run_report(
        capture_sweep_log(datasets, runs, to, spread_hot_keys, warm_up)
    )


def measure_skew(
    datasets: DataFrame, sort_runs: Sequence[Run], to: Destination
) -> DataFrame:
    """Benchmark each dataset's 'plain' sort against its 'untreated' and 'treated' skewed sorts.

    ``top_key_lines`` is a lower bound on the largest task's row count without skew mitigation, and ``penalty`` is
    the runtime divided by that of the plain sort. Metrics are not rounded. Runs with no lines to sort are omitted.
    """

    def get_variant(run: Run) -> str:
        return (
            "plain"
            if run.workload == "sort"
            else "untreated" if run.untreated else "treated"
        )

    run_labels = create_dataframe(
        datasets.sparkSession,
        [
            (run.name, run.size_tag, get_variant(run), KEY_FIELDS[run.workload])
            for run in sort_runs
        ],
        "name STRING, dataset STRING, variant STRING, field STRING",
    )
    run_metrics = materialize(
        run_labels.join(
            compute_tagged_run_totals(capture_sweep_log(datasets, sort_runs, to)),
            "name",
        )
        .join(
            _compute_key_counts(
                datasets, {KEY_FIELDS["sort"], KEY_FIELDS["sort-skew"]}
            ),
            ["dataset", "field"],
        )
        .withColumn("runtime_sec", (col("end_ms") - col("start_ms")) / 1000)
    )
    baseline = run_metrics.filter(col("variant") == "plain").select(
        "dataset", col("runtime_sec").alias("plain_sec")
    )
    return run_metrics.join(baseline, "dataset", "left").select(
        *(
            "dataset",
            "variant",
            "n_lines",
            "top_key_lines",
            "shuffled_records",
            "max_task_records",
        ),
        (col("max_task_records") / col("n_lines")).alias("max_task_share"),
        "runtime_sec",
        to_mib(col("write_bytes")).alias("shuffle_write_mb"),
        to_mib(col("memory_spill_bytes")).alias("spill_memory_mb"),
        to_mib(col("disk_spill_bytes")).alias("spill_disk_mb"),
        try_divide("runtime_sec", "plain_sec").alias("penalty"),
    )


def _compute_key_counts(datasets: DataFrame, fields: set[str]) -> DataFrame:
    """Count lines with a valid integer key and lines with the most frequent key, per dataset and ``field``."""
    keys = (
        with_record_fields(datasets, *fields)
        .unpivot("dataset", sorted(fields), "field", "key")
        .dropna(subset="key")
    )
    key_counts = (
        keys.groupBy("dataset", "field", "key").count().groupBy("dataset", "field")
    )
    return key_counts.agg(
        F.sum("count").alias("n_lines"), F.max("count").alias("top_key_lines")
    )
