"""Detect runs that are unusually slow for their workload size and attribute the delay to root causes.

All baselines are estimated from the event logs: the expected runtime for a workload size, each
host's slowdown relative to its peers, the spill overhead, and the average fraction of runtime
lost to each cause.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    stddev_pop,
    try_divide,
    when,
)

from shufflescope.eventlog import events
from shufflescope.eventlog.events import ATTEMPT_KEY, first_event, is_kind, succeeded
from shufflescope.eventlog.runs import RUN_KINDS
from shufflescope.functions.columns import zero_if_null, sum_where
from shufflescope.models.training import DurationModel, log_mib, with_features
from shufflescope.operators.ordered import with_row_number
from shufflescope.workspace import materialize

CAUSES = ("skew", "spill", "retries", "slow_hosts")

TASK_FIELDS = [
    "stage_id",
    "attempt_id",
    "host",
    "reason",
    "run_ms",
    "input_bytes",
    "read_bytes",
    "disk_spill_bytes",
]

# Lower bound on the standard deviation of log residuals, since a small sample can be fitted almost exactly.
_MIN_SPREAD = 0.05


def diagnose_slow_runs(event_log: DataFrame, min_score: float = 1.5) -> DataFrame:
    """Return finished runs at least ``min_score`` standard deviations slower than expected, ranked by descending score.

    ``delay_sec`` is broken down into one column per cause plus ``unexplained_sec``. Only time in
    excess of a cause's baseline is attributed to it, capped at the total delay.
    """
    fields = ["name", "timestamp_ms", "launch_ms", "finish_ms", *TASK_FIELDS]
    events_df = materialize(events.read_events(event_log, RUN_KINDS, *fields))
    delay_cols = [f"{cause}_sec" for cause in CAUSES]
    delays = compute_delay_by_cause(events_df.filter(is_kind(events.TASK_END)))
    runs = materialize(
        _finished_runs(events_df).join(delays, "app_id", "left").fillna(0, delay_cols)
    )

    size_features = [
        log_mib("input_bytes"),
        log_mib("read_bytes"),
        "log1p(n_tasks)",
        "log1p(n_stages)",
    ]
    examples = with_features(
        runs, size_features + [f"pow({feature}, 2)" for feature in size_features]
    )
    runtime = col("runtime_sec")
    expected = col("expected_sec")
    predictions = DurationModel.fit(examples, "runtime_sec").predict(
        examples, "expected_sec"
    )
    residual_stddev, *baseline_fractions = predictions.agg(
        stddev_pop(ln(runtime / expected)),
        *(avg(col(column) / runtime) for column in delay_cols),
    ).first()

    score = ln(runtime / expected) / max(residual_stddev or 0.0, _MIN_SPREAD)
    slow_runs = predictions.withColumns(
        {"score": score, "delay_sec": runtime - expected}
    ).filter(col("score") >= min_score)
    excess_delays = {
        column: greatest(col(column) - (fraction or 0.0) * expected, lit(0.0))
        for column, fraction in zip(delay_cols, baseline_fractions)
    }
    ranked_runs = with_row_number(
        slow_runs.withColumn("order", -col("score")),
        [],
        ["order", "app_id"],
        "position",
    )
    return _attribute_delay(ranked_runs.withColumns(excess_delays)).select(
        *("position", "app_id", "name", "runtime_sec", "expected_sec", "score"),
        *("delay_sec", *delay_cols, "unexplained_sec", "main_cause"),
    )


def compute_host_slowness(tasks: DataFrame) -> DataFrame:
    """Compute each host's time per byte relative to other hosts in the same stage attempts; above 1 is slower.

    The result is not weighted by task count, and single-host stages are ignored. Tasks that spilled
    are excluded so that slowdowns caused by the data are not attributed to the host.
    """
    return _aggregate_host_slowness(_with_log_time_per_byte(tasks))


def compute_delay_by_cause(tasks: DataFrame) -> DataFrame:
    """Estimate the wall-clock delay in seconds per application and cause.

    Tasks in a stage run concurrently, so a stage's delay is the maximum over its tasks. Stages
    are assumed to run sequentially.
    """
    task_metrics = _with_log_time_per_byte(tasks)
    hosts = materialize(_aggregate_host_slowness(task_metrics).drop("n_tasks"))
    enriched_tasks = (
        _with_relative_time_per_byte(task_metrics)
        .join(hosts, "host", "left")
        .fillna(1.0, "slowness")
    )
    log_spill_slowdown = when(col("spilled"), col("relative_pace") - ln("slowness"))
    spill_slowdown = enriched_tasks.agg(
        exp(zero_if_null(avg(log_spill_slowdown)))
    ).first()[0]

    def max_delay_sec(slowdown: Column) -> Column:
        return F.max(col("run_ms") * (1 - 1 / greatest(slowdown, lit(1.0)))) / 1000

    slowdown_delays = enriched_tasks.groupBy(*ATTEMPT_KEY).agg(
        max_delay_sec(col("data_bytes") / col("mean_bytes")).alias("skew_sec"),
        max_delay_sec(when(col("spilled"), spill_slowdown)).alias("spill_sec"),
        max_delay_sec(col("slowness")).alias("slow_hosts_sec"),
    )
    wasted_ms = greatest(col("finish_ms") - col("launch_ms"), "run_ms")
    retry_delays = (
        tasks.filter(~succeeded())
        .groupBy(*ATTEMPT_KEY)
        .agg((F.max(wasted_ms) / 1000).alias("retries_sec"))
    )
    delays = slowdown_delays.unionByName(retry_delays, allowMissingColumns=True)
    return delays.groupBy("app_id").agg(
        *(F.sum(zero_if_null(f"{cause}_sec")).alias(f"{cause}_sec") for cause in CAUSES)
    )


def _finished_runs(events_df: DataFrame) -> DataFrame:
    is_successful_task = is_kind(events.TASK_END) & succeeded()
    start = first_event(events.APPLICATION_START, "name", "timestamp_ms")
    end = first_event(events.APPLICATION_END, "timestamp_ms")
    runs = events_df.groupBy("app_id").agg(
        start["name"].alias("name"),
        ((end["timestamp_ms"] - start["timestamp_ms"]) / 1000).alias("runtime_sec"),
        count_if(is_successful_task).alias("n_tasks"),
        count_distinct(when(is_successful_task, col("stage_id"))).alias("n_stages"),
        sum_where(is_successful_task, "input_bytes").alias("input_bytes"),
        sum_where(is_successful_task, "read_bytes").alias("read_bytes"),
    )
    return runs.filter((col("runtime_sec") > 0) & (col("n_tasks") > 0))


def _with_log_time_per_byte(tasks: DataFrame) -> DataFrame:
    """Filter to successful tasks with positive bytes and run time, and add ``pace``, the log of time per byte."""
    return (
        tasks.filter(succeeded())
        .selectExpr(
            "*",
            "input_bytes + read_bytes AS data_bytes",
            "disk_spill_bytes > 0 AS spilled",
        )
        .filter((col("data_bytes") > 0) & (col("run_ms") > 0))
        .withColumn("pace", ln(col("run_ms") / col("data_bytes")))
    )


def _with_relative_time_per_byte(task_metrics: DataFrame) -> DataFrame:
    """Add ``relative_pace``: the task's ``pace`` minus the mean for non-spilling tasks in its stage attempt."""
    in_memory = ~col("spilled")
    stages = task_metrics.groupBy(*ATTEMPT_KEY).agg(
        avg("data_bytes").alias("mean_bytes"),
        avg(when(in_memory, col("pace"))).alias("usual_pace"),
    )
    relative_pace = col("pace") - col("usual_pace")
    return task_metrics.join(materialize(stages), ATTEMPT_KEY).withColumn(
        "relative_pace", relative_pace
    )


def _aggregate_host_slowness(task_metrics: DataFrame) -> DataFrame:
    hosts = materialize(
        task_metrics.filter(~col("spilled") & col("host").isNotNull())
        .groupBy(*ATTEMPT_KEY, "host")
        .agg(avg("pace").alias("pace"), count("*").alias("n_tasks"))
    )
    stages = hosts.groupBy(*ATTEMPT_KEY).agg(
        F.sum("pace").alias("all_paces"), count("*").alias("n_hosts")
    )
    peer_mean = (col("all_paces") - col("pace")) / (col("n_hosts") - 1)
    return (
        hosts.join(materialize(stages.filter(col("n_hosts") > 1)), ATTEMPT_KEY)
        .groupBy("host")
        .agg(
            F.sum("n_tasks").alias("n_tasks"),
            exp(avg(col("pace") - peer_mean)).alias("slowness"),
        )
    )


def _attribute_delay(runs: DataFrame) -> DataFrame:
    delay = col("delay_sec")
    explained_delay = reduce(operator.add, (col(f"{cause}_sec") for cause in CAUSES))
    scale = least(try_divide(delay, explained_delay), lit(1.0))
    scaled_delays = {f"{cause}_sec": col(f"{cause}_sec") * scale for cause in CAUSES}
    attributed_df = runs.withColumns(
        {
            **scaled_delays,
            "unexplained_sec": greatest(delay - explained_delay, lit(0.0)),
        }
    )

    top_cause = greatest(
        *(expr(f"struct({cause}_sec AS sec, '{cause}' AS cause)") for cause in CAUSES)
    )
    meets_threshold = top_cause["sec"] >= delay / 10
    return attributed_df.withColumn(
        "main_cause", when(meets_threshold, top_cause["cause"]).otherwise("unexplained")
    )
