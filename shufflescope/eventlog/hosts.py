"""Per-host shuffle load and task run time metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, try_divide

from shufflescope.eventlog import events
from shufflescope.functions.times import utc_day

# Bounds the rank error of a percentile to 1/2000 of the task count.
_PERCENTILE_ACCURACY = 2_000


def compute_daily_load(log: DataFrame) -> DataFrame:
    """Sum shuffle read, write and spill bytes per UTC day and host, and compare each host's reads to the daily mean."""
    counters = ["remote_bytes", "local_bytes", "write_bytes", "disk_spill_bytes"]
    daily_totals = (
        events.task_ends(log, "host", "finish_ms", *counters)
        .groupBy(utc_day(col("finish_ms")).alias("utc_day"), "host")
        .agg(
            count("*").alias("task_ends"),
            *(F.sum(counter).alias(counter) for counter in counters),
        )
    )
    read_bytes = col("remote_bytes") + col("local_bytes")
    # After aggregation, each window partition has one row per host.
    daily_mean = avg(read_bytes).over(Window.partitionBy("utc_day"))
    return daily_totals.withColumns(
        {
            "remote_share": try_divide("remote_bytes", read_bytes),
            "load_ratio": try_divide(read_bytes, daily_mean),
        }
    )


def estimate_run_time_percentiles(
    log: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate run time percentiles of successful tasks, by host and whether they spilled to disk."""
    quantiles = percentile_approx(
        "reported_run_ms", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    return (
        events.read_successful_tasks(log, "host", "reported_run_ms", "disk_spill_bytes")
        .dropna(subset="reported_run_ms")
        .groupBy("host", (col("disk_spill_bytes") > 0).alias("spilled"))
        .agg(
            count("*").alias("n_tasks"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
        )
    )
