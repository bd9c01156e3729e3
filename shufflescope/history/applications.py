"""Select benchmark runs from the application list, using each application's first listed attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lag,
    row_number,
    unix_millis,
)

from shufflescope.functions.columns import floor_div
from shufflescope.functions.labels import RUN_PREFIX, RUNS_PER_SWEEP
from shufflescope.functions.times import MS_PER_MINUTE, to_gmt_timestamp


def first_attempt(field: str) -> Column:
    """Return a field of the first listed (most recent) attempt, or null if there are no attempts."""
    return get("attempts", 0)[field]


def filter_benchmark_runs(
    applications: DataFrame, prefix: str = RUN_PREFIX
) -> DataFrame:
    """Return the applications whose name starts with ``prefix`` (case-sensitive)."""
    return applications.filter(col("name").startswith(prefix))


def with_started_at(applications: DataFrame) -> DataFrame:
    """Add a ``started_at`` timestamp and drop applications without a valid start time."""
    return applications.withColumn(
        "started_at", to_gmt_timestamp(first_attempt("start_time"))
    ).dropna(subset="started_at")


def get_latest_applications(
    applications: DataFrame, n: int = RUNS_PER_SWEEP
) -> DataFrame:
    """Return the ``n`` latest applications by start time, with a 1-based rank in ``position``."""
    return _rank_top_n(applications, n, [desc("started_at"), desc("app_id")])


def get_earliest_applications(
    applications: DataFrame, n: int = RUNS_PER_SWEEP
) -> DataFrame:
    """Return the ``n`` earliest applications by start time, with a 1-based rank in ``position``."""
    return _rank_top_n(applications, n, [asc("started_at"), asc("app_id")])


def sessionize_runs(runs: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize each user's runs into sweeps, splitting where start times are over ``max_gap_minutes`` apart.

    Runs in the same time slot of that length always share a sweep, so the window only sorts slots.
    This bounds each user's window partition by the time range, regardless of the number of runs.
    """
    max_gap_ms = max_gap_minutes * MS_PER_MINUTE
    run_starts = (
        with_started_at(runs)
        .select(first_attempt("spark_user").alias("spark_user"), "name", "started_at")
        .dropna(subset="spark_user")
        .withColumn("slot", floor_div(unix_millis("started_at"), max_gap_ms))
    )
    time_range_aggs = [
        F.min("first_started_at").alias("first_started_at"),
        F.max("last_started_at").alias("last_started_at"),
    ]
    stats_by_name = run_starts.groupBy("spark_user", "slot", "name").agg(
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        count("*").alias("n_runs"),
    )
    user_window = Window.partitionBy("spark_user").orderBy("slot")
    gap_ms = unix_millis("first_started_at") - unix_millis(
        lag("last_started_at").over(user_window)
    )
    slot_to_sweep = (
        stats_by_name.groupBy("spark_user", "slot")
        .agg(*time_range_aggs)
        .withColumn("after_pause", gap_ms > max_gap_ms)
        .select(
            "spark_user",
            "slot",
            (count_if("after_pause").over(user_window) + 1)
            .cast("int")
            .alias("sweep_no"),
        )
    )
    return (
        stats_by_name.join(slot_to_sweep, ["spark_user", "slot"])
        .groupBy("spark_user", "sweep_no")
        .agg(
            *time_range_aggs,
            F.sum("n_runs").alias("n_runs"),
            count_distinct("name").alias("n_names"),
        )
    )


def _rank_top_n(applications: DataFrame, n: int, sort_cols: list[Column]) -> DataFrame:
    # Limit first so that each task computes a local top N and the window ranks only the final `n` rows.
    top_n = with_started_at(applications).orderBy(*sort_cols).limit(n)
    return top_n.withColumn("position", row_number().over(Window.orderBy(*sort_cols)))
