"""Build chart series and scaling trends for run measures by data size.

Window functions run over a series only after it is aggregated to one row per size. When every run is a
separate point, row numbering splits long series instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lit,
    max_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from shufflescope.archive import labels
from shufflescope.functions.columns import mean_where
from shufflescope.functions.labels import WORKLOADS, size_label
from shufflescope.operators.interpolation import fill_zero_gaps
from shufflescope.operators.ordered import with_row_number

SERIES_KEY = ["campaign_id", "manager", "workload"]


def pivot_runtimes(
    runtime_runs: DataFrame, workloads: Sequence[str] = WORKLOADS
) -> DataFrame:
    """Pivot mean runtime by workload for each campaign and size, averaging over all managers."""
    runs = labels.select_runs_with_size(
        labels.repair_labels(runtime_runs), "runtime_sec"
    )
    mean_exprs = [
        mean_where(col("workload") == workload, "runtime_sec").alias(
            f"{workload.replace('-', '_')}_sec"
        )
        for workload in workloads
    ]
    timed_runs = runs.filter(
        col("runtime_sec").isNotNull() & col("workload").isin(*workloads)
    )
    return timed_runs.groupBy("campaign_id", "size_num").agg(*mean_exprs)


def build_series_points(runs: DataFrame, *measures: str) -> DataFrame:
    """Return one point per run, numbered within its series by size and then application ID."""
    numbered = with_row_number(runs, SERIES_KEY, ["size_num", "app_id"], "point_no")
    point_no = col("point_no").cast("int")
    return numbered.select(
        "campaign_id", "workload", "manager", point_no, "size_num", "app_id", *measures
    )


def build_size_axes(runs: DataFrame) -> DataFrame:
    """Return the distinct sizes per campaign and workload, with ascending axis positions and labels."""
    sizes = runs.select("campaign_id", "workload", "size_num").distinct()
    position = row_number().over(
        Window.partitionBy("campaign_id", "workload").orderBy("size_num")
    )
    return sizes.withColumns(
        {"position": position, "size_label": size_label("size_num")}
    )


def interpolate_volumes(
    shuffle_runs: DataFrame, measure: str, output_col: str
) -> DataFrame:
    """Take the latest ``measure`` per series and size, and interpolate failed (zero) measurements.

    ``measured_mb`` holds the original values and ``output_col`` holds the gap-filled values.
    """
    latest = (
        labels.with_size_num(shuffle_runs)
        .dropna(subset=SERIES_KEY)
        .groupBy(*SERIES_KEY, "size_num")
        .agg(max_by(measure, "app_id").alias("measured_mb"))
    )
    return fill_zero_gaps(latest, SERIES_KEY, "size_num", "measured_mb", output_col)


def compute_runtime_scaling(runtime_runs: DataFrame) -> DataFrame:
    """Compute throughput per size and mean runtime growth from the previous size. Relative growth of 1 is linear."""
    means = (
        labels.select_timed_runs(runtime_runs)
        .groupBy(*SERIES_KEY, "size_num")
        .agg(avg("runtime_sec").alias("mean_sec"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("size_num")
    previous_size = lag("size_num").over(series_window)
    growth = col("mean_sec") / lag("mean_sec").over(series_window)
    return means.withColumns(
        {
            "million_rows_per_sec": col("size_num") / col("mean_sec"),
            "prev_size_num": previous_size,
            "growth": growth,
            "relative_growth": try_divide(growth * previous_size, "size_num"),
        }
    )


def fit_volume_trends(
    shuffle_runs: DataFrame, measure: str = "shuffle_read_mb"
) -> DataFrame:
    """Fit a least-squares line to each series' positive volumes by size. The fit is null with fewer than two sizes."""
    points = labels.select_labelled_runs(shuffle_runs, measure).filter(col(measure) > 0)
    # Detect degenerate cases with min == max, since a floating-point variance may not be exactly 0.
    has_single_size = F.min("size_num") == F.max("size_num")
    is_constant = F.min(measure) == F.max(measure)
    fit_exprs = {
        "slope": (lit(0.0), regr_slope(measure, "size_num")),
        "intercept": (F.min(measure), regr_intercept(measure, "size_num")),
        "r2": (lit(1.0), regr_r2(measure, "size_num")),
    }
    return points.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_points"),
        *(
            when(has_single_size, None)
            .when(is_constant, constant_expr)
            .otherwise(regression_expr)
            .alias(name)
            for name, (constant_expr, regression_expr) in fit_exprs.items()
        ),
    )
