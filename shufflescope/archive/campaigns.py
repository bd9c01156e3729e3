"""Cross-campaign analysis: runtime variability, performance regressions and relative campaign speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, ln, stddev_samp

from shufflescope.archive.comparisons import TIE_TOLERANCE_SECONDS
from shufflescope.archive.labels import CELL_KEY, select_timed_runs
from shufflescope.operators.effects import estimate_group_effects
from shufflescope.operators.medians import aggregate_with_medians, array_median
from shufflescope.operators.ordered import with_preceding_values

CLUSTER_CELL_KEY = ["cluster_name", *CELL_KEY]


def compute_runtime_stats(runtime_runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute runtime summary statistics per cluster and benchmark cell."""
    cell_stats = aggregate_with_medians(
        _join_runs_to_clusters(runtime_runs, campaigns),
        CLUSTER_CELL_KEY,
        {"median_sec": "runtime_sec"},
        count("*").alias("n_runs"),
        avg("runtime_sec").alias("mean_sec"),
        F.min("runtime_sec").alias("min_sec"),
        F.max("runtime_sec").alias("max_sec"),
        stddev_samp("runtime_sec").alias("stddev_sec"),
    )
    return cell_stats.select(
        *CLUSTER_CELL_KEY,
        "n_runs",
        "mean_sec",
        "median_sec",
        "min_sec",
        "max_sec",
        "stddev_sec",
    )


def detect_regressions(
    runtime_runs: DataFrame,
    campaigns: DataFrame,
    lookback: int = 5,
    factor: float = 1.25,
) -> DataFrame:
    """Return runs whose runtime exceeds ``factor`` times the baseline.

    The baseline is the median of the previous ``lookback`` runs for the same cluster and benchmark cell.
    """
    runs = _join_runs_to_clusters(runtime_runs, campaigns)
    runtime = col("runtime_sec")
    baseline = col("baseline_sec")
    return (
        with_preceding_values(
            runs,
            CLUSTER_CELL_KEY,
            ["started_at", "app_id"],
            "runtime_sec",
            lookback,
            "earlier",
        )
        .withColumn("baseline_sec", array_median("earlier"))
        .filter(runtime - factor * baseline > TIE_TOLERANCE_SECONDS)
        .select(
            "app_id",
            *CLUSTER_CELL_KEY,
            runtime,
            baseline,
            (runtime / baseline).alias("slowdown"),
        )
    )


def slowness(runtime_runs: DataFrame) -> DataFrame:
    """Estimate each campaign's runtime multiplier, controlling for the benchmark cells it ran.

    Log runtime is fitted as a campaign effect plus a cell effect. Campaigns connected by shared cells
    have a geometric mean slowness of 1.
    """
    observations = select_timed_runs(runtime_runs).withColumn(
        "log_sec", ln("runtime_sec")
    )
    effects = estimate_group_effects(observations, "campaign_id", CELL_KEY, "log_sec")
    return effects.select(
        "campaign_id", col("n").alias("n_runs"), exp("effect").alias("slowness")
    )


def _join_runs_to_clusters(runtime_runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    clusters = campaigns.select("campaign_id", "cluster_name", "started_at").filter(
        col("cluster_name").isNotNull()
    )
    return select_timed_runs(runtime_runs).join(clusters, "campaign_id")
