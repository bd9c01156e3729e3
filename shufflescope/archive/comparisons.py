"""Compare shuffle managers, measure the cost of data skew and decompose runtime variance by factor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    ln,
    try_divide,
    var_pop,
    when,
)

from shufflescope.archive import labels
from shufflescope.functions.columns import positive_or_null, mean_where, sum_where
from shufflescope.functions.labels import MANAGERS
from shufflescope.sources.schemas import RUN_MEASURES

# Mean runtimes that differ by less than this many seconds count as a tie.
TIE_TOLERANCE_SECONDS = 1e-6

_COMPARISON_KEY = ["campaign_id", "workload", "size_num"]


def compare_manager_runtimes(runtime_runs: DataFrame) -> DataFrame:
    """Return each manager's mean runtime, the sort/hash ratio and the winner per campaign, workload and size."""
    means = _compare_manager_means(
        labels.select_timed_runs(runtime_runs), _COMPARISON_KEY, "runtime_sec", "sec"
    )
    diff_sec = col("sort_sec") - col("hash_sec")
    winner = (
        when(F.abs(diff_sec) < TIE_TOLERANCE_SECONDS, "tie")
        .when(diff_sec > 0, "hash")
        .when(diff_sec < 0, "sort")
    )
    return means.withColumn("winner", winner)


def compare_manager_volumes(
    shuffle_runs: DataFrame, spill_runs: DataFrame
) -> DataFrame:
    """Compare the managers' mean shuffle and spill volumes per campaign, workload and size.

    Zero spill is valid, but zero shuffle volume indicates a failed measurement and is excluded.
    """

    def unpivot_measures(runs: DataFrame, measures: list[str]) -> DataFrame:
        labelled = labels.select_labelled_runs(labels.repair_labels(runs), *measures)
        return labelled.unpivot(["manager", *_COMPARISON_KEY], measures, "metric", "mb")

    shuffle_volumes = unpivot_measures(shuffle_runs, RUN_MEASURES["shuffle"]).filter(
        col("mb") > 0
    )
    spill_volumes = unpivot_measures(spill_runs, RUN_MEASURES["spill"]).filter(
        col("mb").isNotNull()
    )
    return _compare_manager_means(
        shuffle_volumes.union(spill_volumes), [*_COMPARISON_KEY, "metric"], "mb", "mb"
    )


def recommend_manager(runtime_runs: DataFrame, min_speedup: float = 1.05) -> DataFrame:
    """Recommend the manager whose speedup exceeds ``min_speedup`` per workload and size, otherwise 'either'.

    Only campaigns that ran both managers are included, so differences between clusters cancel out.
    """
    comparisons = compare_manager_runtimes(runtime_runs).filter(
        col("ratio").isNotNull()
    )
    summary = comparisons.groupBy("workload", "size_num").agg(
        count("*").alias("contests"),
        count_if(col("winner") == "hash").alias("hash_wins"),
        count_if(col("winner") == "sort").alias("sort_wins"),
        exp(avg(ln("ratio"))).alias("mean_ratio"),
    )
    ratio = col("mean_ratio")
    recommendation = (
        when(ratio > min_speedup, "hash")
        .when(ratio < 1 / min_speedup, "sort")
        .otherwise("either")
    )
    return summary.withColumn("recommended", recommendation)


def compute_skew_penalty(runtime_runs: DataFrame) -> DataFrame:
    """Compute the ratio of skewed to plain sort mean runtime for each campaign, manager and size that has both."""
    means = (
        labels.select_timed_runs(runtime_runs)
        .filter(col("workload").isin("sort", "sort-skew"))
        .groupBy("campaign_id", "manager", "size_num")
        .agg(
            mean_where(col("workload") == "sort", "runtime_sec").alias("sort_sec"),
            mean_where(col("workload") == "sort-skew", "runtime_sec").alias("skew_sec"),
        )
    )
    return means.withColumn("penalty", col("skew_sec") / col("sort_sec")).dropna(
        subset="penalty"
    )


def compute_read_write_balance(shuffle_runs: DataFrame) -> DataFrame:
    """Compute each run's shuffle read/write difference and ratio. Both are null if either measurement failed."""
    runs = shuffle_runs.select(
        "app_id", "campaign_id", *RUN_MEASURES["shuffle"]
    ).distinct()
    read_mb = positive_or_null("shuffle_read_mb")
    write_mb = positive_or_null("shuffle_write_mb")
    return runs.withColumns(
        {"difference_mb": read_mb - write_mb, "ratio": read_mb / write_mb}
    )


def summarize_workloads(
    runtime_runs: DataFrame, shuffle_runs: DataFrame, spill_runs: DataFrame
) -> DataFrame:
    """Return runtime range, peak shuffle volume and smallest size that spills per campaign, workload and manager."""
    volumes = shuffle_runs.groupBy("app_id").agg(
        *(
            F.max(positive_or_null(measure)).alias(measure)
            for measure in RUN_MEASURES["shuffle"]
        )
    )
    spilled_app_ids = (
        spill_runs.filter(greatest(*RUN_MEASURES["spill"]) > 0)
        .select("app_id")
        .distinct()
    )
    return (
        labels.select_labelled_runs(labels.repair_labels(runtime_runs), "runtime_sec")
        .join(volumes, "app_id", "left")
        .join(spilled_app_ids.withColumn("spilled", lit(True)), "app_id", "left")
        .groupBy("campaign_id", "workload", "manager")
        .agg(
            count("*").alias("n_runs"),
            F.min(positive_or_null("runtime_sec")).alias("min_sec"),
            F.max(positive_or_null("runtime_sec")).alias("max_sec"),
            F.max("shuffle_read_mb").alias("peak_read_mb"),
            F.max("shuffle_write_mb").alias("peak_write_mb"),
            F.min(when(col("spilled"), col("size_num"))).alias("first_spill_size"),
        )
    )


def compute_variance_shares(runtime_runs: DataFrame) -> DataFrame:
    """Compute the share of log-runtime variance explained by workload, manager and size for each campaign.

    Between-group and within-group sums of squares use deviations from the mean. Raw sums of squares
    would suffer catastrophic cancellation when runtimes are nearly equal.
    """
    factors = {
        "workload_share": "workload",
        "manager_share": "manager",
        "size_share": "size_num",
    }
    runs = labels.select_timed_runs(runtime_runs).select(
        "campaign_id",
        "runtime_sec",
        *(col(factor).cast("string").alias(share) for share, factor in factors.items()),
    )
    log_sec, n = ln("runtime_sec"), col("n")
    level_stats = (
        runs.unpivot(["campaign_id", "runtime_sec"], list(factors), "factor", "level")
        .groupBy("campaign_id", "factor", "level")
        .agg(
            count("*").alias("n"),
            avg(log_sec).alias("mean"),
            (var_pop(log_sec) * count("*")).alias("within"),
            F.min("runtime_sec").alias("shortest"),
            F.max("runtime_sec").alias("longest"),
        )
    )
    # Window partitions are small: each campaign is already aggregated to one row per factor level.
    campaign_window = Window.partitionBy("campaign_id")
    overall_mean = F.sum(n * col("mean")).over(campaign_window) / F.sum(n).over(
        campaign_window
    )

    def compute_share(factor: str) -> Column:
        ss_between, ss_within = (
            sum_where(col("factor") == factor, column)
            for column in ("between", "within")
        )
        return when(
            F.min("shortest") < F.max("longest"),
            try_divide(ss_between, ss_between + ss_within),
        )

    return (
        level_stats.withColumn("between", n * (col("mean") - overall_mean) ** 2)
        .groupBy("campaign_id")
        .agg(
            sum_where(col("factor") == "size_share", "n").alias("n_runs"),
            *(compute_share(factor).alias(factor) for factor in factors),
        )
    )


def _compare_manager_means(
    runs: DataFrame, keys: list[str], measure: str, unit: str
) -> DataFrame:
    mean_exprs = [
        mean_where(col("manager") == manager, measure).alias(f"{manager}_{unit}")
        for manager in MANAGERS
    ]
    means = runs.filter(col("manager").isin(*MANAGERS)).groupBy(*keys).agg(*mean_exprs)
    return means.withColumn("ratio", try_divide(f"sort_{unit}", f"hash_{unit}"))
