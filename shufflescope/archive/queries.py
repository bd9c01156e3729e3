"""Queries over the archived run tables in a data directory. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from shufflescope.archive import campaigns, comparisons, curves, labels
from shufflescope.archive.run_table import RunTable
from shufflescope.functions.labels import LABELS, run_name, size_label, parse_size_tag
from shufflescope.sources.csv_tables import write_and_reload_csv
from shufflescope.sources.schemas import RUN_MEASURES
from shufflescope.sources.tables import load_run_csv, load_table, load_tables
from shufflescope.workspace import create_scratch_folder


def repair_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the runtime and spill tables to CSV with skewed-sort labels repaired, and return each run's labels."""
    output_dir = create_scratch_folder(spark, "repaired")

    def repair_table(source: str) -> DataFrame:
        runs = labels.write_repaired_runs(
            load_table(spark, data_dir, f"{source}_runs"), f"{output_dir}/{source}_runs"
        )
        size_num = parse_size_tag("size_tag").alias("size_num")
        return runs.select(
            lit(source).alias("source"),
            "app_id",
            "campaign_id",
            *LABELS,
            size_num,
            "repaired",
        )

    return repair_table("runtime").union(repair_table("spill"))


def format_run_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each fully labelled run's name from its repaired labels and flag whether the stored name matches."""
    runs = labels.repair_labels(load_table(spark, data_dir, "runtime_runs")).dropna(
        subset=LABELS
    )
    name = run_name(*LABELS)
    return runs.select(
        "app_id", name.alias("run_name"), name.eqNullSafe(col("name")).alias("agrees")
    ).distinct()


def size_tag_to_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each size tag with its parsed size in millions of records, canonical label and run count."""
    runs = labels.repair_labels(load_table(spark, data_dir, "runtime_runs"))
    tag_counts = runs.groupBy("size_tag").agg(count_distinct("app_id").alias("n_runs"))
    size_num = parse_size_tag("size_tag")
    return tag_counts.select(
        "size_tag",
        size_num.alias("size_num"),
        size_label(size_num).alias("size_label"),
        "n_runs",
    )


def exclude_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired spill table, excluding sizes with unreliable measurements."""
    runs = labels.repair_labels(load_table(spark, data_dir, "spill_runs"))
    return labels.drop_sizes(labels.select_runs_with_size(runs, *RUN_MEASURES["spill"]))


def merge_run_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the runtime, shuffle and spill tables into a persisted table with one row per run."""
    table = RunTable(spark, create_scratch_folder(spark, "runs"))
    table.merge(
        **{
            source: load_table(spark, data_dir, f"{source}_runs")
            for source in RUN_MEASURES
        }
    )
    return table.read()


def scan_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the runtime table from CSV with a header into typed rows, without cleaning or deduplication."""
    return load_run_csv(spark, data_dir, "runtime_runs")


def write_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated shuffle table to CSV with a header and read it back."""
    runs = load_table(spark, data_dir, "shuffle_runs").distinct()
    return write_and_reload_csv(
        runs, f"{create_scratch_folder(spark, 'export')}/shuffle_runs"
    )


def runtime_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean runtime per campaign and size, pivoted by workload."""
    return curves.pivot_runtimes(load_run_csv(spark, data_dir, "runtime_runs"))


def runtime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runtime-by-size series for each campaign, workload and manager."""
    runs = labels.repair_labels(load_run_csv(spark, data_dir, "runtime_runs"))
    return curves.build_series_points(
        labels.select_standard_runs(runs, "runtime_sec"), "runtime_sec"
    )


def spill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory and disk spill series, excluding sizes with unreliable measurements."""
    runs = labels.repair_labels(load_run_csv(spark, data_dir, "spill_runs"))
    measures = RUN_MEASURES["spill"]
    return curves.build_series_points(
        labels.drop_sizes(labels.select_standard_runs(runs, *measures)), *measures
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw shuffle read and write series, including failed measurements."""
    runs = load_table(spark, data_dir, "shuffle_runs")
    measures = RUN_MEASURES["shuffle"]
    return curves.build_series_points(
        labels.select_standard_runs(runs, *measures), *measures
    )


def distinct_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct sizes on the spill curve axis for each campaign and workload."""
    runs = labels.select_runs_with_size(
        labels.repair_labels(load_table(spark, data_dir, "spill_runs"))
    )
    return curves.build_size_axes(
        labels.drop_sizes(runs).filter(col("workload").isNotNull())
    )


def shuffle_write_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffle write series, with failed (zero) measurements interpolated by size and flagged."""
    return curves.interpolate_volumes(
        load_run_csv(spark, data_dir, "shuffle_runs"), "shuffle_write_mb", "write_mb"
    )


def interpolate_zero_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffle read series, with failed (zero) measurements interpolated by size and flagged."""
    return curves.interpolate_volumes(
        load_table(spark, data_dir, "shuffle_runs"), "shuffle_read_mb", "read_mb"
    )


def scaling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput at each size and runtime growth between consecutive sizes."""
    return curves.compute_runtime_scaling(load_table(spark, data_dir, "runtime_runs"))


def scaling_linearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line to each shuffle read series and return its slope (MiB per million records), intercept and R^2."""
    return curves.fit_volume_trends(load_table(spark, data_dir, "shuffle_runs"))


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hash and sort managers' runtimes for each workload and size."""
    return comparisons.compare_manager_runtimes(
        load_table(spark, data_dir, "runtime_runs")
    )


def compare_shuffle_and_spill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hash and sort managers' shuffle volume and spill for each workload and size."""
    return comparisons.compare_manager_volumes(
        *load_tables(spark, data_dir, "shuffle_runs", "spill_runs")
    )


def strategy_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a shuffle manager for each workload and size, based on campaigns that ran both managers."""
    return comparisons.recommend_manager(load_table(spark, data_dir, "runtime_runs"))


def skew_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the slowdown of the skewed sort relative to the plain sort."""
    return comparisons.compute_skew_penalty(load_table(spark, data_dir, "runtime_runs"))


def shuffle_io_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shuffle read and write volumes for each run."""
    return comparisons.compute_read_write_balance(
        load_table(spark, data_dir, "shuffle_runs")
    )


def workload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runtime, shuffle and spill per campaign, workload and manager."""
    return comparisons.summarize_workloads(
        *load_tables(spark, data_dir, "runtime_runs", "shuffle_runs", "spill_runs")
    )


def runtime_factor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of log-runtime variance explained by workload, manager and size for each campaign."""
    return comparisons.compute_variance_shares(
        load_table(spark, data_dir, "runtime_runs")
    )


def repeat_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure run-to-run variability in runtime per cluster and benchmark cell."""
    return campaigns.compute_runtime_stats(
        *load_tables(spark, data_dir, "runtime_runs", "campaigns")
    )


def runtime_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs over 25% slower than the median of the previous five for the same cluster and benchmark cell."""
    return campaigns.detect_regressions(
        *load_tables(spark, data_dir, "runtime_runs", "campaigns")
    )


def campaign_speed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate campaign runtime multipliers that are comparable across clusters and incomplete benchmark grids."""
    return campaigns.slowness(load_table(spark, data_dir, "runtime_runs"))
