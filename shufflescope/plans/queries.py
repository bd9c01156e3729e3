"""Campaign planning and partitioning queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shufflescope.operators.parsing import parse_valid_pairs
from shufflescope.plans import grid, partitioning
from shufflescope.sources.tables import load_table, load_tables


def experiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each campaign's plan into its runs, with name, output folder and execution order."""
    return grid.expand_campaign_grid(load_table(spark, data_dir, "campaigns"))


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grid cells that have no finished run, so that an interrupted campaign can be resumed."""
    return grid.open_cells(*load_tables(spark, data_dir, "campaigns", "runtime_runs"))


def output_completion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every run's output folder for its success marker and summarize its contents."""
    return grid.summarize_output_folders(load_table(spark, data_dir, "result_files"))


def partition_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of the pairs across 4, 32 and 200 reducers, with each reducer's most frequent key."""
    return partitioning.compute_reducer_loads(
        parse_valid_pairs(load_table(spark, data_dir, "pair_lines")), "k"
    )


def skew_partition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a shuffle that roughly balances the pairs across 32 reducers, splitting only large keys."""
    return partitioning.plan_balanced_partitions(
        parse_valid_pairs(load_table(spark, data_dir, "pair_lines")), "k"
    )
