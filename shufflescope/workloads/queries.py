"""Workload queries over the datasets in a data directory. Results are read back from the output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shufflescope.operators import aggregation, parsing
from shufflescope.operators.layout import range_sort
from shufflescope.sources import text
from shufflescope.sources.tables import get_datasets_dir, get_text_dir, load_table
from shufflescope.workloads import jobs, layouts, measure, sweep
from shufflescope.workspace import create_scratch_folder


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 'reduce' workload: count record lines grouped by their second field."""
    dest = _create_scratch_destination(spark)
    jobs.run_record_workload(
        _read_table_lines(spark, data_dir, "record_lines"), "reduce", dest
    )
    return text.read_totals(spark, dest.output, "k", "n")


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 'sort' workload: sort record lines by their first field, leaving the text unchanged."""
    return _run_sort(spark, data_dir, "sort")


def sort_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 'sort-skew' workload: sort record lines by their third field, which has one hot key."""
    return _run_sort(spark, data_dir, "sort-skew")


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 'reduce' pair job: sum values by key with map-side aggregation."""
    return _run_pair_job(spark, data_dir, "reduce")


def group_then_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 'group' pair job: shuffle every value, then sum by key."""
    return _run_pair_job(spark, data_dir, "group")


def workload_sweep(spark: SparkSession, data_dir: str, at_once: int = 6) -> DataFrame:
    """Run the three record workloads on every dataset and summarize each run's output files."""
    datasets_dir = get_datasets_dir(spark, data_dir)
    dest = _create_scratch_destination(spark)
    runs = sweep.plan_runs(spark, datasets_dir)
    sweep.run_sweep(text.read_datasets(spark, datasets_dir), runs, dest, at_once)
    return sweep.summarize_outputs(spark, runs, dest)


def measure_workloads(
    spark: SparkSession, data_dir: str, min_partitions: int = 8
) -> DataFrame:
    """Run each workload and the baseline skewed sort on every dataset, and report their event log metrics."""
    datasets_dir = get_datasets_dir(spark, data_dir)
    dest = _create_scratch_destination(spark)
    lines = text.read_datasets(spark, datasets_dir)
    # Set the partition count explicitly: AQE would sort a small dataset in a single task, hiding any skew.
    partitions = max(min_partitions, lines.rdd.getNumPartitions())
    return measure.measure_sweep(
        lines,
        sweep.add_baseline_sorts(sweep.plan_runs(spark, datasets_dir), partitions),
        dest,
    )


def measure_skew_penalty(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Measure skew overhead by sorting each dataset by id and by the skewed key, with and without mitigation."""
    datasets_dir = get_datasets_dir(spark, data_dir)
    dest = _create_scratch_destination(spark)
    runs = sweep.add_baseline_sorts(
        sweep.plan_runs(spark, datasets_dir, workloads=["sort", "sort-skew"]),
        partitions,
    )
    return measure.measure_skew(text.read_datasets(spark, datasets_dir), runs, dest)


def balanced_range_sort(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Sort by the skewed key, then id, into the given number of evenly sized files."""
    dest = _create_scratch_destination(spark)
    sort_keys = ["skew_key", "id"]
    jobs.sort_records(
        _read_table_lines(spark, data_dir, "record_lines"), sort_keys, dest, partitions
    )
    output_df = parsing.with_record_fields(
        text.read_lines_in_order(spark, dest.output), *sort_keys
    )
    return output_df.select("position", *sort_keys, "line", "partition_id")


def salted_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum by the skewed key, using salting to spread the hot key across buckets."""
    records = parsing.filter_valid_fields(
        load_table(spark, data_dir, "record_lines"), "value", "skew_key"
    )
    return aggregation.salted_totals(
        records, "skew_key", "value", row_id=["dataset", "line_no"]
    )


def hash_redistribute(
    spark: SparkSession, data_dir: str, partitions: int = 16
) -> DataFrame:
    """Write the record lines hash-partitioned by value, without sorting."""
    lines = parsing.filter_valid_fields(
        load_table(spark, data_dir, "record_lines"), "value"
    )
    records = lines.withColumnRenamed("value", "k").select(
        "dataset", "line_no", "k", "line"
    )
    return layouts.write_hash_partitioned(
        records, "k", partitions, _create_scratch_destination(spark).output
    )


def sort_redistribute(
    spark: SparkSession, data_dir: str, partitions: int = 16
) -> DataFrame:
    """Write the pairs partitioned by key and sorted by key within each partition."""
    pairs = parsing.parse_valid_pairs(load_table(spark, data_dir, "pair_lines")).drop(
        "line"
    )
    output_dir = _create_scratch_destination(spark).output
    return layouts.write_sorted_partitions(
        pairs, "k", partitions, ["line_no", "file_name"], output_dir
    )


def write_pairs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the number of pairs per key as ``(k,n)`` text lines."""
    output_dir = _create_scratch_destination(spark).output
    pairs = parsing.parse_valid_pairs(load_table(spark, data_dir, "pair_lines"))
    text.write_totals(aggregation.count_by_key(pairs, "k"), output_dir, "k", "n")
    return text.read_totals(spark, output_dir, "k", "n")


def write_sorted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pair files into text files sorted by key, then value, then line text."""
    output_dir = _create_scratch_destination(spark).output
    pairs = parsing.parse_valid_pairs(load_table(spark, data_dir, "pair_lines"))
    text.write_lines(
        range_sort(pairs, ["k", "v", "line"], spread_by=["line_no", "file_name"]),
        output_dir,
    )
    return text.read_lines_in_order(spark, output_dir).select("position", "line")


def _run_sort(spark: SparkSession, data_dir: str, workload: str) -> DataFrame:
    dest = _create_scratch_destination(spark)
    key = jobs.KEY_FIELDS[workload]
    jobs.run_record_workload(
        _read_table_lines(spark, data_dir, "record_lines"), workload, dest
    )
    return parsing.with_record_fields(
        text.read_lines_in_order(spark, dest.output), key
    ).select("position", key, "line")


def _run_pair_job(spark: SparkSession, data_dir: str, operation: str) -> DataFrame:
    dest = _create_scratch_destination(spark)
    jobs.run_pair_workload(
        _read_table_lines(spark, data_dir, "pair_lines"), operation, dest
    )
    return text.read_totals(spark, dest.output, "k", "total")


def _read_table_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return text.read_lines(spark, get_text_dir(spark, data_dir, table))


def _create_scratch_destination(spark: SparkSession) -> jobs.Destination:
    scratch_dir = create_scratch_folder(spark, "workload")
    return jobs.Destination(f"{scratch_dir}/output", f"{scratch_dir}/quarantine")
