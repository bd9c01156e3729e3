"""Queries over the record and pair datasets in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shufflescope.datasets import checks, estimates, generate, ingest, skew
from shufflescope.functions.fields import RECORD_FIELDS
from shufflescope.operators import parsing
from shufflescope.sources import text
from shufflescope.sources.tables import get_datasets_dir, load_table
from shufflescope.workspace import create_scratch_folder


def generate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a clean dataset with as many records as there are stored lines, and write it as CSV."""
    output_path = f"{create_scratch_folder(spark, 'generate')}/records"
    generate.write_dataset(
        spark, load_table(spark, data_dir, "record_lines").count(), output_path
    )
    return text.read_records(spark, output_path)


def generate_scale_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate clean datasets with the stored datasets' tags and sizes, each a prefix of the larger ones."""
    output_path = f"{create_scratch_folder(spark, 'generate')}/ladder"
    steps = load_table(spark, data_dir, "record_lines").groupBy("dataset").count()
    text.write_records(generate.generate_ladder_from_steps(steps), output_path)
    return text.read_generated_datasets(spark, output_path).withColumnRenamed(
        "dataset", "size_tag"
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every dataset's text files, returning one row per raw line with its dataset tag."""
    return text.read_datasets(spark, get_datasets_dir(spark, data_dir))


def extract_int_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each workload's key from every record line, or null if that workload would reject the line."""
    return parsing.with_record_fields(
        load_table(spark, data_dir, "record_lines"), *RECORD_FIELDS
    ).drop("line")


def parse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines consisting of exactly two integers into typed pairs."""
    return parsing.parse_valid_pairs(load_table(spark, data_dir, "pair_lines")).drop(
        "line"
    )


def write_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all valid records as plain headerless CSV, which the workloads accept in strict mode."""
    output_path = f"{create_scratch_folder(spark, 'clean')}/records"
    records = parsing.parse_valid_records(load_table(spark, data_dir, "record_lines"))
    text.write_records(records.select(*RECORD_FIELDS), output_path)
    return text.read_records(spark, output_path)


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load record lines into a typed table, quarantine malformed ones, and return each line's status."""
    table_path = f"{create_scratch_folder(spark, 'ingest')}/records"
    ingest.load_records(load_table(spark, data_dir, "record_lines"), table_path)
    return ingest.read_loaded_lines(spark, table_path).drop("line")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset's size, ids, values and key skew for comparison with the intended distribution."""
    return checks.profile_datasets(load_table(spark, data_dir, "record_lines"))


def ladder_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dataset is a subset of the next larger one, so that sizes are comparable."""
    return checks.check_ladder_consistency(load_table(spark, data_dir, "record_lines"))


def sort_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dataset is already ordered by a sort key, which would bias that sort benchmark."""
    return checks.check_sort_order(load_table(spark, data_dir, "record_lines"))


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skewed key's count, share and rank, and flag hot keys that would overload a task."""
    return skew.profile_keys(
        parsing.filter_valid_fields(
            load_table(spark, data_dir, "record_lines"), "skew_key"
        ),
        "skew_key",
    )


def combine_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many shuffle records a map-side combine saves for each pair file."""
    return skew.compute_combiner_savings(load_table(spark, data_dir, "pair_lines"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keys in each field of each dataset, to size a shuffle before running it."""
    return estimates.distinct_keys(load_table(spark, data_dir, "record_lines"))


def approx_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounds that split each dataset into 16 equal-sized range partitions."""
    return estimates.estimate_range_bounds(load_table(spark, data_dir, "record_lines"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys with at least 0.5% of the pairs, without counting every key."""
    return estimates.estimate_hot_keys(
        parsing.parse_valid_pairs(load_table(spark, data_dir, "pair_lines")), "k"
    )
