"""Test dataset generation, ingestion, approximate statistics and partition planning."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from shufflescope.datasets import checks, estimates, generate, ingest, queries, sql
from shufflescope.plans.queries import skew_partition_plan
from shufflescope.sources.tables import load_table
from tests.support.labs import (
    field_of,
    make_line_rows,
    pair_of,
    read_table_rows,
    table,
    read_output_lines,
)
from tests.support.results import assert_matches_sql, physical_plan, collect_sorted_rows


def assert_expected_distribution(records):
    """Assert that each value decile and skew key bucket is within five standard deviations of its expected count."""
    assert sorted(record.id for record in records) == list(range(len(records)))
    assert all(
        0 <= record.value <= 1_000_000 and 1 <= record.skew_key <= 1_000_000
        for record in records
    )
    decile_counts = Counter(min(record.value // 100_000, 9) for record in records)
    key_counts = Counter(min(record.skew_key, 11) for record in records)
    counts_and_probs = [(decile_counts[decile], 0.1) for decile in range(10)]
    counts_and_probs += [
        (key_counts[1], 0.815),
        (key_counts[11], 0.05),
        *((key_counts[key], 0.015) for key in range(2, 11)),
    ]
    counts_and_probs += [
        (
            sum(record.skew_key == 1 and record.value < 500_000 for record in records),
            0.815 / 2,
        )
    ]
    for count, p in counts_and_probs:
        assert (
            abs(count - len(records) * p)
            <= 5 * math.sqrt(len(records) * p * (1 - p)) + 5
        )


def keys_by_dataset(data_dir, field_index):
    keys = defaultdict(list)
    for dataset, _, line in read_table_rows(data_dir, "record_lines"):
        keys[dataset] += [
            key for key in [field_of(line, field_index)] if key is not None
        ]
    return {dataset: sorted(dataset_keys) for dataset, dataset_keys in keys.items()}


def pair_counts(data_dir):
    return Counter(
        pair[0]
        for *_, line in read_table_rows(data_dir, "pair_lines")
        if (pair := pair_of(line))
    )


def test_generate_records(spark, lab):
    records = queries.generate_records(spark, lab).collect()
    assert len(records) == len(read_table_rows(lab, "record_lines"))
    assert_expected_distribution(records)


def test_generate_scale_ladder(spark, lab):
    records = queries.generate_scale_ladder(spark, lab).collect()
    sizes = Counter(dataset for dataset, *_ in read_table_rows(lab, "record_lines"))
    assert Counter(record.size_tag for record in records) == sizes
    assert len({record[1:] for record in records}) == max(sizes.values(), default=0)
    for size_tag in sizes:
        assert_expected_distribution(
            [record for record in records if record.size_tag == size_tag]
        )


def test_records_depend_only_on_seed_and_id(spark):
    large_df = generate.records(spark, 300_000)
    assert (
        large_df.rdd.getNumPartitions()
        > generate.records(spark, 100).rdd.getNumPartitions()
    )
    assert collect_sorted_rows(large_df.filter("id < 100")) == collect_sorted_rows(
        generate.records(spark, 100)
    )
    assert generate.records(spark, 100, seed=43).intersect(large_df).isEmpty()
    assert_expected_distribution(large_df.collect())


def test_write_ladder_writes_headerless_csv_partitioned_by_dataset(spark, tmp_path):
    generate.write_ladder(spark, str(tmp_path / "ladder"), [(2, "2m"), (4, "4m")])
    expected = [
        f"{record.id},{record.value},{record.skew_key}"
        for record in generate.records(spark, 4).collect()
    ]
    assert read_output_lines(tmp_path / "ladder" / "dataset=4m") == expected
    assert read_output_lines(tmp_path / "ladder" / "dataset=2m") == expected[:2]


def test_ladder_supports_many_datasets(spark):
    steps_df = spark.range(12_000).selectExpr(
        "string(id) AS dataset", "IF(id = 7, 120000, id % 3) AS count"
    )
    records_df = generate.generate_ladder_from_steps(steps_df)
    assert sorted(records_df.groupBy("dataset").count().collect()) == sorted(
        steps_df.filter("count > 0").collect()
    )
    assert (
        records_df.drop("dataset")
        .distinct()
        .exceptAll(generate.records(spark, 120_000))
        .isEmpty()
    )
    assert records_df.filter("dataset = '7'").select("id").distinct().count() == 120_000


def test_rejects_duplicate_size_tags_and_negative_counts(spark):
    with pytest.raises(ValueError, match="distinct"):
        generate.ladder(spark, [(1, "2m"), (2, "2m")])
    with pytest.raises(ValueError, match="negative"):
        generate.records(spark, -1)


def test_reload_overwrites_only_matching_datasets_and_their_quarantine(spark, tmp_path):
    output_dir = str(tmp_path / "records")
    initial_rows = (
        make_line_rows("2m", ["1,2,3", "1,2"])
        + make_line_rows("048", ["4,5,6", "a,b,c"])
        + make_line_rows("8m", ["0,0,1"])
    )
    ingest.load_records(table(spark, "record_lines", initial_rows), output_dir)
    ingest.load_records(
        table(
            spark,
            "record_lines",
            make_line_rows("2m", ["7,8,9"]) + make_line_rows("8m", [""]),
        ),
        output_dir,
    )
    assert collect_sorted_rows(ingest.read_valid_records(spark, output_dir)) == [
        ("048", 0, 4, 5, 6),
        ("2m", 0, 7, 8, 9),
    ]
    quarantined = collect_sorted_rows(ingest.read_quarantine(spark, output_dir))
    assert quarantined == [
        ("048", 1, "bad_integer", "a,b,c"),
        ("8m", 0, "field_count", ""),
    ]
    assert "PartitionFilters: []" not in physical_plan(
        ingest.read_valid_records(spark, output_dir).filter("dataset = '2m'")
    )


@pytest.mark.parametrize("block_bits", [0, 3])
def test_sort_order_check_handles_block_boundaries(spark, lab, block_bits):
    result_df = checks.check_sort_order(
        load_table(spark, lab, "record_lines"), block_bits=block_bits
    )
    assert_matches_sql(result_df, lab, sql.SORT_ORDER_CHECK_SQL)


def test_approx_distinct_keys(spark, lab):
    actual = {
        (row.dataset, row.key_field): row
        for row in queries.approx_distinct_keys(spark, lab).collect()
    }
    for index, field in enumerate(["id", "value", "skew_key"]):
        for dataset, keys in keys_by_dataset(lab, index).items():
            row = actual.pop((dataset, field))
            assert row.n_rows == len(keys)
            assert row.distinct_keys == pytest.approx(len(set(keys)), rel=0.05)
    assert not actual


def test_approx_range_bounds(spark, lab):
    actual = {
        row[:3]: row.upper_key
        for row in queries.approx_range_bounds(spark, lab).collect()
    }
    for index, field in [(0, "id"), (2, "skew_key")]:
        for dataset, keys in keys_by_dataset(lab, index).items():
            bounds = [
                actual.pop((dataset, field, bound_no))
                for bound_no in range(1, 16)
                if keys
            ]
            assert bounds == sorted(bounds) and set(bounds) <= set(keys)
            for bound_no, bound in enumerate(bounds, start=1):
                assert (
                    bisect_left(keys, bound) <= (bound_no / 16 + 0.01) * len(keys) + 1
                )
                assert (
                    bisect_right(keys, bound) >= (bound_no / 16 - 0.01) * len(keys) - 1
                )
    assert not actual


def assert_hot_keys(estimated_counts, exact_counts):
    total = exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.0025 * total
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total + 1


def test_approx_hot_keys(spark, lab):
    assert_hot_keys(
        dict(queries.approx_hot_keys(spark, lab).collect()), pair_counts(lab)
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 200 == 0, -1)
        .when(row_id % 401 == 1, -2)
        .when(row_id > 700_000, -3)
        .otherwise(row_id)
    )
    keys_df = spark.range(1_000_000, numPartitions=70).select(key.alias("k"))
    counts = Counter(keys_df.toArrow()["k"].to_pylist())
    assert_hot_keys(dict(estimates.estimate_hot_keys(keys_df, "k").collect()), counts)


def test_skew_partition_plan(spark, lab):
    counts = pair_counts(lab)
    target_size = math.ceil(counts.total() / 32)
    plan = collect_sorted_rows(skew_partition_plan(spark, lab))
    partition_sizes = Counter()
    split_sizes = defaultdict(list)
    for key, partition, n_rows in plan:
        assert 0 <= partition < 32 and n_rows > 0
        partition_sizes[partition] += n_rows
        split_sizes[key].append(n_rows)
    assert {key: sum(sizes) for key, sizes in split_sizes.items()} == counts
    assert all(size <= 1.1 * target_size for size in partition_sizes.values())
    for key, count in counts.items():
        assert len(split_sizes[key]) <= (
            1 if count <= target_size / 10 else math.ceil(count / target_size) + 1
        )
    assert collect_sorted_rows(skew_partition_plan(spark, lab)) == plan
