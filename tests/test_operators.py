"""Tests that compare window, median, interpolation and aggregation operators with plain Python reference results."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count

from shufflescope.operators import aggregation, ordered
from shufflescope.operators.hot_groups import split_hot_groups
from shufflescope.operators.interpolation import fill_zero_gaps
from shufflescope.operators.medians import aggregate_with_medians
from shufflescope.session import MAX_GROUP_ROWS_CONF, session_settings
from shufflescope.sources.literals import create_dataframe
from tests.support.results import physical_plan, collect_sorted_rows


@pytest.fixture(
    params=[1_000_000, 20, 1], ids=["no-hot-group", "some-hot-groups", "all-hot"]
)
def group_limit(request, spark):
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: str(request.param)}):
        yield request.param


@pytest.fixture(params=[12, 400], ids=["slices-of-one-row", "long-slices"])
def skewed_rows(request):
    rng = random.Random(request.param)
    keys = ["hot"] * 5 + [None] * 2 + ["a", "b"]
    positions = rng.sample(range(-1000, 1000), request.param)
    return [
        (rng.choice([*keys, f"rare-{position % 9}"]), position, rng.randint(-5, 30))
        for position in positions
    ]


def make_df(spark, rows):
    return create_dataframe(spark, rows, "key STRING, place INT, amount INT")


def group_rows_by_key(rows):
    groups = defaultdict(list)
    for key, position, amount in sorted(rows, key=lambda row: row[1]):
        groups[key].append((position, amount))
    return groups


def test_split_hot_groups_keeps_groups_intact(spark, skewed_rows, group_limit):
    regular_df, hot_df = split_hot_groups(make_df(spark, skewed_rows), ["key"])
    group_sizes = Counter(key for key, _, _ in skewed_rows)
    expected_hot = {row for row in skewed_rows if group_sizes[row[0]] > group_limit}
    assert set(collect_sorted_rows(regular_df)) == set(skewed_rows) - expected_hot
    assert (
        set() if hot_df is None else set(collect_sorted_rows(hot_df))
    ) == expected_hot


def test_running_sum(spark, skewed_rows, group_limit):
    result_df = ordered.with_running_sum(
        make_df(spark, skewed_rows), ["key"], ["place"], col("amount"), "total"
    )
    assert sorted((row.place, row.total) for row in result_df.collect()) == sorted(
        (position, sum(amount for _, amount in group[: index + 1]))
        for group in group_rows_by_key(skewed_rows).values()
        for index, (position, _) in enumerate(group)
    )


def test_row_number_without_partition_keys(spark, skewed_rows, group_limit):
    result_df = ordered.with_row_number(
        make_df(spark, skewed_rows), [], ["place"], "number"
    ).orderBy("place")
    assert [row.number for row in result_df.collect()] == list(
        range(1, len(skewed_rows) + 1)
    )


def test_preceding_values(spark, skewed_rows, group_limit):
    result_df = ordered.with_preceding_values(
        make_df(spark, skewed_rows), ["key"], ["place"], "amount", 5, "before"
    )
    assert sorted((row.place, row.before) for row in result_df.collect()) == sorted(
        (position, [amount for _, amount in group[:index][-5:]])
        for group in group_rows_by_key(skewed_rows).values()
        for index, (position, _) in enumerate(group)
    )


def test_medians(spark, skewed_rows, group_limit):
    median_columns = {"middle_place": "place", "middle_amount": "amount"}
    result_df = aggregate_with_medians(
        make_df(spark, skewed_rows), ["key"], median_columns, count("*").alias("n")
    )
    assert {row.key: tuple(row)[1:] for row in result_df.collect()} == {
        key: (len(group), *map(statistics.median, zip(*group)))
        for key, group in group_rows_by_key(skewed_rows).items()
    }


@pytest.mark.parametrize(
    ("readings", "fills"),
    [
        ([8.698, 12.265, 23.821, 0, 104.632, 211.48], {16: 50.758}),
        ([10, 0, 0, 80, 0, 0], {4: 20, 8: 40}),
        ([0, 4, 0, 16, 32, 64], {8: 8}),
        ([2, -1, 0, None, math.nan, 64], {8: 8}),
        ([0] * 6, {}),
    ],
)
def test_zero_gaps_are_linearly_interpolated_by_size(spark, readings, fills):
    points_df = create_dataframe(
        spark,
        [("s", 2 << n, y) for n, y in enumerate(readings)],
        "series STRING, x INT, y DOUBLE",
    )
    result_df = fill_zero_gaps(points_df, ["series"], "x", "y", "fixed")
    assert {
        row.x: row.fixed for row in result_df.filter("filled").collect()
    } == pytest.approx(fills)
    assert result_df.filter("NOT filled AND NOT (fixed <=> y)").isEmpty()


def test_salted_and_unsalted_sums_match(spark, skewed_rows):
    df = make_df(spark, skewed_rows)
    expected = {
        key: sum(amount for _, amount in group)
        for key, group in group_rows_by_key(skewed_rows).items()
    }
    salted_dfs = [
        aggregation.salted_totals(df, "key", "amount", ["place"], buckets)
        for buckets in (1, 7)
    ]
    unsalted_dfs = [
        sum_fn(df, "key", "amount")
        for sum_fn in (aggregation.sum_by_key, aggregation.group_then_sum)
    ]
    for totals_df in unsalted_dfs + salted_dfs:
        assert {row.key: row.total for row in totals_df.collect()} == expected


def test_only_group_then_sum_skips_map_side_combine(spark):
    pairs_df = spark.range(100).select((col("id") % 3).alias("k"), col("id").alias("v"))

    def get_map_side_plan(totals_df):
        return physical_plan(totals_df).rsplit("Exchange", 1)[1]

    assert "partial_sum" in get_map_side_plan(
        aggregation.sum_by_key(pairs_df, "k", "v")
    )
    assert "sum" not in get_map_side_plan(
        aggregation.group_then_sum(pairs_df, "k", "v")
    )
