"""Test connected components against a pure Python reference at different slice sizes."""

import random

import pytest
from pyspark.sql.functions import col

from shufflescope.operators import components
from shufflescope.session import MAX_GROUP_ROWS_CONF, session_settings
from shufflescope.sources.literals import create_dataframe


def components_in_python(edges):
    component_by_node = {}
    for graph, left, right in edges:
        if None not in (left, right) and left != right:
            merged = frozenset().union(
                *(
                    component_by_node.get((graph, node), [(graph, node)])
                    for node in (left, right)
                )
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("slice_rows", [100_000, 60])
def test_components_match_python_reference(spark, slice_rows):
    rng = random.Random(1)
    path = rng.sample(range(-(2**62), 2**62 - 1), 150)
    edges = [("path", *endpoints) for endpoints in zip(path, path[1:])] + [
        ("star", 0, leaf) for leaf in range(150)
    ]
    edges += [
        (graph, rng.randrange(120), rng.randrange(120))
        for graph in "ab"
        for _ in range(70)
    ]
    edges += [("odd", 1, 1), ("odd", 2, None), *edges[:5]]
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: str(slice_rows)}):
        edges_df = create_dataframe(
            spark, edges, "graph STRING, left BIGINT, right BIGINT"
        )
        rows = components.connected_components(edges_df, ["graph"]).collect()
    actual = {}
    for graph, node, component in rows:
        actual.setdefault((graph, component), set()).add((graph, node))
    assert set(map(frozenset, actual.values())) == components_in_python(edges)
    assert len(rows) == sum(map(len, actual.values())) and all(
        label in members for label, members in actual.items()
    )


def test_long_chain_converges_in_few_rounds(spark, monkeypatch):
    rounds = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: rounds.append(1) or original_contract(*args),
    )
    chain_df = spark.range(50_000).select(
        col("id").alias("left"), (col("id") + 1).alias("right")
    )
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: "1000"}):
        sizes = (
            components.connected_components(chain_df)
            .groupBy("component")
            .count()
            .collect()
        )
    assert [size for _, size in sizes] == [50_001] and len(rounds) <= 3
