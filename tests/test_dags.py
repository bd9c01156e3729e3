"""Test longest paths and reachability against a pure Python reference at different block sizes."""

import random

import pytest
from pyspark.sql.functions import array, col, lit

from shufflescope.operators import dags
from shufflescope.operators.dags import longest_paths, reachability_totals
from shufflescope.session import MAX_GROUP_ROWS_CONF, session_settings
from shufflescope.sources.literals import create_dataframe

SCHEMA = "graph STRING, node INT, parents ARRAY<INT>, weight BIGINT"


def random_graphs():
    """Generate graphs with ID gaps, ties, and duplicate, missing, null, forward or self parent references."""
    rng = random.Random(3)
    return [("lonely", 0, None, 4)] + [
        (
            graph,
            node,
            [node - rng.choice([-1, 0, 1, 1, 2, 3, 25]) for _ in range(3)] + [None],
            rng.randint(0, 3),
        )
        for graph, size in {"small": 5, "large": 60}.items()
        for node in range(-3, size)
        if rng.random() < 0.9
    ]


def wide_graph():
    """Generate a graph with mostly cross-block edges, so its skeleton graph is almost as large as the original."""
    rng = random.Random(4)
    return [
        ("wide", node, [node - 16, node - rng.randint(1, 20)], rng.randint(0, 3))
        for node in range(80)
    ]


def deep_graph():
    """Generate a deep, narrow DAG with sparse IDs whose skeleton graph also spans several blocks."""
    rng = random.Random(5)
    parents = [
        [node - rng.choice([1, 1, 2, 3]) for _ in range(2 if node % 50 else 0)]
        for node in range(300)
    ]
    return [
        ("deep", 999 * node, [999 * p for p in parents[node]], rng.randint(0, 9))
        for node in range(300)
    ]


def solve_in_python(nodes):
    results = {}
    for graph, node, parent_ids, weight in sorted(nodes, key=lambda row: row[1]):
        parents = {
            parent: results[graph, parent]
            for parent in parent_ids or ()
            if (graph, parent) in results
        }
        predecessor = min(
            parents, key=lambda parent: (-parents[parent]["path"], parent), default=None
        )
        results[graph, node] = {
            "weight": weight,
            "path": weight
            + max((parent["path"] for parent in parents.values()), default=0),
            "via": predecessor,
            "depth": 1
            + max((parent["depth"] for parent in parents.values()), default=0),
            "above": {(graph, parent) for parent in parents}.union(
                *(parent["above"] for parent in parents.values())
            ),
        }
    return results


@pytest.fixture
def block_size(request, spark):
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: str(request.param)}):
        yield request.param


parametrize_graphs = pytest.mark.parametrize(
    ("nodes", "block_size"),
    [
        (random_graphs(), 1_000_000),
        (random_graphs(), 16),
        (wide_graph(), 16),
        (deep_graph(), 16),
    ],
    indirect=["block_size"],
)


@pytest.fixture
def passes(monkeypatch):
    """Record calls to ``_GraphBlocks.solve`` to count the passes over blocks."""
    calls = []
    original_solve = dags._GraphBlocks.solve
    monkeypatch.setattr(
        dags._GraphBlocks,
        "solve",
        lambda *args: calls.append(1) or original_solve(*args),
    )
    return calls


def chain(spark, length, step=1):
    """Build a chain in which every node also depends on the first, modeling stages that share one input."""
    node = (col("id") * step).cast("int")
    parents = array(node - step, lit(0))
    return spark.range(length).select(
        lit("chain").alias("graph"),
        node.alias("node"),
        parents.alias("parents"),
        lit(2).alias("weight"),
    )


@parametrize_graphs
def test_longest_paths(spark, nodes, block_size):
    result = longest_paths(create_dataframe(spark, nodes, SCHEMA)).collect()
    assert sorted(
        ((row.graph, row.node), row.path, row.via, row.depth) for row in result
    ) == sorted(
        (key, node["path"], node["via"], node["depth"])
        for key, node in solve_in_python(nodes).items()
    )


@parametrize_graphs
def test_reachability_totals(spark, nodes, block_size):
    expected = solve_in_python(nodes)
    result = reachability_totals(
        create_dataframe(spark, nodes, SCHEMA), col("node") % 3 == 0
    ).collect()
    actual = [
        ((row.graph, row.node), row.ancestors, row.ancestor_weight, row.descendants)
        for row in result
    ]
    assert sorted(actual) == sorted(
        (
            key,
            len(node["above"]),
            sum(expected[ancestor]["weight"] for ancestor in node["above"]),
            sum(key in other["above"] for other in expected.values()),
        )
        for key, node in expected.items()
        if key[1] % 3 == 0
    )


def test_short_chain_with_sparse_ids_takes_one_pass(spark, passes):
    nodes_df = chain(spark, 12, step=300_000)
    assert sorted(row.depth for row in longest_paths(nodes_df).collect()) == list(
        range(1, 13)
    )
    assert sorted(
        row.ancestors for row in reachability_totals(nodes_df, lit(True)).collect()
    ) == list(range(12))
    assert len(passes) == 2


@pytest.mark.parametrize(
    ("block_size", "n_blocks"), [(16_384, 2), (200, 150)], indirect=["block_size"]
)
def test_multi_block_chain_is_fully_traversed_in_few_passes(
    spark, block_size, n_blocks, passes
):
    length = n_blocks * block_size + 5
    assert (
        longest_paths(chain(spark, length))
        .filter("depth = node + 1 AND path = 2 * depth")
        .count()
        == length
    )
    totals = reachability_totals(
        chain(spark, length), col("node") % 1000 == 0
    ).collect()
    assert sorted(
        (row.ancestors, row.ancestor_weight, row.descendants) for row in totals
    ) == [(node, 2 * node, length - 1 - node) for node in range(0, length, 1000)]
    assert len(passes) == 3 + 4
