"""Compute connected components of arbitrarily large graphs by iterative contraction.

Each task processes bounded slices of the edge list and contracts each local component to a root. A node
that appears in several slices links their roots, and those links become the edges of the next iteration.
Roots are chosen in hash order, so even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shufflescope.operators.batches import Batches, Columns, map_batches, rebatch
from shufflescope.session import get_max_group_rows, get_shuffle_partitions
from shufflescope.workspace import materialize, release_materialized

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, node, component)`` for every node with an edge to another node.

    ``edges`` holds undirected edges in the integer columns ``left`` and ``right``, with one graph per value
    of ``keys``. ``component`` is the ID of a representative node, shared by all nodes in the component.
    """
    mappings = []
    edges = _deduplicate_edges(edges, keys)
    while count := edges.count():
        roots = materialize(_contract(edges, keys, count))
        mapping = materialize(
            roots.groupBy(*keys, "node").agg(F.min("root").alias("component"))
        )
        root_edges = roots.join(mapping, [*keys, "node"]).withColumnsRenamed(
            {"root": "left", "component": "right"}
        )
        previous_edges = edges
        edges = _deduplicate_edges(root_edges, keys)
        release_materialized(previous_edges, roots)
        mappings.append(mapping)

    result = (
        mappings.pop()
        if mappings
        else edges.withColumnsRenamed({"left": "node", "right": "component"})
    )
    for earlier_mapping in reversed(mappings):
        later_mapping = result.withColumnsRenamed(
            {"component": "merged"}
        ).withColumnsRenamed({"node": "component"})
        joined_df = earlier_mapping.join(later_mapping, [*keys, "component"], "left")
        result = joined_df.select(
            *keys, "node", coalesce("merged", "component").alias("component")
        )
    return result


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return updated ``roots`` after adding the edges ``left``-``right``, using vectorized union-find.

    ``roots`` maps each node to the smallest node in its component.
    """
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _deduplicate_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    left = col("left").cast("long")
    right = col("right").cast("long")
    endpoints = least(left, right).alias("left"), greatest(left, right).alias("right")
    return materialize(edges.where(left != right).select(*keys, *endpoints).distinct())


def _contract(edges: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    spark = edges.sparkSession
    slice_rows = get_max_group_rows(spark)
    # Range partitioning co-locates neighbours and can split a high-degree node's edges across partitions.
    n_partitions = min(-(-count // slice_rows), get_shuffle_partitions(spark))
    sorted_edges = edges.repartitionByRange(
        n_partitions, *edges.columns
    ).sortWithinPartitions(*edges.columns)
    schema = edges.toDF(*keys, "node", "root").schema
    return map_batches(
        sorted_edges, partial(_find_local_roots, list(keys), slice_rows), schema
    )


def _find_local_roots(
    keys: list[str], slice_rows: int, batches: Batches
) -> Iterator[Columns]:
    for table in rebatch(batches, slice_rows):
        edges = table.to_pandas()
        endpoints = pd.concat(
            [edges[keys].assign(node=edges[side]) for side in ("left", "right")],
            ignore_index=True,
        )
        endpoints["order"] = (
            endpoints["node"].to_numpy().view(np.uint64) * _HASH_MULTIPLIER
        )
        node_indices = (
            endpoints.groupby(["order", *keys], dropna=False).ngroup().to_numpy()
        )
        nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
        roots = merge_roots(np.arange(len(nodes)), *np.split(node_indices, 2))
        yield {name: nodes[name].to_numpy() for name in [*keys, "node"]} | {
            "root": nodes["node"].to_numpy()[roots]
        }
