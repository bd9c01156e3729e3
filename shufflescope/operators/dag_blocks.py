"""Task-local algorithms for one block of a directed acyclic graph, given as rows in node order.

A node has one incoming edge per entry in ``sources``. The matching entries in ``gains`` and ``steps`` are the weight
and depth that the edge adds to a path. ``None`` is a virtual source for paths that start at the node itself or at a
bypassed ancestor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

# Nodes with more incoming edges stay in the condensed graph, to avoid copying those edges to all their descendants.
_MAX_INHERITED_LINKS = 8


def paths(rows: Sequence) -> Iterator[tuple]:
    """Compute longest paths and yield ``(graph, node, weight, path, via, depth)`` for each node.

    Rows with null ``sources`` are parents already computed in earlier blocks and are not emitted.
    """
    path_weights, depths = {None: 0}, {None: 0}
    for row in rows:
        if row.sources is None:
            path_weights[row.node], depths[row.node] = row.path, row.depth
            continue
        edges = [
            edge
            for edge in zip(row.sources, row.gains, row.steps)
            if edge[0] in path_weights
        ]
        predecessor = max(
            sorted(source for source, _, _ in edges if source is not None),
            key=path_weights.get,
            default=None,
        )
        path_weights[row.node] = max(
            path_weights[source] + weight for source, weight, _ in edges
        )
        depths[row.node] = max(depths[source] + hops for source, _, hops in edges)
        yield row.graph, row.node, row.weight, path_weights[
            row.node
        ], predecessor, depths[row.node]


def condense(rows: Sequence) -> Iterator[tuple]:
    """Condense a block to its boundary (``is_portal``) and high in-degree nodes.

    Yields ``(graph, node, weight, sources, gains, steps)``, with shortcut edges that bypass all other nodes.
    """
    bypassed_edges = {}
    for row in rows:
        edge_weights = defaultdict(int)
        edge_hops = defaultdict(int)
        for parent, weight, hops in zip(row.sources, row.gains, row.steps):
            for source, upstream_weight, upstream_hops in bypassed_edges.get(
                parent, [(parent, 0, 0)]
            ):
                edge_weights[source] = max(
                    edge_weights[source], upstream_weight + weight
                )
                edge_hops[source] = max(edge_hops[source], upstream_hops + hops)
        if row.is_portal or len(edge_weights) > _MAX_INHERITED_LINKS:
            yield row.graph, row.node, row.weight, list(edge_weights), list(
                edge_weights.values()
            ), list(edge_hops.values())
        else:
            bypassed_edges[row.node] = list(
                zip(edge_weights, edge_weights.values(), edge_hops.values())
            )


def reach(list_members: bool, rows: Sequence) -> Iterator[tuple]:
    """Compute reachability within the block for each of the rows' ``searches``.

    Yields ``(graph, origin, upwards, copy, n_nodes, weight, output_ids)``. ``output_ids`` holds the reachable
    nodes if ``list_members`` is set, and otherwise the parent endpoints of the edges through which the
    search leaves the block. Node sets are stored as integer bitmasks with one bit per row.
    """
    ancestors = {row.node: 1 << index for index, row in enumerate(rows)}
    descendants = dict(ancestors)
    edges = [
        (index, row.node, parent)
        for index, row in enumerate(rows)
        for parent in row.sources
    ]
    internal_edges = [
        (child, parent) for _, child, parent in edges if parent in ancestors
    ]
    for child, parent in internal_edges:
        ancestors[child] |= ancestors[parent]
    for child, parent in reversed(internal_edges):
        descendants[parent] |= descendants[child]

    reachable = defaultdict(int)
    for row in rows:
        for search in row.searches or ():
            reachable[search["origin"], search["upwards"]] |= (
                ancestors if search["upwards"] else descendants
            )[row.node]

    node_ids = np.array(list(ancestors))
    weights = np.array([row.weight for row in rows])
    boundary_indices = np.flatnonzero([row.is_portal for row in rows])
    external_edges = sorted(
        (parent, index)
        for index, _, parent in edges
        if parent is not None and parent not in ancestors
    )
    parent_ids, child_indices = np.array(external_edges, dtype=int).reshape(-1, 2).T
    external_parents, edge_offsets = np.unique(parent_ids, return_index=True)
    for (origin, upwards), bitmask in reachable.items():
        packed = np.frombuffer(bitmask.to_bytes(len(rows) // 8 + 1, "little"), np.uint8)
        is_reachable = np.unpackbits(packed, count=len(rows), bitorder="little").view(
            bool
        )
        if list_members:
            output_ids = node_ids[is_reachable]
        elif upwards:
            output_ids = external_parents[
                np.logical_or.reduceat(is_reachable[child_indices], edge_offsets)
            ]
        else:
            output_ids = node_ids[boundary_indices[is_reachable[boundary_indices]]]
        yield rows[0].graph, origin, upwards, rows[0].copy, bitmask.bit_count(), int(
            weights @ is_reachable
        ), output_ids.tolist()
