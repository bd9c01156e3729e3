"""Longest paths and reachability across many directed acyclic graphs.

Both operators take one row per node with the columns ``graph`` (string), ``node`` (int),
``parents`` (array of int) and ``weight`` (long). A parent is valid if it is a node of the same graph
with a smaller id, so id order is a topological order.

Traversing edges with one join per hop takes as many jobs as the longest chain has nodes, and solving
a whole graph in one task fails on very large graphs. Each graph is therefore partitioned into blocks of
at most ``spark.shufflescope.maxGroupRows`` consecutive nodes, and a task solves a block in memory. A graph
that fits in one block takes one pass, however sparse its ids are.

In a larger graph, the boundary nodes (``is_portal``) are those with a child in a later block. Each block is
condensed to its boundary nodes, and the resulting skeleton graph is solved first, recursively. It is at least
25% smaller, so the number of passes is logarithmic in the number of blocks. If nearly all nodes are boundary
nodes, there is no such skeleton, and results are propagated along cross-block edges until they converge.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
)

from shufflescope.functions.columns import floor_div, sum_where
from shufflescope.operators import dag_blocks
from shufflescope.operators.batches import Batches, Columns, arrow_schema, map_batches
from shufflescope.operators.ordered import with_row_number
from shufflescope.session import get_max_group_rows
from shufflescope.workspace import materialize, release_materialized

# Reachability stores one bit per pair of nodes in a block: at most 32 MiB per direction.
_MAX_SEARCH_BLOCK = 16_384
# A block is replicated once per range of this many origin blocks, which bounds the searches per replica.
_BLOCKS_PER_COPY = 16

_NODE_KEY = ["graph", "node"]
_BLOCK_KEY = ["graph", "block"]
_SEARCH_KEY = ["graph", "origin", "upwards", "copy"]
_ROWS_PER_BATCH = 10_000
_ROWS_PER_TASK = 250_000


def longest_paths(nodes: DataFrame) -> DataFrame:
    """Return the longest weighted ``path`` ending at each node, its predecessor ``via``, and its ``depth``.

    Ties between parents are broken by the smallest id. Weights must be non-negative.
    """
    return _compute_paths(
        _GraphBlocks(_with_links(nodes), get_max_group_rows(nodes.sparkSession))
    )


def reachability_totals(nodes: DataFrame, is_origin: Column) -> DataFrame:
    """Return the nodes matching ``is_origin``, with ``ancestors``, ``ancestor_weight`` and ``descendants``.

    A node reachable by several paths is counted once. Each search stores only the nodes at which it
    enters a block, never its full reachable set.
    """
    blocks = _GraphBlocks(
        _with_links(nodes),
        min(get_max_group_rows(nodes.sparkSession), _MAX_SEARCH_BLOCK),
    )
    origins = blocks.nodes.filter(is_origin)
    directions = explode(array(lit(True), lit(False))).alias("upwards")
    replica_id = floor_div(col("block"), _BLOCKS_PER_COPY).alias("copy")
    start_nodes = origins.select(
        *_BLOCK_KEY, "node", col("node").alias("origin"), directions, replica_id
    )

    upwards = col("upwards")
    totals = (
        _search_blocks(blocks, _find_entry_nodes(blocks, start_nodes))
        .groupBy("graph", col("origin").alias("node"))
        .agg(
            (sum_where(upwards, "n_nodes") - 1).alias("ancestors"),
            sum_where(upwards, "weight").alias("ancestor_weight"),
            (sum_where(~upwards, "n_nodes") - 1).alias("descendants"),
        )
    )
    ancestor_weight = col("ancestor_weight") - col("weight")
    return (
        origins.select(nodes.columns)
        .join(totals, _NODE_KEY)
        .withColumn("ancestor_weight", ancestor_weight)
    )


def _with_links(nodes: DataFrame) -> DataFrame:
    """Add the incoming links described in ``dag_blocks``: one per parent, plus one with a null source."""
    earlier_parents = F.filter(
        coalesce("parents", array()), lambda parent: parent < col("node")
    )
    linked_df = nodes.withColumn(
        "sources", array_append(earlier_parents, lit(None).cast("int"))
    )
    count = size("sources")
    return linked_df.withColumns(
        {"gains": array_repeat("weight", count), "steps": array_repeat(lit(1), count)}
    )


class _GraphBlocks:
    """Graphs partitioned into blocks.

    ``nodes`` holds all rows, with ``block`` and ``is_portal``; ``divided`` holds the rows of multi-block graphs.
    ``crossings`` holds the edges from a boundary ``node`` in ``own_block`` to a ``child`` in a later ``block``, or
    ``None`` if there are none.
    """

    def __init__(self, nodes: DataFrame, block_size: int) -> None:
        nodes, self.size = materialize(nodes), block_size
        graph_sizes = nodes.groupBy("graph").count()
        is_large = col("count") > block_size
        total_nodes, self._divided_count = graph_sizes.agg(
            F.sum("count"), sum_where(is_large, "count")
        ).first()
        self._tasks = max(
            nodes.sparkSession.sparkContext.defaultParallelism,
            (total_nodes or 0) // _ROWS_PER_TASK,
        )
        self.nodes = nodes.withColumns(
            {"block": lit(0).cast("long"), "is_portal": lit(False)}
        )
        self.divided = self.crossings = None
        if self._divided_count:
            self._divide(
                nodes, materialize(graph_sizes.filter(is_large).select("graph"))
            )

    def _divide(self, nodes: DataFrame, large_graphs: DataFrame) -> None:
        ranked = with_row_number(
            nodes.join(large_graphs, "graph", "semi"), ["graph"], ["node"], "block"
        )
        partitioned = materialize(
            ranked.withColumn("block", floor_div(col("block") - 1, self.size))
        )
        edges = partitioned.select(
            *_BLOCK_KEY, col("node").alias("child"), explode("sources").alias("node")
        )
        sources = partitioned.select(*_NODE_KEY, col("block").alias("own_block"))
        cut_edges = materialize(
            edges.join(sources, _NODE_KEY).filter(col("own_block") != col("block"))
        )
        if not cut_edges.isEmpty():
            boundary_nodes = materialize(
                cut_edges.select(*_NODE_KEY, lit(True).alias("is_portal")).distinct()
            )
            self.crossings, self.divided = cut_edges, partitioned.join(
                boundary_nodes, _NODE_KEY, "left"
            ).fillna(False, "is_portal")
            self.nodes = self.nodes.join(large_graphs, "graph", "anti").unionByName(
                self.divided
            )

    def skeleton(self) -> _GraphBlocks | None:
        """Condense multi-block graphs to their boundary nodes; return ``None`` if they shrink by less than 25%."""
        schema = "graph STRING, node INT, weight BIGINT, sources ARRAY<INT>, gains ARRAY<BIGINT>, steps ARRAY<INT>"
        condensed = materialize(self.solve(self.divided, dag_blocks.condense, schema))
        return (
            _GraphBlocks(condensed, self.size)
            if 4 * condensed.count() <= 3 * self._divided_count
            else None
        )

    def solve(
        self,
        df: DataFrame,
        solver: Callable,
        schema: str,
        keys: Sequence[str] = tuple(_BLOCK_KEY),
    ) -> DataFrame:
        """Apply ``solver`` to each block's rows in node order. Most blocks are tiny, so many share an Arrow batch."""
        # The rows are small but expensive to process, so adaptive execution must not coalesce their partitions.
        sorted_df = df.repartition(self._tasks, *keys).sortWithinPartitions(
            *keys, "node"
        )
        return map_batches(
            sorted_df,
            partial(_solve_blocks, solver, keys, arrow_schema(schema).names),
            schema,
        )


def _solve_blocks(
    solver: Callable, keys: Sequence[str], names: list[str], batches: Batches
) -> Iterator[Columns]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            yield from map(
                namedtuple("Row", batch.column_names, rename=True),
                *batch.to_pydict().values(),
            )

    results = (
        result
        for _, block in groupby(iter_rows(), attrgetter(*keys))
        for result in solver(list(block))
    )
    return (
        dict(zip(names, zip(*chunk))) for chunk in batched(results, _ROWS_PER_BATCH)
    )


def _compute_paths(blocks: _GraphBlocks) -> DataFrame:
    if blocks.crossings is None:
        return _solve_block_paths(blocks, blocks.nodes)
    external_parents = materialize(
        blocks.crossings.select(*_BLOCK_KEY, "node").distinct()
    )
    skeleton = blocks.skeleton()
    boundary_paths = (
        _compute_paths(skeleton)
        if skeleton
        else _converge_boundary_paths(blocks, external_parents)
    )
    return _solve_block_paths(
        blocks, blocks.nodes, external_parents.join(boundary_paths, _NODE_KEY)
    )


def _solve_block_paths(
    blocks: _GraphBlocks, nodes: DataFrame, parent_paths: DataFrame | None = None
) -> DataFrame:
    df = nodes.select(*_BLOCK_KEY, "node", "weight", "sources", "gains", "steps")
    if parent_paths is not None:
        df = df.unionByName(
            parent_paths.select(*_BLOCK_KEY, "node", "path", "depth"),
            allowMissingColumns=True,
        )
    schema = "graph STRING, node INT, weight BIGINT, path BIGINT, via INT, depth INT"
    return blocks.solve(df, dag_blocks.paths, schema)


def _converge_boundary_paths(
    blocks: _GraphBlocks, external_parents: DataFrame
) -> DataFrame:
    """Compute the paths to all boundary nodes, recomputing each block whose external parents' paths changed."""

    def solve_boundary_paths(*inputs: DataFrame) -> DataFrame:
        return materialize(
            _solve_block_paths(blocks, *inputs).join(
                external_parents, _NODE_KEY, "semi"
            )
        )

    paths, stale_blocks = solve_boundary_paths(blocks.divided), materialize(
        external_parents.select(_BLOCK_KEY).distinct()
    )
    while not stale_blocks.isEmpty():
        nodes, parents = (
            df.join(stale_blocks, _BLOCK_KEY, "semi")
            for df in (blocks.divided, external_parents)
        )
        new_paths = solve_boundary_paths(nodes, parents.join(paths, _NODE_KEY))
        changed = new_paths.join(paths, [*_NODE_KEY, "path", "depth"], "anti")
        to_release = (paths, stale_blocks, new_paths)
        stale_blocks = materialize(
            external_parents.join(changed, _NODE_KEY, "semi")
            .select(_BLOCK_KEY)
            .distinct()
        )
        paths = materialize(
            paths.join(new_paths, _NODE_KEY, "anti").unionByName(new_paths)
        )
        release_materialized(*to_release)
    return paths


def _find_entry_nodes(blocks: _GraphBlocks, start_nodes: DataFrame) -> DataFrame:
    """Return every node at which a search starts or enters a block, along with that block."""
    if blocks.crossings is None:
        return start_nodes
    if skeleton := blocks.skeleton():
        exit_nodes = _explode_listed_nodes(_search_blocks(blocks, start_nodes))
        skeleton_starts = materialize(
            exit_nodes.join(skeleton.nodes.select(*_BLOCK_KEY, "node"), _NODE_KEY)
        )
        reached = _explode_listed_nodes(
            _search_blocks(
                skeleton,
                _find_entry_nodes(skeleton, skeleton_starts),
                list_members=True,
            )
        )
        return materialize(start_nodes.unionByName(_expand_frontier(blocks, reached)))

    entry_nodes, frontier = start_nodes, start_nodes
    while True:
        to_release = (entry_nodes, frontier)
        candidates = _expand_frontier(
            blocks, _explode_listed_nodes(_search_blocks(blocks, frontier))
        )
        frontier = materialize(
            candidates.join(entry_nodes, start_nodes.columns, "anti")
        )
        if frontier.isEmpty():
            return entry_nodes
        entry_nodes = materialize(entry_nodes.unionByName(frontier))
        release_materialized(*to_release)


def _explode_listed_nodes(search_results: DataFrame) -> DataFrame:
    return search_results.select(*_SEARCH_KEY, explode("listed").alias("node"))


def _expand_frontier(blocks: _GraphBlocks, boundary_nodes: DataFrame) -> DataFrame:
    """Return the next entry nodes: the boundary node itself going up, its children in later blocks going down."""
    up = blocks.crossings.selectExpr(
        *_NODE_KEY, "true AS upwards", "node AS next", "own_block AS block"
    ).distinct()
    down = blocks.crossings.selectExpr(
        *_NODE_KEY, "false AS upwards", "child AS next", "block"
    )
    return (
        boundary_nodes.join(up.union(down), [*_NODE_KEY, "upwards"])
        .selectExpr(*_SEARCH_KEY, "next AS node", "block")
        .distinct()
    )


def _search_blocks(
    blocks: _GraphBlocks, entry_nodes: DataFrame, list_members: bool = False
) -> DataFrame:
    keys = [*_BLOCK_KEY, "copy"]
    searches = entry_nodes.groupBy(*keys, "node").agg(
        collect_list(struct("origin", "upwards")).alias("searches")
    )
    nodes = blocks.nodes.select(*_BLOCK_KEY, "node", "weight", "sources", "is_portal")
    df = nodes.join(entry_nodes.select(keys).distinct(), _BLOCK_KEY).join(
        searches, [*keys, "node"], "left"
    )
    schema = "graph STRING, origin INT, upwards BOOLEAN, copy BIGINT, n_nodes BIGINT, weight BIGINT, listed ARRAY<INT>"
    return blocks.solve(df, partial(dag_blocks.reach, list_members), schema, keys)
