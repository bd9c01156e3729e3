"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into bounded blocks, and each tile pairs a query block with a candidate
block. A task builds an inverted index of the tile's candidates, accumulates each query's weighted postings into a
dense score array, and selects the top scores with a partial sort. The per-tile results are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shufflescope.llm.arrays import (
    sizes_to_bounds,
    list_sums,
    parent_indices,
    run_bounds,
)
from shufflescope.operators.batches import arrow_schema
from shufflescope.workspace import materialize, distribute_package

_TOP_K_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
# Terms in at least 1 in N candidates are stored densely, because adding a full row is faster than indexed updates.
_DENSE_POSTING_FACTOR = 4

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Convert ``(vec_id, embedding)`` to sparse ``(vec_id, terms, weights)`` rows with weights ``floor(scale * x)``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    levels = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    dense = embeddings.filter(forall("embedding", is_finite)).select(
        "vec_id", levels.alias("levels")
    )
    return dense.select(
        "vec_id",
        array_compact(
            transform("levels", lambda level, term: when(level != 0, term))
        ).alias("terms"),
        array_remove("levels", 0).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 4096,
    candidate_block_size: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``(query_id, rank, vec_id, score)``, excluding its own id.

    Both inputs are sparse integer vectors ``(vec_id, terms, weights)``. Every candidate is scored, so scores may
    be zero or negative, and ties go to the smaller id. Missing terms have weight 0, so empty vectors and vectors
    of different lengths are supported. Rows with any null or with mismatched ``terms`` and ``weights`` lengths
    are dropped. Duplicate ids keep the smallest ``(terms, weights)``. Extra columns are ignored. The job fails
    if a top score overflows 64 bits.
    """
    if min(k, query_block_size, candidate_block_size) < 1:
        raise ValueError("k and the block sizes must be positive.")
    distribute_package(queries.sparkSession)
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    grid_rows = queries.count() // query_block_size + 1
    grid_cols = candidates.count() // candidate_block_size + 1
    schema = arrow_schema(_TOP_K_SCHEMA)

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        hits = [
            np.empty((3, 0), np.int64),
            *_search_block(query_block, candidate_block, k),
        ]
        return pa.Table.from_arrays(list(np.hstack(hits)), schema=schema)

    query_tiles = _replicate_to_tiles(
        queries,
        _block_id(grid_rows) * grid_cols + col("other"),
        grid_cols,
        grid_rows * grid_cols,
    )
    candidate_tiles = _replicate_to_tiles(
        candidates,
        col("other") * grid_cols + _block_id(grid_cols),
        grid_rows,
        grid_rows * grid_cols,
    )
    hits = (
        query_tiles.groupBy("tile")
        .cogroup(candidate_tiles.groupBy("tile"))
        .applyInArrow(search_tile, _TOP_K_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    terms = col("terms").cast("array<bigint>")
    weights = col("weights").cast("array<bigint>")
    is_valid = ~exists(concat(terms, weights), isnull) & (size(terms) == size(weights))
    return materialize(
        vectors.filter(col("vec_id").isNotNull() & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(struct(terms.alias("terms"), weights.alias("weights"))).alias(
                "vector"
            )
        )
        .select("vec_id", "vector.*")
    )


def _block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _replicate_to_tiles(
    vectors: DataFrame, tile_id: Column, n_replicas: int, n_tiles: int
) -> DataFrame:
    """Replicate each row once per block of the other input, and repartition by tile."""
    replicated = vectors.withColumn(
        "other", explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
    )
    # Tiles are compute-heavy for their size, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = min(
        4 * n_tiles, 16 * vectors.sparkSession.sparkContext.defaultParallelism
    )
    return replicated.select(tile_id.alias("tile"), *vectors.columns).repartition(
        n_partitions, "tile"
    )


def _to_csr_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return (
        terms,
        weights,
        sizes_to_bounds(pc.list_value_length(vectors["terms"]).to_numpy()),
    )


def _build_inverted_index(
    candidates: pa.Table, max_query_l1: float
) -> tuple[Postings, type]:
    """Return the posting list for each term and the narrowest integer type that avoids score overflow."""
    terms, weights, bounds = _to_csr_arrays(candidates)
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    row_idx = parent_indices(bounds)[order]
    weights = weights[order]
    group_bounds = run_bounds(terms, row_idx)
    max_score = (
        list_sums(np.abs(weights.astype(np.float64)), group_bounds, np.float64).max(
            initial=1
        )
        * max_query_l1
    )
    score_type = (
        np.int32 if max_score < 2.0**31 else np.int64 if max_score < 2.0**62 else object
    )
    terms = terms[group_bounds[:-1]]
    row_idx = row_idx[group_bounds[:-1]]
    weights = list_sums(weights.astype(score_type), group_bounds, score_type)

    postings: Postings = {}
    for start, end in pairwise(run_bounds(terms).tolist()):
        if (end - start) * _DENSE_POSTING_FACTOR < candidates.num_rows:
            postings[int(terms[start])] = row_idx[start:end], weights[start:end]
        else:
            dense_weights = np.zeros(candidates.num_rows, score_type)
            dense_weights[row_idx[start:end]] = weights[start:end]
            postings[int(terms[start])] = slice(None), dense_weights
    return postings, score_type


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    if not queries.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    terms, weights, bounds = _to_csr_arrays(queries)
    max_query_l1 = list_sums(
        np.abs(weights.astype(np.float64)), bounds, np.float64
    ).max(initial=1)
    postings, score_type = _build_inverted_index(candidates, max_query_l1)

    for query_id, (start, end) in zip(
        queries["vec_id"].to_pylist(), pairwise(bounds.tolist())
    ):
        scores = np.zeros(len(candidate_ids), score_type)
        for term, weight in zip(terms[start:end].tolist(), weights[start:end].tolist()):
            if term in postings:
                row_idx, values = postings[term]
                scores[row_idx] += weight * values
        top_idx = _top_k_indices(scores, k + 1)
        top_idx = top_idx[candidate_ids[top_idx] != query_id]
        yield np.stack(
            [
                np.full(len(top_idx), query_id),
                candidate_ids[top_idx],
                scores[top_idx].astype(np.int64),
            ]
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lowest indices."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.append(
        above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)]
    )
