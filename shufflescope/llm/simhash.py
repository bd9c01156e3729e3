"""Near-duplicate document detection using SimHash, with blocking keys from Golay-code fuzzy hashing.

A fingerprint is split into three segments of two halves each. A blocking key combines a Golay codeword
near one segment, which tolerates two bit errors there, with the exact bits of two of the four other
halves. Fingerprints within a Hamming distance of four always share a key:

- If a segment has no errors, it supplies both exact halves, and one of the other segments has at most two errors.
- Otherwise the errors split 1-1-1 or 1-1-2. The segment with the most errors is decoded, and the others
  each have an error-free half.

A key has about 33 bits, so unrelated fingerprints rarely collide even among tens of billions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shufflescope.llm import golay
from shufflescope.llm.arrays import (
    sizes_to_bounds,
    expand_ranges,
    expand_ranges_batched,
    mix64,
    run_bounds,
)
from shufflescope.llm.chunks import map_text_chunks
from shufflescope.llm.tables import select_document_texts, exclude_ids
from shufflescope.llm.words import NON_WHITESPACE_LOWER, SPACE, split_words
from shufflescope.operators.batches import Batches, Columns, map_batches, rebatch
from shufflescope.operators.components import connected_components, merge_roots
from shufflescope.session import get_shuffle_partitions
from shufflescope.workspace import materialize, release_materialized

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SHINGLE_SEED = 42
_ROWS_PER_BATCH = 1 << 17
_FINGERPRINTS_PER_BATCH = 1 << 11
_PROBES_PER_BLOCK = 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


class _KeyLayout(NamedTuple):
    """A blocking key layout: the decoded segment's bit mask and offset, and the mask of the exact-match bits."""

    segment: int
    shift: int
    exact: int


def _generate_layouts() -> Iterator[_KeyLayout]:
    bit_bounds = (0, 11, 22, 33, 43, 54, 64)
    half_masks = [(1 << end) - (1 << start) for start, end in pairwise(bit_bounds)]
    for i in (0, 2, 4):
        for exact_masks in combinations(half_masks[:i] + half_masks[i + 2 :], 2):
            yield _KeyLayout(
                half_masks[i] | half_masks[i + 1], bit_bounds[i], sum(exact_masks)
            )


_LAYOUTS = tuple(_generate_layouts())
# The low bits of a key store its layout index.
_LAYOUT_BITS = 5


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; no such pair is missed.
    ``component_id`` is the smallest document id in the connected component. Regardless of key skew, a task
    compares about ``block_rows`` fingerprints of one key against a block of similar size.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {MAX_DISTANCE}."
        )
    schema = "doc_id BIGINT, fingerprint BIGINT"
    doc_fingerprints = materialize(
        map_text_chunks(
            select_document_texts(docs),
            partial(_fingerprint_rows, shingle_words),
            schema,
        )
    )
    return doc_fingerprints.join(
        group_fingerprints(doc_fingerprints, max_distance, block_rows), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated, and rows with a null id are dropped.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_count = col("first_rows")
    # Materialize only the ids to drop or deduplicate. If there are few, Spark broadcasts them and no text is shuffled.
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(count_if(col("doc_id") == col("component_id")).alias("first_rows"))
        .filter(canonical_count != 1)
    )
    canonical_docs = exclude_ids(docs, duplicate_ids.filter(canonical_count == 0))
    return (
        canonical_docs
        if duplicate_ids.filter(canonical_count > 1).isEmpty()
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def group_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Cluster ``(doc_id, fingerprint)`` rows into ``(fingerprint, component_id)``, deduplicating fingerprints first."""
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_spanning_edges(
        distinct.select("fingerprint"), max_distance, block_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    assignments = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    # Materialize both sides of the join so AQE can split the skewed partition of a very large component.
    component_ids = materialize(
        assignments.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    groups = materialize(
        assignments.join(component_ids, "component").select(
            "fingerprint", "component_id"
        )
    )
    release_materialized(distinct, assignments, component_ids)
    return groups


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute the SimHash of each text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    """
    words = split_words(texts, NON_WHITESPACE_LOWER)
    text_bytes = np.frombuffer(words.data, np.uint8)
    keep_mask = text_bytes != SPACE
    keep_mask[words.ends] = True
    normalized = text_bytes[keep_mask].tobytes()
    starts = sizes_to_bounds(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    all_text_indices, all_word_indices = expand_ranges(
        words.bounds[:-1], shingle_counts
    )
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(all_text_indices), _ROWS_PER_BATCH):
        text_indices = all_text_indices[offset : offset + _ROWS_PER_BATCH]
        word_indices = all_word_indices[offset : offset + _ROWS_PER_BATCH]
        spans = zip(
            starts[word_indices].tolist(),
            (starts[word_indices + widths[text_indices]] - 1).tolist(),
        )
        hashes = np.array(
            [
                xxh64_intdigest(normalized[start:end], _SHINGLE_SEED)
                for start, end in spans
            ],
            "<u8",
        )
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histograms = np.bincount(
                text_indices * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histograms.reshape(-1, 256) @ _BYTE_TO_BITS
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(index into prints, blocking key)`` arrays, with about 96 keys per fingerprint."""
    unsigned = prints.view(np.uint64)
    indices = []
    keys = []
    for layout_index, layout in enumerate(_LAYOUTS):
        row_indices, codewords = golay.find_nearby_codewords(
            (unsigned & layout.segment) >> layout.shift
        )
        key_bits = (
            unsigned[row_indices] & layout.exact
            | codewords.view(np.uint64) << layout.shift
        )
        indices.append(row_indices)
        keys.append(mix64(key_bits) << _LAYOUT_BITS | layout_index)
    return np.concatenate(indices), np.concatenate(keys).view(np.int64)


def _fingerprint_rows(shingle_words: int, chunk: pa.RecordBatch) -> Columns:
    return {
        "doc_id": chunk["doc_id"],
        "fingerprint": compute_fingerprints(chunk["text"], shingle_words),
    }


def _key_rows(batches: Batches) -> Iterator[Columns]:
    for table in rebatch(batches, _FINGERPRINTS_PER_BATCH):
        fingerprints = table["fingerprint"].to_numpy()
        indices, keys = fuzzy_keys(fingerprints)
        yield {"key": keys, "fingerprint": fingerprints[indices]}


def _generate_blocking_keys(prints: DataFrame) -> DataFrame:
    return map_batches(prints, _key_rows, "key BIGINT, fingerprint BIGINT")


def _find_spanning_edges(
    prints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return verified edges that give the same connected components as the full near-duplicate graph.

    Skewed keys are salted: their fingerprints are hashed into blocks, and each pair of blocks is compared in
    its own cell. The block count does not affect which pairs match, so a sampled estimate of the skew is enough.
    """
    spark = prints.sparkSession
    sample_stride = max(block_rows // _PROBES_PER_BLOCK, 1)
    sampled_keys = _generate_blocking_keys(
        prints.filter(pmod(xxhash64("fingerprint"), lit(sample_stride)) == 0)
    )
    block_counts = sampled_keys.groupBy("key").agg(
        floor(count("*") * sample_stride / block_rows).alias("blocks")
    )
    skewed_keys = materialize(block_counts.filter(col("blocks") > 2))

    block = pmod(xxhash64("key", "fingerprint"), "blocks")
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), block)
    tiles = transform(
        other_blocks,
        lambda other: xxhash64(least(block, other), greatest(block, other)),
    )
    # Key generation expands the data about 100x, so partitioning by file size would give far too few tasks.
    num_partitions = min(
        max(prints.count() // _ROWS_PER_BATCH, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    cells = (
        _generate_blocking_keys(prints.repartition(num_partitions, "fingerprint"))
        .join(skewed_keys, "key", "left")
        .withColumn(
            "tile",
            explode(when(col("blocks").isNull(), array(lit(0))).otherwise(tiles)),
        )
        .select(
            col("key").bitwiseXOR(shiftleft("tile", _LAYOUT_BITS)).alias("cell"),
            "fingerprint",
        )
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(
        sorted_cells,
        partial(_find_cell_edges, max_distance),
        "left BIGINT, right BIGINT",
    )


def _find_cell_edges(max_distance: int, batches: Batches) -> Iterator[Columns]:
    cells = fingerprints = np.empty(0, np.int64)
    for table in rebatch(batches, _ROWS_PER_BATCH):
        cells = np.append(cells, table["cell"].to_numpy())
        fingerprints = np.append(fingerprints, table["fingerprint"].to_numpy())
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield _build_spanning_forest(
            cells[:last_cell_start], fingerprints[:last_cell_start], max_distance
        )
        cells = cells[last_cell_start:]
        fingerprints = fingerprints[last_cell_start:]
    yield _build_spanning_forest(cells, fingerprints, max_distance)


def _build_spanning_forest(
    cells: np.ndarray, prints: np.ndarray, max_distance: int
) -> Columns:
    """Compare fingerprints pairwise within each cell, and return at most one edge per fingerprint."""
    sizes = np.diff(run_bounds(cells))
    has_candidates = np.repeat(sizes > 1, sizes)
    sizes = sizes[sizes > 1]
    layout_indices = cells[has_candidates] & (1 << _LAYOUT_BITS) - 1
    prints = prints[has_candidates]
    nodes, node_indices = np.unique(prints, return_inverse=True)
    roots = np.arange(len(nodes))
    next_indices = np.arange(1, len(prints) + 1)
    for left, right in expand_ranges_batched(
        next_indices, np.repeat(np.cumsum(sizes), sizes) - next_indices
    ):
        diff_bits = (prints[left] ^ prints[right]).view(np.uint64)
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
        # A matching pair collides under many layouts. Emit it only for the first layout guaranteed to find it.
        matches = matches[
            _first_matching_layouts(diff_bits[matches]) == layout_indices[left[matches]]
        ]
        roots = merge_roots(
            roots, node_indices[left[matches]], node_indices[right[matches]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"left": nodes[roots[non_roots]], "right": nodes[non_roots]}


def _first_matching_layouts(diff_bits: np.ndarray) -> np.ndarray:
    layout_matches = [
        (diff_bits & layout.exact == 0)
        & (np.bitwise_count(diff_bits & layout.segment) <= golay.TOLERATED_ERRORS)
        for layout in _LAYOUTS
    ]
    return np.argmax(layout_matches, axis=0)
