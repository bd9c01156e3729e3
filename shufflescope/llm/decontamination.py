"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's ``#`` positions and ignores the rest. For any allowed set of substitutions
in a window, at least one mask placement avoids them all, so no overlap is missed. Documents and benchmark items
are joined on their seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shufflescope.llm.arrays import concat_bytes, mix64, parent_indices
from shufflescope.llm.chunks import iter_text_chunks
from shufflescope.llm.sketches import BloomFilter
from shufflescope.llm.tables import select_document_texts, text_or_empty, exclude_ids
from shufflescope.llm.words import normalized_words
from shufflescope.operators.batches import Batches, Columns, map_batches
from shufflescope.workspace import materialize

# Use distinct padding values so positions outside a text never match anything on the other side of the join.
_DOCUMENT_GAP, _BENCHMARK_GAP = 0, 1
_SEEDS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria and the spaced seed masks guaranteed to detect every such overlap.

    An overlap is a span of ``window`` aligned positions in which at most ``substitutions`` words differ or fall
    outside a text. A benchmark item too short to meet this threshold must match exactly and in full.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###----#-###")

    def __post_init__(self) -> None:
        if not all(
            mask[:1] == mask[-1:] == "#" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("A mask begins and ends with '#' and fits the window.")
        mask_placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                positions.isdisjoint(substituted_positions)
                for positions in mask_placements
            ):
                raise ValueError(
                    f"No mask finds a window whose words {substituted_positions} were replaced."
                )

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


DEFAULT_SEEDS = SeedFamily()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, last_word)``, the zero-based document word span overlapping each item.

    Words are compared by 64-bit hash, ignoring case and punctuation. If several items share the same context around
    a hit, only the smallest ``item_id`` is reported. Texts shorter than the shortest mask, including null and empty
    texts, never match. Long texts are not truncated. Duplicate rows count once, documents with a null ID are
    dropped, items with a null ID are reported as null, and extra columns are ignored.
    """
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    seed_rows = map_batches(
        items,
        partial(_extract_benchmark_seeds, family),
        "seed BIGINT, item_words BINARY, needed INT, item_id BIGINT",
    )
    seeds = materialize(
        seed_rows.groupBy("seed", "item_words", "needed").agg(
            F.min("item_id").alias("item_id")
        )
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(seeds, "seed")
    )
    hits = map_batches(
        select_document_texts(docs),
        partial(_extract_document_seeds, family, bloom_filter),
        "seed BIGINT, doc_words BINARY, doc_id BIGINT, position BIGINT",
    )
    verified_hits = map_batches(
        hits.join(seeds, "seed"),
        partial(_verify_hits, family),
        "doc_id BIGINT, item_id BIGINT, first_word BIGINT, last_word BIGINT",
    )
    return verified_hits.groupBy("doc_id", "item_id").agg(*_span_aggregates())


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, first_word, last_word)`` per ID, with a null span if uncontaminated."""
    overlaps = find_benchmark_overlaps(docs, benchmark, family)
    overlaps_by_doc = overlaps.groupBy("doc_id").agg(
        count("*").alias("items"), *_span_aggregates()
    )
    return (
        select_document_texts(docs)
        .select("doc_id")
        .distinct()
        .join(overlaps_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("items").isNotNull().alias("contaminated"),
            coalesce("items", lit(0)).alias("n_items"),
            "first_word",
            "last_word",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Drop every row whose ``doc_id`` has a benchmark overlap, preserving all columns."""
    contaminated_ids = materialize(
        find_benchmark_overlaps(docs, benchmark, family).select("doc_id").distinct()
    )
    return exclude_ids(docs, contaminated_ids)


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    ]


class _PaddedTexts:
    """Word hashes for multiple texts in a flat array, with one window of padding around each text."""

    def __init__(self, texts: pa.Array, family: SeedFamily, pad_value: int) -> None:
        words = normalized_words(texts)
        self.family, self.counts = family, words.counts
        self.starts = words.bounds[:-1] + family.window * np.arange(1, len(texts) + 1)
        self.hashes = np.full(
            words.bounds[-1] + family.window * (len(texts) + 1), pad_value, np.uint64
        )
        self.hashes[
            np.arange(words.bounds[-1])
            + family.window * (parent_indices(words.bounds) + 1)
        ] = words.hashes()

    def seeds(self, mask: str) -> np.ndarray:
        """Compute the spaced seed hash starting at each position."""
        seeds = np.zeros(len(self.hashes) - self.family.window, np.uint64)
        offsets = np.array(_mask_offsets(mask))
        for offset, factor in zip(offsets, mix64(offsets + 1) | 1):
            seeds += self.hashes[offset : offset + len(seeds)] * factor
        return seeds

    def within_texts(
        self, positions: np.ndarray, mask: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``(text_indices, positions)`` where the mask fits within a single text."""
        positions = positions[positions >= self.family.window]
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        valid_indices = np.flatnonzero(
            positions + len(mask) <= (self.starts + self.counts)[text_indices]
        )
        for batch_start in range(0, len(valid_indices), _SEEDS_PER_BATCH):
            batch_indices = valid_indices[batch_start : batch_start + _SEEDS_PER_BATCH]
            yield text_indices[batch_indices], positions[batch_indices]

    def surroundings(self, positions: np.ndarray) -> pa.Array:
        """Return each position's context: the word hashes spanning all windows that could contain its seed."""
        width = self.family.lead + self.family.window
        contexts = sliding_window_view(self.hashes, width)[
            positions - self.family.lead
        ].astype("<u8")
        return pa.Array.from_buffers(
            pa.binary(8 * width),
            len(positions),
            [None, pa.py_buffer(contexts.tobytes())],
        )


def _extract_benchmark_seeds(family: SeedFamily, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        padded_texts = _PaddedTexts(chunk["text"], family, _BENCHMARK_GAP)
        for mask in family.masks:
            seeds = padded_texts.seeds(mask)
            for item_indices, positions in padded_texts.within_texts(
                np.arange(len(seeds)), mask
            ):
                yield {
                    "seed": seeds[positions].view(np.int64),
                    "item_words": padded_texts.surroundings(positions),
                    "needed": np.minimum(
                        padded_texts.counts[item_indices],
                        family.window - family.substitutions,
                    ),
                    "item_id": chunk["item_id"].take(item_indices),
                }


def _extract_document_seeds(
    family: SeedFamily, known: Broadcast[BloomFilter], batches: Batches
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        padded_texts = _PaddedTexts(chunk["text"], family, _DOCUMENT_GAP)
        for mask in family.masks:
            seeds = padded_texts.seeds(mask)
            for doc_indices, positions in padded_texts.within_texts(
                known.value.possible_members(seeds), mask
            ):
                yield {
                    "seed": seeds[positions].view(np.int64),
                    "doc_words": padded_texts.surroundings(positions),
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "position": positions - padded_texts.starts[doc_indices],
                }


def _verify_hits(family: SeedFamily, batches: Batches) -> Iterator[Columns]:
    width = family.lead + family.window
    for hits in batches:
        doc_hashes, item_hashes = (
            np.frombuffer(concat_bytes(hits[column]), "<u8")
            for column in ("doc_words", "item_words")
        )
        matches = (doc_hashes == item_hashes).reshape(-1, width)
        min_matches = hits["needed"].to_numpy()
        in_overlap = np.zeros_like(matches)
        for start in range(family.lead + 1):
            window = slice(start, start + family.window)
            in_overlap[:, window] |= (
                matches[:, window]
                & (matches[:, window].sum(axis=1) >= min_matches)[:, None]
            )
        verified_indices = np.flatnonzero(in_overlap.any(axis=1))
        context_starts = hits["position"].to_numpy()[verified_indices] - family.lead
        yield {
            "doc_id": hits["doc_id"].take(verified_indices),
            "item_id": hits["item_id"].take(verified_indices),
            "first_word": context_starts + in_overlap[verified_indices].argmax(axis=1),
            "last_word": context_starts
            + width
            - 1
            - in_overlap[verified_indices, ::-1].argmax(axis=1),
        }
