"""Probabilistic sketches of 64-bit hashes. Their size is bounded for any input, so they are safe to broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from shufflescope.llm.arrays import concat_bytes, run_bounds
from shufflescope.operators.batches import Batches, Columns, map_batches

COUNT_PAGES_SCHEMA = "page INT, counts BINARY"

_MIN_FILTER_WORD_BITS = 10
_MAX_FILTER_WORD_BITS = 22
_BITS_PER_MEMBER = 4

_SLOT_BITS, _PAGE_BITS = 22, 12
_SLOT_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("count", "<u4")])
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most 32 MiB, used to prefilter one side of a join. The join itself stays exact."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column of uniformly distributed hashes. The DataFrame is scanned twice."""
        word_bits = min(
            max(df.count().bit_length(), _MIN_FILTER_WORD_BITS), _MAX_FILTER_WORD_BITS
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {6 * n}) & 63))"
            for n in range(_BITS_PER_MEMBER)
        )
        nonzero_words = (
            df.groupBy(shiftrightunsigned(column, 64 - word_bits).alias("word"))
            .agg(bit_or(expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << word_bits, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def possible_members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all members among the unsigned ``hashes``, possibly with a few false positives."""
        word_bits = len(self.words).bit_length() - 1
        words = self.words[(hashes >> (64 - word_bits)).view(np.int64)]
        indices = np.flatnonzero(words >> (hashes & 63) & 1 == 1)
        for n in range(1, _BITS_PER_MEMBER):
            indices = indices[
                words[indices] >> (hashes[indices] >> 6 * n & 63) & 1 == 1
            ]
        return indices


class PartialHashCounts:
    """A per-task partial aggregate of :class:`HashCounts`."""

    def __init__(self) -> None:
        self._totals = np.zeros(1 << _SLOT_BITS, np.int64)

    def add(self, hashes: np.ndarray) -> None:
        """Increment the counter for each unsigned hash."""
        np.add.at(self._totals, _slot_indices(hashes), 1)

    def pages(self) -> Columns:
        """Return the nonzero counts as rows matching ``COUNT_PAGES_SCHEMA``."""
        nonzero_slots = np.flatnonzero(self._totals > 0)
        counts = np.rec.fromarrays(
            [nonzero_slots, np.minimum(self._totals[nonzero_slots], _MAX_COUNT)],
            _SLOT_COUNT_DTYPE,
        )
        starts = run_bounds(nonzero_slots >> _PAGE_BITS)[:-1]
        serialized_pages = [
            page.tobytes() for page in np.split(counts.view(np.ndarray), starts)[1:]
        ]
        return {"page": nonzero_slots[starts] >> _PAGE_BITS, "counts": serialized_pages}


@dataclass(frozen=True)
class HashCounts:
    """A 16 MiB sketch of hash frequencies in a corpus. Hashes with the same leading bits share a counter."""

    slots: np.ndarray

    @classmethod
    def of(cls, partial_counts: DataFrame) -> HashCounts:
        """Merge any number of partial counts, summing each page in a single task."""
        pages = map_batches(
            partial_counts.repartition("page"), _merge_count_pages, COUNT_PAGES_SCHEMA
        ).toArrow()
        slots = np.zeros((1 << _SLOT_BITS - _PAGE_BITS, 1 << _PAGE_BITS), np.uint32)
        counts = np.frombuffer(concat_bytes(pages["counts"]), "<u4")
        slots[pages["page"].to_numpy()] = counts.reshape(-1, slots.shape[1])
        return cls(slots.ravel())

    def at_most(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each hash's frequency, saturating at the uint32 maximum."""
        return self.slots[_slot_indices(hashes)]


def _slot_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _merge_count_pages(batches: Batches) -> Iterator[Columns]:
    totals = np.zeros(1 << _SLOT_BITS, np.int64)
    page_ids = set()
    for batch in batches:
        counts = np.frombuffer(concat_bytes(batch["counts"]), _SLOT_COUNT_DTYPE)
        np.add.at(
            totals, counts["slot"].astype(np.int64), counts["count"].astype(np.int64)
        )
        page_ids.update(batch["page"].to_numpy().tolist())
    counts_by_page = np.minimum(
        totals.reshape(-1, 1 << _PAGE_BITS)[sorted(page_ids)], _MAX_COUNT
    ).astype("<u4")
    yield {
        "page": sorted(page_ids),
        "counts": [page.tobytes() for page in counts_by_page],
    }
