"""Executor-side helpers that convert document lines to token sets and emit statistics, token and posting rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from shufflescope.llm.arrays import (
    sizes_to_bounds,
    list_sums,
    mix64,
    parent_indices,
    run_bounds,
    run_start_mask,
)
from shufflescope.llm.chunks import iter_text_chunks
from shufflescope.llm.prefix_filter import build_prefix_postings, prefix_sizes
from shufflescope.llm.sketches import (
    COUNT_PAGES_SCHEMA,
    HashCounts,
    BloomFilter,
    PartialHashCounts,
)
from shufflescope.llm.words import normalized_words
from shufflescope.operators.batches import Batches, Columns

LINE_STATS_SCHEMA = f"doc_id BIGINT, version BIGINT, worded_lines INT, line_no INT, digest BIGINT, {COUNT_PAGES_SCHEMA}"

_POSTINGS_PER_FLUSH = 1 << 18
_MAX_CACHED_LINES = 1 << 18


@dataclass(frozen=True)
class Lines:
    """The text, source row index, document id and zero-based line number of every line in a chunk."""

    texts: pa.Array
    rows: np.ndarray
    doc_ids: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> Lines:
        """Split the chunk's texts on line feeds."""
        split = pc.split_pattern(chunk["text"], "\n")
        bounds = sizes_to_bounds(pc.list_value_length(split).to_numpy())
        rows = parent_indices(bounds)
        return cls(
            split.flatten(),
            rows,
            chunk["doc_id"].to_numpy()[rows],
            np.arange(len(rows)) - bounds[rows],
        )


@dataclass(frozen=True)
class TokenSets:
    """The distinct word hashes of each line in a batch."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, frequencies: HashCounts | None = None) -> TokenSets:
        """Build a token set per line. With ``frequencies``, sort each by ascending quantized frequency, then hash."""
        words = normalized_words(lines)
        hashes = words.hashes()
        line_ids = parent_indices(words.bounds)
        bins = (
            np.zeros(len(hashes), np.uint8)
            if frequencies is None
            else _quantize_counts(frequencies.at_most(hashes))
        )
        sorted_hashes = _sort_hashes_by_line(hashes, bins, line_ids, words.bounds)
        run_starts = np.flatnonzero(run_start_mask(line_ids, sorted_hashes))
        return cls(sorted_hashes[run_starts], np.searchsorted(run_starts, words.bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return an order-independent 64-bit hash of each token set."""
        return list_sums(self.tokens, self.bounds, np.uint64).view(np.int64)


def hash_line_positions(doc_ids: np.ndarray, line_numbers: np.ndarray) -> np.ndarray:
    """Return an unsigned hash of each line's document id and line number."""
    return mix64(mix64(doc_ids) + line_numbers.astype(np.uint64))


def census_rows(batches: Batches) -> Iterator[Columns]:
    """Yield a digest row for each line that has words, then pages of line counts per token, in a single scan."""
    token_counts = PartialHashCounts()
    for chunk in iter_text_chunks(batches):
        lines = Lines.of(chunk)
        sets = TokenSets.of(lines.texts)
        token_counts.add(sets.tokens)
        has_words = sets.sizes > 0
        rows = lines.rows[has_words]
        yield {
            "doc_id": lines.doc_ids[has_words],
            "version": chunk["version"].take(rows),
            "worded_lines": np.bincount(rows)[rows],
            "line_no": lines.numbers[has_words],
            "digest": sets.digests()[has_words],
        }
    yield token_counts.pages()


def token_rows(wanted: Broadcast[BloomFilter], chunk: pa.RecordBatch) -> Columns:
    """Return ``(digest, tokens)`` for lines whose position hash passes the Bloom filter, including false positives."""
    lines = Lines.of(chunk)
    sets = TokenSets.of(
        lines.texts.take(
            wanted.value.possible_members(
                hash_line_positions(lines.doc_ids, lines.numbers)
            )
        )
    )
    tokens = pa.ListArray.from_arrays(
        sets.bounds.astype(np.int32), sets.tokens.view(np.int64)
    )
    return {"digest": sets.digests(), "tokens": tokens}


def posting_rows(
    frequencies: Broadcast[HashCounts],
    threshold: Fraction,
    shards: int,
    shard_postings: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Yield ``(shard, postings)`` rows containing the lines' packed prefix postings, sharded by token.

    Hot tokens that could overflow a shard are salted across several. Lines with the same token set get the same salt.
    """
    earliest_positions: dict[int, tuple[int, int]] = {}
    buffer: list[tuple[np.ndarray, np.ndarray]] = []
    for chunk in iter_text_chunks(batches):
        lines = Lines.of(chunk)
        sets = TokenSets.of(lines.texts, frequencies.value)
        digests = sets.digests()
        prefix_lengths = prefix_sizes(sets.sizes, threshold) * _is_earliest_so_far(
            lines, digests, earliest_positions
        )
        postings, line_ids, tokens = build_prefix_postings(
            sets.tokens, sets.bounds, prefix_lengths
        )
        num_salts = (
            frequencies.value.at_most(tokens).astype(np.uint64) // shard_postings + 1
        )
        postings["digest"], postings["dealt"] = digests[line_ids], num_salts > 1
        postings["doc_id"], postings["line_no"] = (
            lines.doc_ids[line_ids],
            lines.numbers[line_ids],
        )
        salt = mix64(tokens ^ digests[line_ids].view(np.uint64)) % num_salts
        buffer.append((mix64(tokens + salt) % shards, postings))
        if sum(len(part) for _, part in buffer) >= _POSTINGS_PER_FLUSH:
            yield _pack_postings(buffer)
            buffer = []
    if buffer:
        yield _pack_postings(buffer)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts into four bins per power of two, using float bits so that results match across machines."""
    bits = (counts.astype(np.float32) + 1).view(np.uint32)
    return ((bits - np.float32(1).view(np.uint32)) >> 21).astype(np.uint8)


def _sort_hashes_by_line(
    hashes: np.ndarray, bins: np.ndarray, line_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort the hashes by line, frequency bin and hash value.

    Sorting plain integers is many times faster than a three-key sort, so the line, bin, leading hash bits and word
    position are packed into one key. Falls back to ``np.lexsort`` if those bits cannot distinguish a line's hashes.
    """
    position_bits = int(np.diff(bounds).max(initial=0)).bit_length()
    hash_bits = 55 - len(bounds).bit_length() - position_bits
    if hash_bits > 0:
        line_starts = bounds[line_ids]
        keys = (line_ids << 8 | bins) << hash_bits | (hashes >> 64 - hash_bits).view(
            np.int64
        )
        keys = np.sort(keys << position_bits | np.arange(len(hashes)) - line_starts)
        sorted_hashes = hashes[line_starts + (keys & (1 << position_bits) - 1)]
        if not (
            run_start_mask(sorted_hashes) & ~run_start_mask(keys >> position_bits)
        ).any():
            return sorted_hashes
    return hashes[np.lexsort((hashes, bins, line_ids))]


def _is_earliest_so_far(
    lines: Lines, digests: np.ndarray, cache: dict[int, tuple[int, int]]
) -> np.ndarray:
    """Mask out lines with an earlier duplicate in this task, to avoid shuffling boilerplate. Updates ``cache``."""
    if len(cache) > _MAX_CACHED_LINES:
        cache.clear()
    positions = list(zip(lines.doc_ids.tolist(), lines.numbers.tolist()))
    line_id_by_digest = {}
    for line_id, (digest, position) in enumerate(zip(digests.tolist(), positions)):
        if digest not in cache or position < cache[digest]:
            cache[digest], line_id_by_digest[digest] = position, line_id
    mask = np.zeros(len(positions), bool)
    mask[list(line_id_by_digest.values())] = True
    return mask


def _pack_postings(parts: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
    shards, postings = map(np.concatenate, zip(*parts))
    order = np.argsort(shards)
    starts = run_bounds(shards[order])[:-1]
    packed = [part.tobytes() for part in np.split(postings.take(order), starts)[1:]]
    return {"shard": shards[order[starts]].view(np.int64), "postings": packed}
