"""Candidate filters for an exact Jaccard similarity join of lines, applied to a single task's postings.

Under a global token order, two similar sets must share a token in their prefixes, so only prefixes are indexed
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). A similar pair always
passes the length and positional filters at its first shared token. Each posting also stores a 128-bit parity
bitmap of its suffix tokens; each differing bit implies at least one more token in the symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from shufflescope.llm.arrays import expand_ranges, expand_ranges_batched, run_bounds

POSTING_DTYPE = np.dtype(
    [
        ("digest", "<i8"),
        ("low_parity", "<u8"),
        ("high_parity", "<u8"),
        ("token", "<i4"),
        ("doc_id", "<i8"),
        ("line_no", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        # Whether the token is a hot key whose postings were split across multiple tasks.
        ("dealt", "?"),
    ]
)
NO_PARTNER = -1


def prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length to index for each set, or 0 if it is too small to match a non-identical set."""
    num, den = threshold.as_integer_ratio()
    return np.where(
        sizes * den >= (sizes + 1) * num,
        sizes - _min_candidate_sizes(sizes, threshold) + 1,
        0,
    )


def build_prefix_postings(
    tokens: np.ndarray, bounds: np.ndarray, prefix_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``(postings, set indices, tokens)`` for the prefixes of ordered token sets.

    The caller must populate the fields that identify each posting's line.
    """
    set_idx, token_idx = expand_ranges(bounds[:-1], prefix_lengths)
    postings = np.zeros(len(token_idx), POSTING_DTYPE)
    postings["token"] = (tokens[token_idx] >> 32).astype(np.int32)
    postings["size"] = np.diff(bounds)[set_idx]
    postings["position"] = token_idx - bounds[set_idx]
    bit_masks = np.uint64(1) << (tokens & 63)
    is_high = tokens >> 6 & 1
    for name, bit_flips in (
        ("low_parity", bit_masks * (is_high ^ 1)),
        ("high_parity", bit_masks * is_high),
    ):
        running_xor = np.bitwise_xor.accumulate(bit_flips)
        postings[name] = running_xor[bounds[set_idx + 1] - 1] ^ running_xor[token_idx]
    return postings, set_idx, tokens[token_idx]


def build_posting_lists(postings: np.ndarray) -> np.ndarray:
    """Sort postings by token and size, keeping only the earliest line for each distinct token set."""
    dedup_keys = postings["digest"] + postings["position"]
    order = np.argsort(dedup_keys)
    bounds = run_bounds(dedup_keys[order])
    # Most lines are unique within a task, so only duplicates are sorted by (doc_id, line_no).
    is_duplicate = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    dups = order[is_duplicate]
    order[is_duplicate] = dups[
        np.lexsort(
            (postings["line_no"][dups], postings["doc_id"][dups], dedup_keys[dups])
        )
    ]
    earliest_idx = order[bounds[:-1]]
    return postings.take(
        earliest_idx[np.argsort(_keys(postings, postings["size"])[earliest_idx])]
    )


def find_best_earlier_candidates(
    postings: np.ndarray, threshold: Fraction, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each sorted posting's best earlier candidate within ``window_size`` neighbours, at linear cost.

    Returns the candidate's index (or ``NO_PARTNER``) and an unresolved flag. A posting is unresolved if its
    posting list may still contain a similar pair other than those returned.
    """
    count = len(postings)
    starts, ends = _find_candidate_ranges(postings, postings, threshold)
    ends = np.minimum(ends, np.arange(count))
    exceeds_window = ends - starts > window_size
    starts = np.maximum(starts, ends - window_size)

    best = np.full(count, np.iinfo(np.int64).max)
    n_candidates = np.zeros(count, np.int64)
    is_paired = np.zeros(count, bool)
    for probe_idx, candidate_idx, distances in _filter_candidate_pairs(
        postings, postings, starts, ends, threshold
    ):
        swap = _is_earlier(postings, probe_idx, postings, candidate_idx)
        later_idx = np.where(swap, candidate_idx, probe_idx)
        earlier_idx = np.where(swap, probe_idx, candidate_idx)
        np.minimum.at(best, later_idx, distances << 32 | earlier_idx)
        np.add.at(n_candidates, later_idx, 1)
        is_paired[later_idx] = is_paired[earlier_idx] = True

    bounds = run_bounds(postings["token"])

    def any_in_list(flags: np.ndarray) -> np.ndarray:
        return np.repeat(np.logical_or.reduceat(flags, bounds[:-1]), np.diff(bounds))

    unresolved = any_in_list(
        exceeds_window | postings["dealt"]
    ) | is_paired & any_in_list(n_candidates > 1)
    return np.where(n_candidates > 0, best & 0xFFFFFFFF, NO_PARTNER), unresolved


def find_all_earlier_candidates(
    probes: np.ndarray, postings: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(probe, earlier candidate)`` digests for all pairs that pass the filters."""
    for probe_idx, candidate_idx, _ in _filter_candidate_pairs(
        probes,
        postings,
        *_find_candidate_ranges(probes, postings, threshold),
        threshold,
    ):
        is_earlier = _is_earlier(postings, candidate_idx, probes, probe_idx)
        yield probes["digest"][probe_idx[is_earlier]], postings["digest"][
            candidate_idx[is_earlier]
        ]


def _keys(postings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (postings["token"].astype(np.int64) << 32) + np.clip(
        sizes, 0, 0xFFFFFFFF, dtype=np.int64
    )


def _min_candidate_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes.astype(np.int64) * threshold.numerator // threshold.denominator)


def _max_candidate_sizes(postings: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the largest set size each posting can match using only the tokens from its position onward."""
    num, den = threshold.as_integer_ratio()
    sizes = postings["size"].astype(np.int64)
    return (sizes - postings["position"]) * (num + den) // num - sizes


def _find_candidate_ranges(
    probes: np.ndarray, postings: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's range of sorted ``postings`` that passes the length and probe-side positional filters."""
    keys = _keys(postings, postings["size"])
    starts = np.searchsorted(
        keys, _keys(probes, _min_candidate_sizes(probes["size"], threshold))
    )
    return starts, np.searchsorted(
        keys, _keys(probes, _max_candidate_sizes(probes, threshold)), "right"
    )


def _filter_candidate_pairs(
    probes: np.ndarray,
    postings: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Apply the candidate-side positional filter and the parity bitmap filter.

    Yields batches of ``(probe index, candidate index, lower bound on the symmetric difference size)``.
    """
    num, den = threshold.as_integer_ratio()
    left, right = (
        {name: side[name].astype(np.int64) for name in ("size", "position")}
        | {name: side[name].copy() for name in ("low_parity", "high_parity")}
        for side in (probes, postings)
    )
    max_sizes = _max_candidate_sizes(postings, threshold)
    for probe_idx, candidate_idx in expand_ranges_batched(
        starts, np.maximum(ends - starts, 0)
    ):
        valid_idx = np.flatnonzero(left["size"][probe_idx] <= max_sizes[candidate_idx])
        probe_idx = probe_idx[valid_idx]
        candidate_idx = candidate_idx[valid_idx]
        distances = left["position"][probe_idx] + right["position"][candidate_idx]
        for parity in ("low_parity", "high_parity"):
            distances += np.bitwise_count(
                left[parity][probe_idx] ^ right[parity][candidate_idx]
            )
        is_close = distances * (num + den) <= (
            left["size"][probe_idx] + right["size"][candidate_idx]
        ) * (den - num)
        yield probe_idx[is_close], candidate_idx[is_close], distances[is_close]


def _is_earlier(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    is_earlier = np.zeros(len(left_idx), bool)
    for name in ("digest", "line_no", "doc_id"):
        left_values = left[name][left_idx]
        right_values = right[name][right_idx]
        is_earlier = (left_values < right_values) | (
            left_values == right_values
        ) & is_earlier
    return is_earlier
