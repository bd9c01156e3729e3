"""NumPy helpers for ragged arrays in a flat layout: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_PAIRS_PER_BATCH = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to cumulative boundary offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``starts[i] <= j < starts[i] + sizes[i]`` as two arrays."""
    bounds = sizes_to_bounds(sizes)
    return parent_indices(bounds), np.arange(bounds[-1]) + np.repeat(
        starts - bounds[:-1], sizes
    )


def expand_ranges_batched(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of ``expand_ranges`` in batches of bounded size, never splitting a range."""
    for batch_slice in slice_by_budget(sizes, _PAIRS_PER_BATCH):
        range_indices, positions = expand_ranges(
            starts[batch_slice], sizes[batch_slice]
        )
        yield range_indices + batch_slice.start, positions


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's last element, is less than ``budget``."""
    return (
        slice(*endpoints)
        for endpoints in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // budget).tolist()
        )
    )


def list_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def build_struct_lists(
    list_indices: np.ndarray, num_lists: int, **fields: object
) -> pa.ListArray:
    """Build ``num_lists`` Arrow lists of structs from flat field arrays and their sorted parent list indices."""
    elements = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32),
        elements,
    )


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> bytes:
    """Concatenate the values of a binary column."""
    return b"".join(values.to_numpy(zero_copy_only=False))
