"""Fuzzy hashing with the binary Golay code (23, 12, 7).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Two words at most distance 2 apart have an intermediate word within distance 1 of each, whose codeword is
within distance 4 of both. They therefore always share a nearby codeword. Each word has either one or six
codewords within that radius.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

from shufflescope.llm.arrays import sizes_to_bounds, expand_ranges

WORD_BITS = 23
TOLERATED_ERRORS = 2

_CHECK_BITS = 11
_SEARCH_RADIUS = 4
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(word index, 12-bit codeword index)`` for every codeword within Hamming distance 4 of each word."""
    words = words.astype(np.int64)
    error_patterns, bounds = _build_syndrome_table()
    syndromes = _compute_syndromes(words)
    word_indices, pattern_indices = expand_ranges(
        bounds[syndromes], np.diff(bounds)[syndromes]
    )
    return (
        word_indices,
        (words[word_indices] ^ error_patterns[pattern_indices]) >> _CHECK_BITS,
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_syndrome_table() -> tuple[np.ndarray, np.ndarray]:
    error_positions = (
        bits
        for weight in range(_SEARCH_RADIUS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    syndromes = _compute_syndromes(error_patterns)
    return error_patterns[np.argsort(syndromes, kind="stable")], sizes_to_bounds(
        np.bincount(syndromes)
    )
