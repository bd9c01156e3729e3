"""Text feature extraction for the quality model: ratios for the labellers and hashed features for the scorer.

All features are language-agnostic. Words are split on whitespace, preserving case and punctuation.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from shufflescope.llm.arrays import list_sums, mix64, parent_indices, run_bounds
from shufflescope.llm.words import NON_WHITESPACE, split_words

FEATURE_BITS = 16

# A word's shape is the bitwise OR of these flags over its bytes.
(
    _LOWER,
    _UPPER,
    _DIGIT,
    _OTHER_SCRIPT,
    _PUNCTUATION,
    _SYMBOL,
    _CAPITALS_IN_A_ROW,
    _MARK_IN_A_ROW,
) = (1 << bit for bit in range(8))
_LETTER = _LOWER | _UPPER | _OTHER_SCRIPT
_MARK = _PUNCTUATION | _SYMBOL
_PROSE_PUNCTUATION = ".,;:?!'\"()-"


def _classify_byte(code: int) -> int:
    char_classes = {
        " ": 0,
        string.ascii_lowercase: _LOWER,
        string.ascii_uppercase: _UPPER,
        string.digits: _DIGIT,
        _PROSE_PUNCTUATION: _PUNCTUATION,
    }
    return next(
        (flag for chars, flag in char_classes.items() if chr(code) in chars),
        _SYMBOL if code < 128 else _OTHER_SCRIPT,
    )


_BYTE_FLAGS = bytes(map(_classify_byte, range(256)))
# The text index and 44 hash bits are packed into one integer, so a single sort gives per-text value counts.
_HASH_BITS = 44


class TextSignals:
    """Quality signals for one chunk of texts."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, NON_WHITESPACE)
        self.n_words = words.counts
        self._bounds = words.bounds
        self._owners = parent_indices(words.bounds)
        self._hashes = words.hashes()
        self._lengths = words.ends - words.starts

        text_bytes = np.frombuffer(words.data, np.uint8)
        self._flags = flags = np.frombuffer(
            words.data.translate(_BYTE_FLAGS), np.uint8
        ).copy()
        flags[1:] |= (flags[1:] & flags[:-1] & _UPPER != 0) * np.uint8(
            _CAPITALS_IN_A_ROW
        )
        flags[1:] |= (
            (flags[1:] & _MARK != 0) & (text_bytes[1:] == text_bytes[:-1])
        ) * np.uint8(_MARK_IN_A_ROW)
        self._shapes = np.bitwise_or.reduceat(flags, words.starts)
        self._byte_bounds = np.append(words.starts, len(flags))[words.bounds]

    @cached_property
    def ratios(self) -> dict[str, np.ndarray]:
        """Per-text ratios between 0 and 1, keyed by name. All are low for ordinary prose."""
        shapes = self._shapes
        hashes = self._hashes
        n_words = np.maximum(self.n_words, 1)
        text_indices, _, counts = self._counted(hashes)
        top_word_counts = np.zeros(len(n_words), np.int64)
        np.maximum.at(top_word_counts, text_indices, counts)
        distinct_words = np.bincount(text_indices, minlength=len(n_words))

        prev_hashes = self._previous(hashes)
        trigrams = hashes + 3 * prev_hashes + 5 * self._previous(prev_hashes)
        distinct_trigrams = np.bincount(
            self._counted(trigrams)[0], minlength=len(n_words)
        )
        return {
            "symbol_bytes": self._share_of_bytes(_SYMBOL),
            "mark_bytes": self._share_of_bytes(_MARK),
            "capital_bytes": self._share_of_bytes(_UPPER),
            "letterless_words": self._share_of_words(shapes & _LETTER == 0),
            "shouted_words": self._share_of_words(shapes & _CAPITALS_IN_A_ROW != 0),
            "words_with_mark_runs": self._share_of_words(shapes & _MARK_IN_A_ROW != 0),
            "irregular_words": self._share_of_words(
                shapes & (_DIGIT | _SYMBOL | _MARK_IN_A_ROW) != 0
            ),
            "stuttered_words": self._share_of_words(hashes == prev_hashes),
            "commonest_word": np.maximum(top_word_counts - 1, 0) / n_words,
            "repeated_trigrams": (self.n_words - distinct_trigrams) / n_words,
            # Vocabulary grows as a power of length (Heaps' law), so this is nearly independent of text length.
            "vocabulary_deficit": 1 - np.log1p(distinct_words) / np.log1p(n_words),
        }

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed features as ``(text index, slot, value)``. Values for the same text and slot are additive."""
        text_indices, slots, values = [], [], []
        for family, (family_text_indices, feature_ids, family_values) in enumerate(
            self._feature_families()
        ):
            text_indices.append(family_text_indices)
            slots.append(
                (
                    mix64(feature_ids.astype(np.int64) + (family + 1 << 48))
                    >> 64 - FEATURE_BITS
                ).view(np.int64)
            )
            values.append(family_values)
        return (
            np.concatenate(text_indices),
            np.concatenate(slots),
            np.concatenate(values),
        )

    def _feature_families(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        shapes = self._shapes.astype(np.uint64)
        repeats_previous = (self._hashes == self._previous(self._hashes)).astype(
            np.uint64
        )
        for word_values in (
            self._hashes,
            shapes,
            repeats_previous << 16 | self._previous(shapes) << 8 | shapes,
        ):
            text_indices, feature_ids, counts = self._counted(word_values)
            yield text_indices, feature_ids, counts / self.n_words[text_indices]
        all_text_indices = np.arange(len(self.n_words))
        ones = np.ones(len(all_text_indices))
        yield all_text_indices, np.log2(self.n_words + 1), ones
        for values in (ones, *self.ratios.values()):
            yield all_text_indices, np.zeros_like(all_text_indices), values

    def _counted(
        self, word_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, value, count)`` for the distinct values in each text."""
        mask = (1 << _HASH_BITS) - 1
        sorted_keys = np.sort(
            self._owners << _HASH_BITS | (word_values & mask).view(np.int64)
        )
        bounds = run_bounds(sorted_keys)
        distinct_keys = sorted_keys[bounds[:-1]]
        return distinct_keys >> _HASH_BITS, distinct_keys & mask, np.diff(bounds)

    def _previous(self, word_values: np.ndarray) -> np.ndarray:
        """Lag the values by one word, filling with 0 at the start of each text."""
        shifted = np.roll(word_values, 1)
        shifted[self._bounds[:-1][self.n_words > 0]] = 0
        return shifted

    def _share_of_words(self, condition: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(condition), self._bounds)
        ) / np.maximum(self.n_words, 1)

    def _share_of_bytes(self, flag: int) -> np.ndarray:
        match_counts = np.diff(
            np.searchsorted(np.flatnonzero(self._flags & flag != 0), self._byte_bounds)
        )
        return match_counts / np.maximum(list_sums(self._lengths, self._bounds), 1)
