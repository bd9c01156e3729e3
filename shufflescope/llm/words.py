"""Vectorized word splitting and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from shufflescope.llm.arrays import sizes_to_bounds, mix64, sorted_distinct

SPACE = ord(" ")


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Each translation table maps word separators to a space and all other bytes to their normalized value.
NON_WHITESPACE = _make_separator_table(b"\t\n\v\f\r")
NON_WHITESPACE_LOWER = NON_WHITESPACE.lower()
ALPHANUMERIC_LOWER = _make_separator_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
).lower()

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_IDEOGRAPH_NAMES = ("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH")
_NO_SPLIT_OFFSETS = np.empty(0, np.int64)


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, deterministic across processes."""
        windows = _sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
            + _hash_lengths(lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_bytes = (
                windows[self.starts[pending] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[remaining > 8]
        hashes[pending] = [
            xxh64_intdigest(self.data[self.starts[i] : self.ends[i]]) for i in pending
        ]
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split non-null texts into words on the bytes that ``translation_table`` maps to spaces."""
    return _find_words(_concat_texts(texts).translate(translation_table), texts)


def normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words in any script, discarding whitespace and punctuation.

    Chinese and Japanese do not separate words with spaces, so each ideograph is treated as a word.
    """
    data, split_offsets = _fold_non_ascii(
        _concat_texts(texts).translate(ALPHANUMERIC_LOWER)
    )
    return _find_words(data, texts, split_offsets)


def _concat_texts(texts: pa.Array) -> bytes:
    # The padding lets a word be read eight bytes at a time.
    return b" ".join(
        [b"", *texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b" " * 8]
    )


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _find_words(
    data: bytes, texts: pa.Array, split_offsets: np.ndarray = _NO_SPLIT_OFFSETS
) -> Words:
    in_word = np.frombuffer(data, np.uint8) != SPACE
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = transitions[0::2] + 1, transitions[1::2] + 1
    if len(
        split_offsets := split_offsets[
            in_word[split_offsets - 1] & in_word[split_offsets]
        ]
    ):
        starts, ends = (
            sorted_distinct(np.append(offsets, split_offsets))
            for offsets in (starts, ends)
        )
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(
            starts, sizes_to_bounds(pc.binary_length(texts).to_numpy() + 1)
        ),
    )


def _fold_non_ascii(data: bytes) -> tuple[bytes, np.ndarray]:
    """Lowercase non-ASCII letters and replace separators with spaces, processing each distinct character once.

    Return the folded bytes and the start and end offsets of ideographs.
    """
    folded = np.frombuffer(data, np.uint8).copy()
    starts = np.flatnonzero(folded >= 0xC0)
    widths = 2 + (folded[starts] >= 0xE0) + (folded[starts] >= 0xF0)
    char_indices, unique_chars = pd.factorize(
        _sliding_uint64_view(data)[starts] & _PREFIX_BYTE_MASKS[widths]
    )
    xor_masks = np.array(
        [_folding_xor_mask(character) for character in unique_chars.tolist()], "<u4"
    )[char_indices]
    changed = np.flatnonzero(xor_masks > 0)
    for byte_index, bits in enumerate(
        xor_masks[changed].view(np.uint8).reshape(-1, 4).T
    ):
        folded[starts[changed] + byte_index] ^= bits
    ideograph_mask = np.array(
        [_is_ideograph(character) for character in unique_chars.tolist()], bool
    )[char_indices]
    return folded.tobytes(), np.append(
        starts[ideograph_mask], starts[ideograph_mask] + widths[ideograph_mask]
    )


@lru_cache(maxsize=1 << 16)
def _is_ideograph(encoded: int) -> bool:
    character = encoded.to_bytes(4, "little").decode(errors="replace")[0]
    return unicodedata.name(character, "").startswith(_IDEOGRAPH_NAMES)


@lru_cache(maxsize=1 << 16)
def _folding_xor_mask(encoded: int) -> int:
    """Return the XOR mask that folds a UTF-8 character, or 0 if it is invalid or its byte length would change."""
    raw = encoded.to_bytes(4, "little").rstrip(b"\0")
    character = raw.decode(errors="ignore")
    if character.encode() != raw:
        return 0
    folded = (
        character.lower().encode()
        if unicodedata.category(character)[0] in "LMN"
        else b" " * len(raw)
    )
    return encoded ^ int.from_bytes(folded, "little") if len(folded) == len(raw) else 0


def _hash_lengths(lengths: np.ndarray) -> np.ndarray:
    return lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
