"""Tokenize texts with a pretrained vocabulary: tiktoken ranks, a tokenizers file or a SentencePiece model."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from shufflescope.llm.chunks import text_metric_column

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# Byte-level BPE pre-tokenization pattern, written to avoid backtracking on long runs.
_PRETOKENIZE_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# A pre-token always ends before the last character of a whitespace run. Splitting there keeps the regex
# stack from growing with the run length.
_LONG_WHITESPACE_END = regex.compile(
    r"(?=\p{White_Space}\P{White_Space})(?<=\p{White_Space}{1000})"
)
_LONG_TEXT_CHARS = 200_000

Encode = Callable[[str], list[int]]


class Encoder:
    """A tokenizer for use in Spark tasks. Special tokens are treated as ordinary text.

    ``vocabulary`` is a file path readable by the driver, by default ``DEFAULT_VOCABULARY`` in the directory
    set by ``TOKENIZER_DIR``. Its contents are broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | None = None) -> None:
        path = Path(vocabulary) if vocabulary else _default_vocabulary_path()
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"A vocabulary file ends in one of {', '.join(_LOADERS)}: {path}"
            )
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"Too large for a vocabulary: {path}")
        self._kind = path.suffix
        self._content = spark.sparkContext.broadcast(path.read_bytes())

    def encode(self, texts: pa.Array) -> Iterator[list[int]]:
        """Return the token ids of each text. Texts must be non-null."""
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return map(_load_encoder(self._kind, self._content.value), decoded)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.fromiter(map(len, self.encode(texts)), np.int64, len(texts))


def token_count(spark: SparkSession, vocabulary: str | None = None) -> Column:
    """Return a column with the :class:`Encoder` token count of each row's full ``text``; 0 for null."""
    return text_metric_column(spark, Encoder(spark, vocabulary).lengths, "BIGINT")


def _default_vocabulary_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@lru_cache(maxsize=1)
def _load_encoder(kind: str, content: bytes) -> Encode:
    return _LOADERS[kind](content)


def _load_tiktoken(content: bytes) -> Encode:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encode = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def encode_any_length(text: str) -> list[int]:
        if len(text) <= _LONG_TEXT_CHARS:
            return encode(text)
        return list(chain.from_iterable(map(encode, _LONG_WHITESPACE_END.split(text))))

    return encode_any_length


def _load_tokenizers_file(content: bytes) -> Encode:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(content: bytes) -> Encode:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content).encode


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizers_file,
    ".model": _load_sentencepiece,
}
