"""Tests for token counts against the tokenizer libraries and for histogram statistics against pure Python."""

import math
import os
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shufflescope.llm import queries, token_counts
from shufflescope.sources.literals import create_dataframe
from tests.llm.corpora import documents, generate_text
from tests.support.labs import read_table_rows

TEXTS = [
    None,
    "",
    " ",
    "It's  two\n\n lines \t",
    "<|endoftext|> <s>",
    "字🙂 é 1234567",
    generate_text(1),
    generate_text(1),
]


def vocabulary(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_token_counts(filename, texts):
    texts = [text or "" for text in texts]
    if filename.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=vocabulary(filename)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(vocabulary(filename))
    tokenizer.encode_special_tokens = True
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def profile_in_python(lengths):
    return [
        {
            "n_tokens": length,
            "documents": lengths.count(length),
            "longer_documents": sum(other > length for other in lengths),
            "longer_tokens": sum(other for other in lengths if other > length),
            "total_documents": len(lengths),
            "total_tokens": sum(lengths),
            "truncated_tokens": sum(min(other, length) for other in lengths),
            "quantile": sum(other <= length for other in lengths) / len(lengths),
        }
        for length in sorted(set(lengths))
    ]


def collect_token_counts(spark, texts, vocabulary_path=None):
    result = token_counts.with_token_counts(
        documents(spark, list(enumerate(texts))), vocabulary_path
    )
    return [
        row.n_tokens for row in sorted(result.select("doc_id", "n_tokens").collect())
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_tokenizer_library(spark, name):
    assert collect_token_counts(
        spark, TEXTS, vocabulary(name)
    ) == reference_token_counts(name, TEXTS)


def test_tiktoken_counts_match_hugging_face_even_on_very_long_runs(spark):
    texts = [
        *TEXTS,
        generate_text(2, 40_000),
        "a" + " \n" * 600_000 + "b",
        "ab" * 50_000,
    ]
    assert collect_token_counts(spark, texts) == reference_token_counts(
        "byte_bpe_50k.json", texts
    )


def test_query_matches_python_reference(spark, stored_lab):
    lengths = reference_token_counts(
        "byte_bpe_50k.json",
        [row[1] for row in read_table_rows(stored_lab, "documents")],
    )
    profile = (
        queries.token_length_profile(spark, stored_lab).toArrow().sort_by("n_tokens")
    )
    assert profile.to_pylist() == profile_in_python(lengths)


def test_histogram_includes_duplicate_null_and_empty_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "")])
    assert sorted(token_counts.length_histogram(docs).collect()) == [(0, 2), (1, 3)]


def test_profile_gives_exact_truncated_totals_and_quantiles(spark, tiny_groups):
    lengths = [3] * 7 + [4] * 43 + [9] * 40 + [10] * 9 + [5_000_000_000]
    histogram = create_dataframe(
        spark, list(Counter(lengths).items()), "n_tokens BIGINT, documents BIGINT"
    )
    profile = token_counts.length_profile(histogram)
    assert profile.toArrow().sort_by("n_tokens").to_pylist() == profile_in_python(
        lengths
    )

    limits = [*range(13), 2**40]
    totals = [sum(min(length, limit) for length in lengths) for limit in limits]
    assert sorted(token_counts.truncated_totals(profile, limits).collect()) == [
        (limit, total, sum(lengths) - total, sum(length > limit for length in lengths))
        for limit, total in zip(limits, totals)
    ]
    quantiles = [0, 0.07, 0.071, 0.5, 0.99, 1]
    assert sorted(token_counts.length_quantiles(profile, quantiles).collect()) == [
        (
            quantile,
            lengths[max(math.ceil(Fraction(str(quantile)) * len(lengths)) - 1, 0)],
        )
        for quantile in quantiles
    ]


def test_empty_corpus_returns_empty_profile(spark):
    profile = token_counts.length_profile(
        token_counts.length_histogram(documents(spark, []))
    )
    assert profile.isEmpty() and token_counts.truncated_totals(profile, [8]).isEmpty()


def test_rejects_unknown_vocabulary_format(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        token_counts.with_token_counts(documents(spark, []), "words.txt")
