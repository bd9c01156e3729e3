"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shufflescope.llm import queries
from shufflescope.llm.line_dedup import remove_repeated_lines
from shufflescope.llm.line_join import LineJoin
from shufflescope.llm.line_sets import TokenSets
from shufflescope.llm.sketches import HashCounts
from tests.llm.corpora import documents, generate_words, plain_words
from tests.support.labs import read_table_rows

RESULT_COLUMNS = ["doc_id", "text", "removed_lines", "near_copies", "emptied"]


def deduplicate_by_brute_force(docs, threshold=0.8):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_word_sets = set()
    for doc_id, text in sorted(docs):
        kept_lines = []
        removed_indices = []
        near_duplicate_count = 0
        for line_index, line in enumerate(text.split("\n")):
            words = frozenset(plain_words(line))
            if words and any(
                len(words & seen) * (numerator + denominator)
                >= (len(words) + len(seen)) * numerator
                for seen in seen_word_sets
            ):
                removed_indices.append(line_index)
                near_duplicate_count += words not in seen_word_sets
            else:
                kept_lines.append(line)
            seen_word_sets.add(words)
        yield doc_id, "\n".join(
            kept_lines
        ), removed_indices, near_duplicate_count, bool(
            removed_indices
        ) and not plain_words(
            " ".join(kept_lines)
        )


def make_near_duplicate_docs():
    """Build documents from a small vocabulary with duplicate, near-duplicate and just-below-threshold lines."""
    rng = random.Random(7)
    vocabulary = sorted(set(generate_words(rng, 900)))
    lines = [rng.sample(vocabulary[:14], rng.randint(0, 9)) for _ in range(500)]
    for n_words, n_variants in [
        (4, 10),
        (5, 20),
        (10, 100),
        (20, 300),
        (45, 40),
        (400, 15),
    ]:
        base_words = rng.sample(vocabulary, n_words)
        for _ in range(n_variants):
            n_dropped, n_added = (rng.randint(0, n_words // 8 + 1) for _ in range(2))
            lines.append(
                rng.sample(base_words, n_words - n_dropped)
                + rng.sample(vocabulary, n_added)
            )
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        LineJoin(),
        LineJoin(0.8, shard_postings=40, reach=8),
        LineJoin(0.55, reach=16),
        LineJoin(1.0),
    ],
)
def test_deduplication_matches_brute_force_regardless_of_sharding(spark, join):
    docs = make_near_duplicate_docs()
    result = (
        remove_repeated_lines(documents(spark, docs), join)
        .select(RESULT_COLUMNS)
        .collect()
    )
    assert sorted(result) == list(deduplicate_by_brute_force(docs, join.threshold))
    assert any(row.near_copies for row in result) == (join.threshold < 1)


@pytest.mark.parametrize("blank_lines", [0, 500_000])
def test_tokens_sort_by_ascending_frequency_even_with_few_sort_key_bits(blank_lines):
    counts = HashCounts(
        np.random.default_rng(1).choice(
            np.array([0, 1, 9, 2**32 - 1], np.uint32), 1 << 22
        )
    )
    line = " ".join(f"w{i % 3000}" for i in range(70_000))
    tokens = TokenSets.of(pa.array([""] * blank_lines + [line]), counts).tokens
    sort_keys = list(zip(counts.at_most(tokens).tolist(), tokens.tolist()))
    assert len(sort_keys) == 3000 and sort_keys == sorted(set(sort_keys))


def test_query_matches_brute_force(spark, data_root):
    lab = str(data_root / "sf0.001")
    expected = deduplicate_by_brute_force(
        row[:2] for row in read_table_rows(lab, "documents")
    )
    assert sorted(queries.deduplicated_lines(spark, lab).collect()) == list(expected)


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c d\n\n--\n--\n"),
        (3, "a b c d\n\n--\n--\n"),
        (None, "only here"),
    ]
    rows += [
        (4, "D, c. B a!\r\na b c d e\na b c x"),
        (5, "\nx c b a"),
        (5, "only here\nown line"),
    ]
    rows += [
        (6, long_line),
        (7, f"{long_line} and more\nend"),
        (8, "again\n" * 100_000),
    ]
    docs = documents(spark, rows)
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns + RESULT_COLUMNS[2:]
    assert sorted(
        result.filter("version = 'extra'").select(RESULT_COLUMNS).collect()
    ) == [
        (1, None, [], 0, False),
        (2, "", [], 0, False),
        *[(3, "a b c d\n\n--\n--\n", [], 0, False)] * 2,
        (4, "a b c x", [0, 1], 1, False),
        (5, "", [1], 0, True),
        (5, "only here\nown line", [], 0, False),
        (6, long_line, [], 0, False),
        (7, "end", [0], 1, False),
        (8, "again\n", list(range(1, 100_000)), 0, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
