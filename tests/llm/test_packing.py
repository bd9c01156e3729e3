"""Tests for packing invariants and for bucket boundaries against an exhaustive search."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shufflescope.llm import queries
from shufflescope.llm.packing import (
    find_optimal_boundaries,
    pack_batches,
    pack_documents,
    pad_batches,
)
from shufflescope.llm.tables import load_corpus_table
from shufflescope.llm.token_counts import with_token_counts
from shufflescope.sources.literals import create_dataframe
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

SCHEMA = "doc_id BIGINT, n_tokens BIGINT"


def padding(histogram, boundaries):
    return sum(
        count * min(b - length for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def min_padding_by_brute_force(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    return min(
        padding(histogram, [*subset, longest])
        for subset in combinations(shorter, min(n_buckets - 1, len(shorter)))
    )


def assert_valid_packing(rows, lengths, max_length, token_budget):
    chunks_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        chunks_by_doc[row.doc_id].append((row.token_start, row.n_tokens))
        batches[row.batch_id].append(row)
    assert chunks_by_doc == {
        doc_id: [
            (start, min(max_length, length - start))
            for start in range(0, max(length, 1), max_length)
        ]
        for doc_id, length in lengths.items()
    }
    assert all(row.n_tokens == 0 for row in batches.pop(None, []))
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (padded_length,) = {row.n_tokens + row.padding for row in batch} | {
            row.padded_length for row in batch
        }
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert (
            min(row.padding for row in batch) >= 0
            and len(batch) * padded_length <= token_budget
        )
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket != batch[0].bucket
        )
        assert is_last_in_bucket or (len(batch) + 1) * padded_length > token_budget


@settings(deadline=None, max_examples=300)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40),
        st.integers(1, 4) | st.integers(1, 10**12),
        min_size=1,
        max_size=10,
    ),
    n_buckets=st.integers(1, 6),
)
def test_boundaries_are_optimal(histogram, n_buckets):
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    assert padding(histogram, boundaries) == min_padding_by_brute_force(
        histogram, n_buckets
    )


def test_edge_case_and_skewed_lengths_are_fully_packed_with_minimal_padding(spark):
    rng = random.Random(4)
    rows = [(doc_id, rng.choice([7, rng.randint(1, 16)])) for doc_id in range(900)]
    rows += [(-1, 0), (-2, None), (-3, 16), (-4, 17), (-5, 4000), (-5, 4000), (None, 3)]
    lengths = with_conflicting_columns(create_dataframe(spark, rows, SCHEMA))
    packed = pack_batches(
        lengths, max_length=16, n_buckets=4, token_budget=50
    ).collect()

    assert_valid_packing(
        packed,
        {doc_id: length or 0 for doc_id, length in rows if doc_id is not None},
        16,
        50,
    )
    histogram = Counter(row.n_tokens for row in packed if row.n_tokens)
    assert sum(row.padding or 0 for row in packed) == min_padding_by_brute_force(
        histogram, 4
    )
    assert set(pack_batches(lengths.repartition(5), 16, 4, 50).collect()) == set(packed)


def test_padded_batches_preserve_tokens_of_edge_case_texts(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    texts = {doc_id: generate_text(doc_id, doc_id + 1) for doc_id in range(40)}
    texts |= {
        -1: None,
        -2: "",
        -3: "<|endoftext|> 🙂",
        -4: generate_text(4, 30_000),
        -5: texts[7],
    }
    expected = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    docs = documents(spark, [*texts.items(), (7, texts[7]), (None, "no id")])
    sequences = pack_documents(docs, max_length=64, n_buckets=3, token_budget=200)
    rows = sequences.collect()

    assert_valid_packing(
        rows, {doc_id: len(ids) for doc_id, ids in expected.items()}, 64, 200
    )
    assert all(
        row.input_ids == expected[row.doc_id][row.token_start : row.token_start + 64]
        for row in rows
    )
    assert {
        (batch.batch_id, slot): entry
        for batch in pad_batches(sequences, pad_id=-1).collect()
        for slot, entry in enumerate(zip(batch.doc_ids, batch.lengths, batch.input_ids))
    } == {
        (row.batch_id, row.slot): (
            row.doc_id,
            row.n_tokens,
            row.input_ids + [-1] * row.padding,
        )
        for row in rows
        if row.n_tokens
    }


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_distinct_texts_with_same_id_and_length_are_both_packed(spark, vocabulary):
    docs = documents(
        spark, [(1, "say one two"), (1, "say two one"), (1, "say two one")]
    )
    first, second = pack_documents(
        docs, f"{os.environ['TOKENIZER_DIR']}/{vocabulary}"
    ).collect()
    say_token, token_a, token_b = first.input_ids
    assert (
        token_a != token_b
        and second.input_ids == [say_token, token_b, token_a]
        and {first.slot, second.slot} == {0, 1}
    )


def test_query_packs_every_token(spark, stored_lab):
    lengths = with_token_counts(
        load_corpus_table(spark, stored_lab, "documents")
    ).select("doc_id", "n_tokens")
    packed = queries.length_bucket_batches(spark, stored_lab).collect()
    assert_valid_packing(packed, dict(lengths.collect()), 8192, 131_072)


@pytest.mark.parametrize("rows", [[], [(1, 0)]])
def test_corpus_without_tokens_has_no_batches(spark, rows):
    assert [
        row.batch_id
        for row in pack_batches(create_dataframe(spark, rows, SCHEMA)).collect()
    ] == [None] * len(rows)


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_batches(
            create_dataframe(spark, [], SCHEMA), max_length=16, token_budget=15
        )
