"""Tests for word splitting, hashing and the fixed-size sketches."""

import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from shufflescope.llm.decontamination import find_benchmark_overlaps
from shufflescope.llm.licenses import scan_licenses
from shufflescope.llm.line_dedup import remove_repeated_lines
from shufflescope.llm.line_sets import LINE_STATS_SCHEMA, census_rows
from shufflescope.llm.quality import score_quality, train_quality_model
from shufflescope.llm.sketches import HashCounts, BloomFilter
from shufflescope.llm.tables import select_document_texts
from shufflescope.llm.token_counts import with_token_counts
from shufflescope.llm.words import (
    ALPHANUMERIC_LOWER,
    NON_WHITESPACE_LOWER,
    normalized_words,
    split_words,
)
from shufflescope.operators.batches import map_batches
from tests.llm.corpora import ascii_lower, documents, plain_words, generate_text


def decode_words(words):
    decoded = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in pairwise(words.bounds)]


@settings(deadline=None)
@given(
    st.lists(st.text("aB9 \t\n\r\x00\x1c\x85_-.@[`{\x7fÉ字", max_size=12), max_size=5)
)
def test_split_words_matches_regex_for_each_alphabet(texts):
    patterns = {
        NON_WHITESPACE_LOWER: r"[^\x20\x09-\x0D]+",
        ALPHANUMERIC_LOWER: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for alphabet, pattern in patterns.items():
        actual = decode_words(
            split_words(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
        )
        assert actual == [re.findall(pattern, ascii_lower(text)) for text in texts]


def test_normalized_words_ignore_case_and_punctuation_of_any_script():
    texts = ["“École”—ÉCOLE… école №", "", "Привет, МИР!"]
    assert decode_words(normalized_words(pa.array(texts))) == [
        ["école"] * 3,
        [],
        ["привет", "мир"],
    ]


@settings(deadline=None)
@given(
    st.lists(st.text(max_size=12) | st.text("a É漢字𠀀のカ。", max_size=12), max_size=5)
)
def test_normalized_words_match_python_reference(texts):
    def normalize_character(character):
        if re.match(r"CJK \w+ IDEOGRAPH-", unicodedata.name(character, "")):
            return f" {character} "
        lower = (
            character.lower()
            if len(character.lower().encode()) == len(character.encode())
            else character
        )
        return lower if unicodedata.category(character)[0] in "LMN" else " "

    assert decode_words(normalized_words(pa.array(texts, pa.string()))) == [
        "".join(map(normalize_character, t)).split() for t in texts
    ]


def test_detects_duplicate_line_and_benchmark_overlap_despite_changed_ideograph(spark):
    # Synthetic benchmark question.
    question = "一列火车从北京出发每小时行驶八十公里请问它需要多久才能到达上海"
    unrelated = "今天的天气很好我们去公园散步吧"
    docs = documents(
        spark, [(1, question), (2, question.replace("八", "九")), (3, unrelated)]
    )
    deduplicated = remove_repeated_lines(docs).select("doc_id", "near_copies")
    assert sorted(deduplicated.collect()) == [(1, 0), (2, 1), (3, 0)]
    benchmark = spark.range(1).select(
        col("id").alias("item_id"), lit(question).alias("text")
    )
    overlaps = find_benchmark_overlaps(docs, benchmark)
    assert sorted(overlaps.collect()) == [
        (doc_id, 0, 0, len(question) - 1) for doc_id in (1, 2)
    ]


def test_operators_handle_invalid_utf8(spark):
    # Synthetic text containing invalid UTF-8 byte sequences.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "string(x'6F6E6520FFC320E282200A74776F20F0') AS text"
    )
    assert [row.n_words for row in scan_licenses(docs).collect()] == [5, 5]
    assert sorted(
        remove_repeated_lines(docs).select("doc_id", "emptied").collect()
    ) == [(0, False), (1, True)]
    assert with_token_counts(docs).filter("n_tokens > 4").count() == 2
    assert (
        score_quality(docs, train_quality_model(docs))
        .filter("quality_score > 0")
        .count()
        == 2
    )


def test_word_hash_depends_on_every_byte_and_ignores_adjacent_words():
    words = {
        "a" * prefix_length + char + "a" * suffix_length
        for prefix_length in range(40)
        for suffix_length in range(40)
        for char in "ab\x00"
    }
    standalone_hashes, hashes_with_next_word = (
        split_words(
            pa.array([w + suffix for w in words]), NON_WHITESPACE_LOWER
        ).hashes()
        for suffix in ("", " z")
    )
    assert len(set(standalone_hashes)) == len(words)
    assert np.array_equal(standalone_hashes, hashes_with_next_word[::2])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    matched_indices = BloomFilter.of(
        hashes.filter("id < 2000"), "hash"
    ).possible_members(hashes.toArrow()["hash"].to_numpy().view(np.uint64))
    assert (
        list(matched_indices[:2000]) == list(range(2000))
        and len(matched_indices) < 2020
    )


def test_hash_counts_aggregate_across_all_tasks(spark):
    texts = [generate_text(i % 7) for i in range(40)]
    versions = select_document_texts(
        documents(spark, list(enumerate(texts)))
    ).withColumn("version", xxhash64("text"))
    counts = HashCounts.of(
        map_batches(versions, census_rows, LINE_STATS_SCHEMA)
        .select("page", "counts")
        .dropna()
    )
    expected = Counter(
        word
        for text in texts
        for line in text.split("\n")
        for word in set(plain_words(line))
    )
    assert counts.slots.sum() == expected.total()
    assert (
        counts.at_most(normalized_words(pa.array(list(expected))).hashes())
        >= list(expected.values())
    ).all()
