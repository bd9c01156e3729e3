"""Tests for SimHash and its Golay code keys against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shufflescope.llm import golay, queries, simhash
from shufflescope.session import MAX_GROUP_ROWS_CONF, session_settings
from shufflescope.sources.literals import create_dataframe
from tests.llm.corpora import ascii_lower, documents, generate_text
from tests.support.labs import read_table_rows


def fingerprint_in_python(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components_by_brute_force(fingerprints, max_distance=4):
    """Map each doc_id to the smallest doc_id in its connected component, given ``{doc_id: unsigned fingerprint}``."""
    values = np.array(list(fingerprints.values()), np.uint64)
    labels = np.array(list(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return dict(zip(fingerprints, labels.tolist()))


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def test_words_within_two_bits_share_a_codeword():
    # The code is linear, so testing one representative of each of the 2,048 cosets covers all words.
    words = np.arange(2048) | 0b101 << 14
    indices, codewords = golay.find_nearby_codewords(words)
    assert sorted(set(np.bincount(indices))) == [1, 6] and codewords.max() < 4096
    for bits in [*combinations(range(23), 1), *combinations(range(23), 2)]:
        other_indices, other_codewords = golay.find_nearby_codewords(
            flip_bits(words, bits)
        )
        assert (
            len(
                set(
                    np.intersect1d(
                        indices << 12 | codewords, other_indices << 12 | other_codewords
                    )
                    >> 12
                )
            )
            == 2048
        )


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**63), 2**63 - 1, 10_000)
    error_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (4, len(fingerprints)), np.uint64)
    )
    (indices, keys), (_, other_keys) = map(
        simhash.fuzzy_keys, (fingerprints, fingerprints ^ error_masks.view(np.int64))
    )
    assert len(set(indices[np.isin(keys, other_keys)])) == len(fingerprints)


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_python_reference(width):
    texts = [
        "",
        " \n",
        "One",
        "a b",
        "A\tb\r\nC",
        "a b c d",
        "a b c d e",
        "É é\x00 \x85x y z q",
        "x y " * 9,
    ]
    texts += [generate_text(1), generate_text(2, 500) * 300, generate_text(3)]
    actual = simhash.compute_fingerprints(pa.array(texts), width).view(np.uint64)
    assert actual.tolist() == [fingerprint_in_python(text, width) for text in texts]


@pytest.mark.parametrize(("max_distance", "block_rows"), [(4, 1024), (4, 8), (2, 1024)])
def test_groups_match_brute_force(spark, max_distance, block_rows):
    rng = random.Random(2)
    fingerprints = [0]
    for _ in range(150):
        fingerprints.append(flip_bits(fingerprints[-1], rng.sample(range(64), 4)))
    for _ in range(400):
        fingerprints += [
            base := rng.getrandbits(64),
            flip_bits(base, rng.sample(range(64), rng.randint(0, 6))),
        ]
    # These fingerprints share their low bits, which creates hot keys even though few pairs are near duplicates.
    fingerprints += [flip_bits(base, rng.sample(range(43, 64), 10)) for _ in range(120)]
    fingerprints_by_id = dict(
        zip(rng.sample(range(-5, 5000), len(fingerprints)), fingerprints)
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_dataframe(
        spark,
        list(zip(fingerprints_by_id, signed)),
        "doc_id BIGINT, fingerprint BIGINT",
    )
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: "200"}):
        groups = dict(
            simhash.group_fingerprints(
                fingerprints_df, max_distance, block_rows
            ).collect()
        )
    assert dict(
        zip(fingerprints_by_id, map(groups.get, signed))
    ) == components_by_brute_force(fingerprints_by_id, max_distance)


def test_query_matches_brute_force(spark, stored_lab):
    fingerprints = {
        row[0]: fingerprint_in_python(row[1])
        for row in read_table_rows(stored_lab, "documents")
    }
    components = components_by_brute_force(fingerprints)
    assert sorted(queries.simhash_groups(spark, stored_lab).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text.replace("a", "A") + " end"),
        (9, None),
        (8, ""),
        (None, "x"),
    ]
    docs = documents(spark, [*rows, (7, generate_text(2)), (7, generate_text(2))])
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id, row.fingerprint) for row in deduplicated.collect()) == [
        (3, "extra"),
        (7, "extra"),
        (8, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_max_distance_beyond_key_guarantee(spark):
    with pytest.raises(ValueError, match="distance"):
        simhash.group_near_duplicates(documents(spark, []), max_distance=5)
