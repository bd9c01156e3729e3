"""Test spaced-seed matching against a brute-force comparison of every alignment."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from shufflescope.llm import queries
from shufflescope.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from shufflescope.sources.literals import create_dataframe
from tests.llm.corpora import (
    documents,
    generate_words,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.labs import read_table_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "item_id BIGINT, text STRING")
    )


def spans_by_brute_force(docs, items, family=SeedFamily()):
    """Return ``{doc_id: (first_word, last_word)}`` by checking every window around every matching word pair."""
    inverted_index = defaultdict(list)
    for item_index, words in enumerate(plain_words(text) for _, text in items):
        for item_pos, word in enumerate(
            words * (len(words) >= min(map(len, family.masks)))
        ):
            inverted_index[word].append(
                (
                    item_index,
                    min(len(words), family.window - family.substitutions),
                    item_pos,
                )
            )
    spans = {}
    for doc_id, text in docs:
        alignments, endpoints = defaultdict(list), []
        for doc_pos, word in enumerate(plain_words(text)):
            for item_index, min_matches, item_pos in inverted_index.get(word, ()):
                alignments[item_index, min_matches, doc_pos - item_pos].append(doc_pos)
        for (_, min_matches, _), match_positions in alignments.items():
            for first, last in zip(match_positions, match_positions[min_matches - 1 :]):
                endpoints += [first, last] * (last - first < family.window)
        if endpoints:
            spans[doc_id] = min(endpoints), max(endpoints)
    return spans


def collect_spans(report):
    return {
        row.doc_id: (row.first_word, row.last_word)
        for row in report.filter("contaminated").collect()
    }


def test_detects_overlaps_with_two_substitutions_but_not_three(spark):
    item = generate_words(random.Random(1), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join("other" if pos in subs else word for pos, word in enumerate(item))
        for subs in substitutions
    )
    docs = documents(
        spark,
        [(doc_id, f"Before it: {text.upper()}.") for doc_id, text in enumerate(texts)],
    )
    overlaps = find_benchmark_overlaps(
        docs, benchmark(spark, [(7, ", ".join(item))])
    ).collect()
    assert sorted(row[:2] for row in overlaps) == [
        (i, 7) for i, subs in enumerate(substitutions) if len(subs) == 2
    ]


@pytest.mark.parametrize(
    "family", [SeedFamily(), SeedFamily(window=8, substitutions=1, masks=("##-##",))]
)
def test_overlaps_match_brute_force(spark, family):
    rng = random.Random(2)
    vocabulary = generate_words(rng, 6)
    items = [rng.choices(vocabulary, k=length) for length in [*range(4, 16), 30, 60]]
    docs = []
    for doc_id in range(400):
        substitution_rate, item = rng.choice([0, 0.1, 0.3]), rng.choice(items)
        passage = [
            rng.choice(vocabulary) if rng.random() < substitution_rate else word
            for word in item
        ]
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 1, 20])) for _ in range(2)
        )
        docs.append(
            (doc_id, " ".join(prefix + passage[rng.choice([0, 0, 2]) :] + suffix))
        )
    items = list(enumerate(map(" ".join, items)))
    expected = spans_by_brute_force(docs, items, family)
    assert 50 < len(expected) < 350
    assert (
        collect_spans(
            contamination_report(
                documents(spark, docs), benchmark(spark, items), family
            )
        )
        == expected
    )


def test_benchmark_contamination_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = [row[:2] for row in read_table_rows(data_dir, "documents")]
    report = queries.benchmark_contamination(spark, data_dir)
    expected = spans_by_brute_force(docs, read_table_rows(data_dir, "benchmark"))
    assert (
        expected and collect_spans(report) == expected and report.count() == len(docs)
    )


def test_handles_edge_case_rows(spark):
    words = generate_text(1, 20).split()
    null_id_item = generate_text(2, 20)
    item = " ".join(words)
    items = benchmark(
        spark,
        [
            (4, item),
            (3, item),
            (3, item),
            (None, null_id_item),
            (5, None),
            (6, ""),
            (7, "Too short"),
        ],
    )
    partial_matches = [(1, " ".join(words[:10])), (2, " ".join(words[10:]))]
    clean_rows = [
        *partial_matches,
        (3, None),
        (4, ""),
        (5, "Too short"),
        (5, "Too short"),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (6, "filler " * 400_000 + item),
            (7, null_id_item),
            (7, null_id_item),
            (None, item),
        ],
    )

    assert sorted(find_benchmark_overlaps(docs, items).collect()) == [
        (6, 3, 400_000, 400_019),
        (7, None, 0, 19),
    ]
    clean_df = drop_contaminated(docs, items)
    assert (
        clean_df.columns == docs.columns
        and sorted(row[:2] for row in clean_df.collect()) == clean_rows
    )


def test_handles_empty_tables(spark):
    assert contamination_report(
        documents(spark, []), benchmark(spark, [(1, generate_text(1))])
    ).isEmpty()
    report = contamination_report(
        documents(spark, [(1, generate_text(1))]), benchmark(spark, [])
    )
    assert report.collect() == [(1, False, 0, None, None)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask"):
        SeedFamily(masks=("#######",))
