"""Test the containment join against a brute-force comparison of blocks and templates, using synthetic documents."""

import random
import re
from fractions import Fraction
from itertools import pairwise, product

import pytest

from shufflescope.llm import queries
from shufflescope.llm.license_templates import PHRASES, TEMPLATES, Template
from shufflescope.llm.licenses import scan_licenses
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_words,
    generate_text,
    write_corpus,
)
from tests.support.labs import read_table_rows


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def matches_by_brute_force(text, templates, threshold, block_words):
    words, stride = tokenize(text), block_words // 2
    for start in range(0, max(len(words) - stride, 1), stride):
        block_bigrams = set(pairwise(words[start : start + block_words]))
        for index, template in enumerate(templates):
            template_bigrams = set(pairwise(tokenize(template.text)))
            if Fraction(
                len(template_bigrams & block_bigrams), len(template_bigrams)
            ) >= Fraction(str(threshold)):
                yield start, index, template.label, len(
                    template_bigrams & block_bigrams
                ) / len(template_bigrams)


def expected_phrase_summary(doc_id, text):
    words = tokenize(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (pos, label)
        for phrase, label in phrases
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_scan_licenses_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    vocabulary = generate_words(rng, 4)

    def sample_text(length):
        return " ".join(rng.choices(vocabulary, weights=[5, 3, 1, 1], k=length))

    templates = [
        Template(f"label-{index}", "family", sample_text(rng.randint(2, 8)))
        for index in range(12)
    ]
    docs = [(doc_id, sample_text(rng.randint(0, 50))) for doc_id in range(150)]
    result = scan_licenses(
        documents(spark, docs), templates, threshold=threshold, block_words=16
    ).collect()
    assert any(row.matches for row in result)
    assert {row.doc_id: [match[:4] for match in row.matches] for row in result} == {
        doc_id: list(matches_by_brute_force(text, templates, threshold, 16))
        for doc_id, text in docs
    }


def test_block_size_scales_with_template_length(spark):
    rng = random.Random(5)
    block_size_by_length = {8: 128, 64: 128, 65: 256, 300: 1024, 6000: 16_384}
    licenses = [generate_words(rng, length) for length in block_size_by_length]
    templates = [
        Template(f"label-{len(words)}", "family", " ".join(words)) for words in licenses
    ]
    texts = []
    for words, substitution_rate in product(licenses, [0, 0.05, 0.1, 0.3]):
        passage = [
            "changed" if rng.random() < substitution_rate else word for word in words
        ]
        texts.append(
            " ".join(
                generate_words(rng, rng.randint(0, 3 * len(words)))
                + passage
                + licenses[0]
            )
        )
    scattered_bigrams = " ".join(
        f"{first} {second} {'filler ' * 100}" for first, second in pairwise(licenses[0])
    )

    def get_expected_matches(text):
        return sorted(
            (start, index, label, containment)
            for index, (template, block_size) in enumerate(
                zip(templates, block_size_by_length.values())
            )
            for start, _, label, containment in matches_by_brute_force(
                text, [template], 0.8, block_size
            )
        )

    result = sorted(
        scan_licenses(
            documents(spark, list(enumerate([*texts, scattered_bigrams]))), templates
        ).collect()
    )
    assert [[match[:4] for match in row.matches] for row in result] == [
        *map(get_expected_matches, texts),
        [],
    ]
    assert {match.label for row in result for match in row.matches} == {
        template.label for template in templates
    }


def test_closest_match_is_correct_license_at_any_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(100, 130)]
    texts = [
        f"{'word ' * offset}{template.text} {'word ' * 70}"
        for template, offset in cases
    ]
    result = sorted(scan_licenses(documents(spark, list(enumerate(texts)))).collect())
    assert [
        {match.label for match in row.matches if match.closest} for row in result
    ] == [{t.label} for t, _ in cases]


def test_license_findings_phrase_counts_match_python_reference(spark, stored_lab):
    result = sorted(queries.license_findings(spark, stored_lab).collect())
    expected = sorted(
        expected_phrase_summary(*row[:2])
        for row in read_table_rows(stored_lab, "documents")
    )
    assert [row[:6] for row in result] == expected
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result) and any(
        row.labels != row.base_labels for row in result
    )


def test_license_findings_handles_reworded_and_edge_case_texts(spark, tmp_path):
    reworded = """/* Permission is hereby granted, free of charge, to anybody obtaining a copy
     * of this software and associated documentation files (the "Software"), to deal
     * in the Software without restriction */"""
    texts = [
        None,
        "",
        "ends in MIT",
        "License; CC_BY cc\nby émit license",
        reworded,
        generate_text(1),
    ]
    texts.append("x " * 700_000 + "Licensed under CC BY-NC 4.0.")
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
    result = sorted(queries.license_findings(spark, data_dir).collect())
    assert [row[:6] for row in result] == [
        expected_phrase_summary(*row) for row in enumerate(texts)
    ]
    assert [row.labels for row in result] == [
        "",
        "",
        "",
        "cc-by",
        "mit",
        "",
        "cc-by,cc-by-nc",
    ]
    assert [row.score for row in result] == [
        0,
        0,
        0,
        0,
        pytest.approx(0.89, abs=0.01),
        0,
        1,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    docs = documents(
        spark, [(1, "MIT license"), (1, "MIT license"), (None, "MIT license")]
    )
    assert scan_licenses(docs).collect() == [(1, 2, [(0, "mit")], [])] * 2
    assert (
        scan_licenses(docs, templates=[], phrases={}).collect() == [(1, 2, [], [])] * 2
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_too_long_for_block_size(spark):
    with pytest.raises(ValueError, match="block"):
        scan_licenses(documents(spark, []), block_words=16)
