"""Tests for the label model on known accuracies and for the quality scorer on held-out documents and labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shufflescope.llm import quality, queries
from shufflescope.llm.label_model import GOOD, JUNK, LabelModel
from tests.llm.corpora import documents, generate_text
from tests.support.labs import read_table_rows

# Synthetic corruptions that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(words[:3] * 30),
)


def generate_labelled_texts(seeds, junk_share=0.2):
    rng = random.Random(seeds[0])
    for seed in seeds:
        text = generate_text(seed, rng.randint(30, 300))
        is_good = rng.random() >= junk_share
        yield seed, (
            text if is_good else rng.choice(TEXT_CORRUPTIONS)(text.split())
        ), is_good


@pytest.fixture(scope="module")
def model(spark):
    rows = [row[:2] for row in generate_labelled_texts(range(600))]
    edge_case_rows = [
        (None, generate_text(1)),
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        *rows[:5],
    ]
    return quality.train_quality_model(
        documents(spark, rows + edge_case_rows), sample_size=400
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.7, 0.65, 0.6])
    accuracy_on_junk = np.array([0.9, 0.8, 0.6, 0.7, 0.55])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_good == is_correct, GOOD, JUNK) * (
        rng.random(is_correct.shape) < 0.8
    )

    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.03)
    accuracy, majority_accuracy = (
        np.mean(predicted == is_good.ravel())
        for predicted in (label_model.posterior(votes) > 0.5, votes.sum(1) >= 0)
    )
    assert accuracy > majority_accuracy + 0.05


def test_query_agrees_with_manual_labels(spark, stored_lab):
    keep_by_id = {
        row.doc_id: row.keep
        for row in queries.weak_label_quality(spark, stored_lab).collect()
    }
    assert len(keep_by_id) == len(read_table_rows(stored_lab, "documents"))
    junk_keep_flags, good_keep_flags = (
        [
            keep_by_id[row[0]]
            for row in read_table_rows(stored_lab, "labels")
            if row[1] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(good_keep_flags) >= 0.99 and np.mean(junk_keep_flags) <= 0.1


def test_filters_unseen_documents_and_preserves_columns(spark, model):
    rows = list(generate_labelled_texts(range(1000, 1200)))
    docs = documents(spark, [row[:2] for row in rows])
    filtered = quality.drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [
        doc_id for doc_id, _, is_good in rows if is_good
    ]


def test_scores_every_edge_case_row(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4, 2000) * 3 + generate_text(5, 100_000)),
        (None, generate_text(6)),
    ]
    scored = quality.score_quality(
        documents(spark, [*rows, (5, generate_text(7)), (5, generate_text(7))]), model
    )
    actual = scored.select("doc_id", "quality_score", "keep").collect()
    assert [(row.doc_id, row.quality_score) for row in actual if not row.keep] == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert [row.doc_id for row in actual if row.keep] == [4, None, 5, 5]


def test_training_respects_per_task_text_limit(model):
    batches = [
        pa.record_batch({"text": ["", generate_text(seed), generate_text(seed + 1)]})
        for seed in range(0, 8, 2)
    ]
    assert [
        shard["texts"]
        for shard in quality._fit_shards(
            quality.LABELLERS, model.label_model, 3, batches
        )
    ] == [[3]]


def test_clean_corpus_keeps_all_documents(spark):
    docs = documents(
        spark,
        [row[:2] for row in generate_labelled_texts(range(100), junk_share=0)]
        + [(-1, "Yes.")],
    )
    assert (
        quality.drop_low_quality(docs, quality.train_quality_model(docs)).count() == 101
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_model_without_training_data_returns_neutral_score(spark, rows):
    untrained_model = quality.train_quality_model(documents(spark, rows))
    assert quality.drop_low_quality(documents(spark, rows), untrained_model).isEmpty()
    assert (
        quality.score_quality(documents(spark, [(1, "word")]), untrained_model)
        .first()
        .quality_score
        == 0.5
    )
