"""A weakly supervised document quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and a label model estimates their accuracies from the votes across the
corpus. Its posteriors are the soft labels for a logistic regression on hashed features, which scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from shufflescope.llm.chunks import (
    map_text_chunks,
    iter_text_chunks,
    text_metric_column,
)
from shufflescope.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from shufflescope.llm.regression import TrainingSet, logistic
from shufflescope.llm.tables import text_or_empty
from shufflescope.llm.text_signals import FEATURE_BITS, TextSignals
from shufflescope.operators.batches import Batches, Columns, map_batches

# With three possible votes per labeller, at most 3**12 = 531,441 vote patterns are collected to the driver.
MAX_LABELLERS = 12

_DOCUMENTS_PER_TASK = 4000
_ENTRIES_PER_SHARD = 3_000_000


class Labeller(NamedTuple):
    """A labelling function that thresholds a text ratio.

    Votes good at or below ``good_up_to`` and junk at or above ``junk_from``. Abstains between the thresholds and
    on texts with fewer than ``min_words`` words.
    """

    ratio: str
    good_up_to: float
    junk_from: float
    min_words: int = 5


LABELLERS = (
    Labeller("symbol_bytes", 0.02, 0.06),
    Labeller("mark_bytes", 0.07, 0.2, min_words=10),
    Labeller("capital_bytes", 0.15, 0.4),
    Labeller("letterless_words", 0.1, 0.25),
    Labeller("shouted_words", 0.1, 0.4),
    Labeller("words_with_mark_runs", 0.05, 0.25),
    Labeller("irregular_words", 0.1, 0.3),
    Labeller("stuttered_words", 0.05, 0.3, min_words=10),
    Labeller("commonest_word", 0.12, 0.3, min_words=15),
    Labeller("repeated_trigrams", 0.2, 0.45, min_words=10),
    Labeller("vocabulary_deficit", 0.15, 0.3, min_words=10),
)


@dataclass(frozen=True)
class QualityModel:
    """A trained quality scorer and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good, or 0 for texts with no words."""
        signals = TextSignals(texts)
        row_idx, feature_idx, values = signals.features()
        log_odds = np.bincount(row_idx, self.weights[feature_idx] * values, len(texts))
        return np.where(signals.n_words > 0, logistic(log_odds), 0.0)

    def score_column(self, spark: SparkSession) -> Column:
        """Return an expression that scores the ``text`` column. The fixed-size model is serialized with the UDF."""
        return text_metric_column(spark, self.scores, "DOUBLE")


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 20_000,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on at most ``sample_size``, sampled by a hash of id and text.

    Texts with no words are ignored. Duplicate rows and rows with a null id are counted. If there is no training
    data, the model scores every non-blank text 0.5.
    """
    if not 1 <= len(labellers) <= MAX_LABELLERS or sample_size < 1:
        raise ValueError(
            f"Training takes 1 to {MAX_LABELLERS} labellers and a sample of at least one document."
        )
    texts = docs.select(
        text_or_empty().alias("text"), xxhash64("doc_id", "text").alias("lot")
    )
    vote_patterns = (
        map_text_chunks(
            texts.select("text"),
            partial(_count_votes, labellers),
            "votes ARRAY<TINYINT>, texts BIGINT",
        )
        .groupBy("votes")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    votes = (
        pc.list_flatten(vote_patterns["votes"]).to_numpy().reshape(-1, len(labellers))
    )
    counts = vote_patterns["texts"].to_numpy()
    label_model = LabelModel.fit(votes, counts)
    n_texts = max(int(counts.sum()), 1)
    limit = min(sample_size, n_texts)
    return QualityModel(
        label_model,
        _fit_scorer(
            _sample_texts(texts, limit / n_texts), limit, labellers, label_model
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``quality_score`` and ``keep``, which is true when the score is at least ``threshold``.

    Each row is scored on its full text, without a shuffle. Null, empty and blank texts score 0.
    """
    scored = docs.withColumn("quality_score", model.score_column(docs.sparkSession))
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` would mark as ``keep``, leaving the columns unchanged."""
    return docs.filter(model.score_column(docs.sparkSession) >= threshold)


def cast_votes(signals: TextSignals, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    columns = []
    for name, good_threshold, junk_threshold, min_words in labellers:
        ratio = signals.ratios[name]
        conditions = [
            signals.n_words < min_words,
            ratio >= junk_threshold,
            ratio <= good_threshold,
        ]
        columns.append(np.select(conditions, [ABSTAIN, JUNK, GOOD], ABSTAIN))
    return np.stack(columns, axis=1).astype(np.int8)


def _count_votes(labellers: Sequence[Labeller], chunk: pa.RecordBatch) -> Columns:
    signals = TextSignals(chunk["text"])
    votes, counts = np.unique(
        cast_votes(signals, labellers)[signals.n_words > 0], axis=0, return_counts=True
    )
    return {"votes": votes.tolist(), "texts": counts}


def _sample_texts(texts: DataFrame, fraction: float) -> DataFrame:
    """Sample approximately ``fraction`` of the texts by their ``lot`` hash, and deduplicate on that hash."""
    return texts.filter(
        shiftrightunsigned("lot", 11) < fraction * 2**53
    ).dropDuplicates(["lot"])


def _fit_scorer(
    sample: DataFrame,
    limit: int,
    labellers: Sequence[Labeller],
    label_model: LabelModel,
) -> np.ndarray:
    """Fit one regression per random shard, on up to ``limit`` texts in total, and average them by shard size."""
    n_partitions = -(-limit // _DOCUMENTS_PER_TASK)
    shards = (
        sample.repartition(n_partitions, "lot")
        .sortWithinPartitions("lot")
        .select("text")
    )
    fit_partition = partial(_fit_shards, labellers, label_model, limit // n_partitions)
    shard_models = map_batches(
        shards, fit_partition, "texts BIGINT, weights ARRAY<DOUBLE>"
    ).toArrow()
    shard_sizes = shard_models["texts"].to_numpy()
    weights = pc.list_flatten(shard_models["weights"]).to_numpy()
    return (
        shard_sizes @ weights.reshape(-1, 1 << FEATURE_BITS) / max(shard_sizes.sum(), 1)
    )


def _fit_shards(
    labellers: Sequence[Labeller], label_model: LabelModel, room: int, batches: Batches
) -> Iterator[Columns]:
    examples = TrainingSet(FEATURE_BITS)
    for chunk in iter_text_chunks(batches):
        non_blank_texts = chunk["text"].filter(
            pc.match_substring_regex(chunk["text"], r"[^ \t-\r]")
        )[:room]
        signals = TextSignals(non_blank_texts)
        room = room - len(non_blank_texts)
        examples.add(
            *signals.features(), label_model.posterior(cast_votes(signals, labellers))
        )
        if examples.entries >= _ENTRIES_PER_SHARD:
            yield {"texts": [examples.count], "weights": [examples.fit()]}
            examples = TrainingSet(FEATURE_BITS)
    if examples.count:
        yield {"texts": [examples.count], "weights": [examples.fit()]}
