"""Corpus token statistics computed from an exact histogram of document token counts.

Texts are tokenized once. Since ``d`` distinct lengths require at least ``d * (d - 1) / 2`` tokens, the histogram
is tiny relative to the corpus. Totals, quantiles and truncation statistics are all derived from its suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from shufflescope.llm.tokenizer import token_count
from shufflescope.operators.ordered import with_running_sum
from shufflescope.workspace import materialize


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``; 0 if it is null or empty."""
    return docs.withColumn("n_tokens", token_count(docs.sparkSession, vocabulary))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return the ``(n_tokens, documents)`` histogram, including duplicate rows and rows with a null id."""
    return (
        with_token_counts(docs.select("text"), vocabulary)
        .groupBy("n_tokens")
        .agg(count("*").alias("documents"))
    )


def length_profile(histogram: DataFrame) -> DataFrame:
    """Return one row per histogram length, with truncation statistics for a context limit of that many tokens.

    - ``longer_documents``, ``longer_tokens``: the number of documents exceeding the length, and their total tokens.
    - ``truncated_tokens``: the corpus total if each document is truncated to the length. Up to the next length it
      grows by ``longer_documents`` per token, so the total for any context limit can be derived.
    - ``quantile``: the fraction of documents at or below the length.
    - ``total_documents``, ``total_tokens``: corpus totals, identical in all rows.

    An empty corpus produces no rows.
    """
    histogram = materialize(
        histogram.select(
            "n_tokens", "documents", (-col("n_tokens")).alias("longest_first")
        )
    )
    tokens = col("n_tokens") * col("documents")
    totals = histogram.agg(F.sum("documents"), F.sum(tokens)).first()
    total_documents, total_tokens = (lit(total).cast("long") for total in totals)

    suffix_sums = with_running_sum(
        histogram, [], ["longest_first"], col("documents"), "documents_from_here"
    )
    suffix_sums = with_running_sum(
        suffix_sums, [], ["longest_first"], tokens, "tokens_from_here"
    )
    profile = suffix_sums.select(
        "n_tokens",
        "documents",
        (col("documents_from_here") - col("documents")).alias("longer_documents"),
        (col("tokens_from_here") - tokens).alias("longer_tokens"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )
    return profile.withColumns(
        {
            "truncated_tokens": _truncated_token_total(col("n_tokens")),
            "quantile": _documents_within_length() / col("total_documents"),
        }
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``(context_limit, truncated_tokens, lost_tokens, cut_documents)`` per limit from a length profile."""
    if any(limit < 0 for limit in limits):
        raise ValueError("A context limit cannot be negative.")
    limit = col("context_limit")
    # The longest length within a limit has the smallest suffix sums. If none fits, fall back to the corpus totals.
    within_limit = col("n_tokens") <= limit
    suffix_sums = (
        profile.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.min(
                when(within_limit, col("longer_documents")).otherwise(
                    col("total_documents")
                )
            ).alias("longer_documents"),
            F.min(
                when(within_limit, col("longer_tokens")).otherwise(col("total_tokens"))
            ).alias("longer_tokens"),
        )
    )
    return suffix_sums.select(
        limit,
        _truncated_token_total(limit).alias("truncated_tokens"),
        (col("total_tokens") - _truncated_token_total(limit)).alias("lost_tokens"),
        col("longer_documents").alias("cut_documents"),
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return quantiles as ``(share, n_tokens)``: the smallest length covering at least that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("A share lies between 0 and 1.")
    decimal_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(16, 15)>"
    )
    return (
        profile.withColumn("share", explode(decimal_probabilities))
        .filter(_documents_within_length() >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _documents_within_length() -> Column:
    return col("total_documents") - col("longer_documents")


def _truncated_token_total(limit: Column) -> Column:
    return col("total_tokens") - col("longer_tokens") + limit * col("longer_documents")
