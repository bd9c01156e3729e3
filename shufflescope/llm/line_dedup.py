"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Each line is treated as a set of words, ignoring case and punctuation; words and sets are identified by 64-bit
hashes. Lines are ordered by ``doc_id`` and then by line number. A line is removed if its Jaccard similarity with any
earlier line, removed or not, meets the threshold. Lines without words are always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shufflescope.llm.chunks import small_arrow_batches
from shufflescope.llm.line_join import LineJoin
from shufflescope.llm.line_sets import LINE_STATS_SCHEMA, census_rows
from shufflescope.llm.sketches import HashCounts
from shufflescope.llm.tables import (
    select_document_texts,
    temp_column_name,
    text_or_empty,
)
from shufflescope.operators.batches import map_batches
from shufflescope.workspace import materialize, release_materialized

DEFAULT_JOIN = LineJoin()


def remove_repeated_lines(docs: DataFrame, join: LineJoin = DEFAULT_JOIN) -> DataFrame:
    """Remove duplicate lines from each document's ``text`` and add three columns.

    - ``removed_lines``: the original zero-based numbers of the removed lines.
    - ``near_copies``: how many of them were near duplicates, whose word set matched no earlier line exactly.
    - ``emptied``: whether the text had words and has none left.

    Input columns with these names are overwritten, and all others are preserved. Null and empty texts are unchanged,
    and long texts and lines are not truncated. Duplicate rows are cleaned identically and are not deduplicated
    against each other. Rows with a null id are dropped.
    """
    temp_col = temp_column_name()
    with small_arrow_batches(docs.sparkSession):
        removals = _find_lines_to_remove(select_document_texts(docs), join).select(
            struct("*").alias(temp_col)
        )
    removal = col(temp_col)
    is_same_text = (col("doc_id") == removal["doc_id"]) & (
        xxhash64(text_or_empty()) == removal["version"]
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .join(removals, is_same_text, "left")
        .withColumns(
            {
                "text": when(removal.isNull(), col("text")).otherwise(
                    _drop_lines(col("text"), removal["lines"])
                ),
                "removed_lines": coalesce(removal["lines"], array().cast("array<int>")),
                "near_copies": coalesce(removal["near_copies"], lit(0)),
                "emptied": coalesce(removal["emptied"], lit(False)),
            }
        )
        .drop(temp_col)
    )


def _find_lines_to_remove(texts: DataFrame, join: LineJoin) -> DataFrame:
    """Return one row per text with lines to remove. ``version`` distinguishes different texts that share an id."""
    stats = materialize(
        map_batches(
            texts.withColumn("version", xxhash64("text")),
            census_rows,
            LINE_STATS_SCHEMA,
        )
    )
    lines = stats.dropna(subset="digest")
    count_pages = stats.select("page", "counts").dropna()
    near_duplicates = join.later_matches(texts, HashCounts.of(count_pages))
    position = struct("doc_id", "line_no")
    # Materialize so that adaptive query execution can split partitions skewed by a hot digest in the join below.
    duplicate_digests = materialize(
        lines.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("copies"))
        .join(near_duplicates.withColumn("is_similar", lit(True)), "digest", "left")
        .filter((col("copies") > 1) | col("is_similar"))
    )
    is_exact_duplicate = position != col("first")
    line_numbers = collect_set("line_no")
    removals = materialize(
        lines.join(duplicate_digests, "digest")
        .filter(is_exact_duplicate | col("is_similar"))
        .groupBy("doc_id", "version")
        .agg(
            sort_array(line_numbers).alias("lines"),
            size(collect_set(when(~is_exact_duplicate, col("line_no")))).alias(
                "near_copies"
            ),
            (size(line_numbers) == F.max("worded_lines")).alias("emptied"),
        )
    )
    release_materialized(stats, near_duplicates, duplicate_digests)
    return removals


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Passing the lines as a lambda's argument splits the text once, not once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
