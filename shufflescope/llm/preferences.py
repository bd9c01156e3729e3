"""Format preference pairs for training as a shared prompt and two completions with loss masks.

Uses only built-in Spark expressions. Pairs that fit in one row are shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shufflescope.operators.ordered import with_row_number
from shufflescope.workspace import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, message: Column) -> Column:
        """Return the message's role header, which is always excluded from the loss."""
        return concat(lit(self.opening), message["role"], lit(self.separator))

    def body(self, message: Column) -> Column:
        """Return the message text followed by the closing delimiter."""
        return concat(message["text"], lit(self.closing))

    def render(self, messages: Column) -> Column:
        """Render an array of ``(role, text)`` messages as a single string."""
        return array_join(
            transform(
                messages, lambda turn: concat(self.header(turn), self.body(turn))
            ),
            "",
        )

    def mask(self, messages: Column) -> Column:
        """Return the loss mask: the spans of ``render(messages)`` covering the ``trained_role`` message bodies."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            start = acc["length"] + length(self.header(message))
            end = start + length(self.body(message))
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(
                message["role"] == self.trained_role, extended_spans
            ).otherwise(acc["spans"])
            return struct(end.alias("length"), spans.alias("spans"))

        initial = struct(
            lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans")
        )
        return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])


CHATML = ChatTemplate()


def format_preferences(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_row: int = 1024
) -> DataFrame:
    """Aggregate 'chosen' and 'rejected' turns ``(pair_id, side, turn, role, text)`` into one row per pair.

    - ``prompt``: the common prefix, i.e. the first ``prompt_turns`` turns whose role and text match on both sides.
    - ``chosen``, ``rejected``: the remaining turns of each side. Prompt plus completion is the full conversation.
    - ``chosen_mask``, ``rejected_mask``: the ``(start, end)`` spans of the completion that contribute to the loss,
      as zero-based, end-exclusive character offsets.
    - ``trainable``: whether both completions in the row have a non-empty loss mask.
    - ``part``: normally 0. A side with more than ``turns_per_row`` turns continues in consecutive parts 1, 2 and
      so on, so that no row or task has to hold an arbitrarily long conversation.

    Identical sides produce empty completions, and a missing side is treated as an empty conversation. Turns are
    ordered by number, nulls last, with ties broken by role and text. Duplicate rows are removed. A null text
    becomes an empty string, and a null role becomes 'unknown'. Rows with a null ``pair_id`` or an invalid ``side``
    are dropped, and extra columns are ignored.
    """
    if turns_per_row < 1:
        raise ValueError("A row must hold at least one turn.")
    turns = turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    prompt_turns = col("prompt_turns")
    pairs = _split_conversations(turns, turns_per_row).select(
        "pair_id",
        "part",
        prompt_turns,
        template.render(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *(F.slice(side, prompt_turns + 1, size(side)).alias(side) for side in SIDES),
    )
    formatted = pairs.withColumns(
        {side: template.render(col(side)) for side in SIDES}
        | {f"{side}_mask": template.mask(col(side)) for side in SIDES}
    )
    return formatted.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _split_conversations(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Return ``(pair_id, part, chosen, rejected, prompt_turns)`` with at most ``turns_per_row`` turns per array."""
    max_side_turns = greatest(*(count_if(col("side") == side) for side in SIDES))
    turn_counts = turns.groupBy("pair_id").agg(max_side_turns.alias("turns"))
    long_pairs = materialize(
        turn_counts.filter(col("turns") > turns_per_row).select("pair_id")
    )
    default_part = lit(0).cast("long")
    if long_pairs.isEmpty():
        return _aggregate_turns(turns, default_part)

    long_pair_turns = turns.join(long_pairs, "pair_id", "semi").distinct()
    numbered = with_row_number(
        long_pair_turns, ["pair_id", "side"], _TURN_ORDER, "place"
    )
    parts = materialize(
        _aggregate_turns(numbered, expr(f"(place - 1) div {turns_per_row}"))
    )
    mismatched_parts = parts.filter(col("chosen") != col("rejected"))
    first_mismatches = materialize(
        mismatched_parts.groupBy("pair_id").agg(F.min("part").alias("fork"))
    )
    prompt_turns = when(col("part") > col("fork"), 0).otherwise(col("prompt_turns"))
    long_parts = (
        parts.join(first_mismatches, "pair_id", "left")
        .withColumn("prompt_turns", prompt_turns)
        .drop("fork")
    )
    return _aggregate_turns(
        turns.join(long_pairs, "pair_id", "anti"), default_part
    ).unionByName(long_parts)


def _aggregate_turns(turns: DataFrame, part: Column) -> DataFrame:
    def collect_messages(side: str) -> Column:
        ordered = sort_array(
            collect_set(when(col("side") == side, struct(*_TURN_ORDER)))
        )
        return transform(
            ordered, lambda turn: turn.dropFields("unnumbered", "turn")
        ).alias(side)

    turn_matches = zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_mismatch = array_position(array_append(turn_matches, False), False)
    aggregated = turns.groupBy("pair_id", part.alias("part")).agg(
        *map(collect_messages, SIDES)
    )
    return aggregated.withColumn("prompt_turns", (first_mismatch - 1).cast("int"))
