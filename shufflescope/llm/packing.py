"""Build training batches from length buckets whose boundaries minimize padding.

Each sequence is padded to its bucket's upper boundary. Boundaries are computed by dynamic programming over the
corpus-wide length histogram, whose row count is bounded by the context length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from shufflescope.llm.arrays import sizes_to_bounds
from shufflescope.llm.chunks import map_text_chunks, small_arrow_batches
from shufflescope.llm.tables import select_document_texts
from shufflescope.llm.tokenizer import Encoder
from shufflescope.operators.batches import Columns
from shufflescope.session import get_max_group_rows
from shufflescope.workspace import materialize

_MIN_SLICE_BITS = 8
# "version" is a hash of the text, used to distinguish different texts that share a doc_id.
_TEXT_KEYS = ["doc_id", "version"]


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, **packing_options: int
) -> DataFrame:
    """Tokenize and pack documents, returning the :func:`pack_batches` rows with each sequence's ``input_ids``.

    ``packing_options`` are forwarded to :func:`pack_batches`. Concatenating a document's pieces gives its full
    token sequence; a null or empty text produces one row with no tokens. Duplicate rows are removed, distinct
    texts that share an id are all packed, rows with a null id are dropped, and extra columns are ignored.
    Raw text is smaller than its token ids, so the one large shuffle moves text, which is then tokenized again.
    """
    encoder = Encoder(docs.sparkSession, vocabulary)
    texts = select_document_texts(docs).withColumn("version", xxhash64("text"))
    lengths = map_text_chunks(
        texts,
        partial(_compute_lengths, encoder),
        "doc_id BIGINT, version BIGINT, n_tokens BIGINT",
    )
    with small_arrow_batches(docs.sparkSession):
        assignments = pack_batches(lengths, keys=_TEXT_KEYS, **packing_options)
    sequence_schema = assignments.drop("version").schema.toNullable()
    # The struct starts with doc_id and piece, so sorting puts a document's pieces in token order.
    pieces = sort_array(collect_list(struct(*sequence_schema.names))).alias("sequences")
    pieces_by_text = materialize(assignments.groupBy(_TEXT_KEYS).agg(pieces))
    joined = (
        texts.repartition(*_TEXT_KEYS)
        .dropDuplicates(_TEXT_KEYS)
        .join(pieces_by_text, _TEXT_KEYS)
    )
    schema = f"{sequence_schema.toDDL()}, input_ids ARRAY<INT>"
    return map_text_chunks(
        joined.select("text", "sequences"), partial(_encode_sequences, encoder), schema
    )


def pad_batches(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Collate :func:`pack_documents` output into one ``(batch_id, doc_ids, lengths, input_ids)`` row per batch.

    Arrays are in slot order, and sequences are right-padded to equal length. Row size is bounded by the token
    budget. Documents with no tokens are excluded.
    """
    padded = concat(
        "input_ids", array_repeat(lit(pad_id), col("padding").cast("int"))
    ).alias("input_ids")
    slots = sort_array(
        collect_list(struct("slot", "doc_id", "n_tokens", padded))
    ).alias("slots")
    batches = (
        sequences.filter(col("batch_id").isNotNull()).groupBy("batch_id").agg(slots)
    )
    return batches.selectExpr(
        "batch_id",
        "slots.doc_id AS doc_ids",
        "slots.n_tokens AS lengths",
        "slots.input_ids",
    )


def pack_batches(
    lengths: DataFrame,
    max_length: int = 8192,
    n_buckets: int = 16,
    token_budget: int = 131_072,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign ``(doc_id, n_tokens)`` documents to batches, returning one row per sequence.

    - ``doc_id``, ``piece``, ``token_start``, ``n_tokens``: the sequence. Documents longer than ``max_length`` are
      split into consecutive pieces, so nothing is truncated.
    - ``bucket``, ``padded_length``, ``padding``: the zero-based bucket, its boundary, and the pad token count.
    - ``batch_id``, ``slot``: the batch and the position within it, both zero-based. A batch holds as many padded
      sequences from one bucket as fit in ``token_budget``; only a bucket's last batch may hold fewer.

    Sequences within a bucket are ordered pseudo-randomly by ``seed``. The order, including tie-breaking, is
    independent of partitioning. A document with a null length or no tokens produces one row with a null bucket
    and batch. Duplicate rows are removed, rows with a null id are dropped, and extra columns are ignored. Use
    ``keys`` to identify documents by other columns.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "At least one bucket is needed, and a sequence of max_length must fit the token budget."
        )
    sequences = _split_into_sequences(lengths, keys, max_length)
    non_empty = sequences.filter(col("n_tokens") > 0)
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets)

    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_sizes = [
        sum(
            count
            for length, count in histogram.items()
            if lower_bound < length <= boundary
        )
        for lower_bound, boundary in zip([0, *boundaries], boundaries)
    ]
    batch_offsets = accumulate(
        (-(-size // batch_size) for size, batch_size in zip(bucket_sizes, batch_sizes)),
        initial=0,
    )
    boundary_array, batch_size_array, batch_offset_array = (
        lit(list(values)).cast("array<bigint>")
        for values in (boundaries, batch_sizes, batch_offsets)
    )

    bucketed = non_empty.withColumn(
        "bucket",
        F.size(F.filter(boundary_array, lambda bound: bound < col("n_tokens"))),
    )
    boundary = get(boundary_array, "bucket")
    batch_size = get(batch_size_array, "bucket")
    packed = _with_bucket_position(
        bucketed, keys, max(bucket_sizes, default=0), seed
    ).select(
        *sequences.columns,
        "bucket",
        boundary.alias("padded_length"),
        (boundary - col("n_tokens")).alias("padding"),
        (
            get(batch_offset_array, "bucket")
            + call_function("div", col("place"), batch_size)
        ).alias("batch_id"),
        (col("place") % batch_size).alias("slot"),
    )
    return packed.unionByName(
        sequences.filter(col("n_tokens") == 0), allowMissingColumns=True
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending boundaries that minimize padding for a ``{length: count}`` histogram."""
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    costs = [length * count for length, count in zip([0, *lengths], cum_counts)]
    splits_by_step = []
    for _ in range(n_buckets - 1):
        costs, splits = _bucket_dp_step(costs, lengths, cum_counts)
        splits_by_step.append(splits)

    ends = [len(lengths)]
    for splits in reversed(splits_by_step):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _bucket_dp_step(
    costs: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Extend the dynamic programming solution by one bucket, returning the new costs and split points.

    ``costs[i]`` is the minimum total padded size of the sequences with the first ``i`` lengths. Starting the last
    bucket at ``i`` costs ``costs[i] + boundary * (cum_counts[end] - cum_counts[i])``, a linear function of the
    boundary. Keeping only the lower envelope (convex hull trick) makes the step linear in the number of lengths.
    """

    def split_cost(split: int, end: int) -> int:
        return costs[split] + lengths[end - 1] * (cum_counts[end] - cum_counts[split])

    def is_dominated(left: int, middle: int, right: int) -> bool:
        delta = costs[middle] - costs[left]
        next_delta = costs[right] - costs[middle]
        return delta * (cum_counts[right] - cum_counts[middle]) >= next_delta * (
            cum_counts[middle] - cum_counts[left]
        )

    new_costs, splits, envelope = [0], [0], deque([0])
    for end in range(1, len(lengths) + 1):
        while len(envelope) > 1 and split_cost(envelope[1], end) < split_cost(
            envelope[0], end
        ):
            envelope.popleft()
        new_costs.append(split_cost(envelope[0], end))
        splits.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return new_costs, splits


def _compute_lengths(encoder: Encoder, chunk: pa.RecordBatch) -> Columns:
    return {key: chunk[key] for key in _TEXT_KEYS} | {
        "n_tokens": encoder.lengths(chunk["text"])
    }


def _encode_sequences(encoder: Encoder, chunk: pa.RecordBatch) -> Columns:
    sequences = pa.RecordBatch.from_struct_array(chunk["sequences"].flatten())
    tokens = np.concatenate(
        [np.array(ids, np.int32) for ids in encoder.encode(chunk["text"])]
    )
    input_ids = pa.ListArray.from_arrays(
        sizes_to_bounds(sequences["n_tokens"].to_numpy()).astype(np.int32), tokens
    )
    return dict(zip(sequences.column_names, sequences.columns), input_ids=input_ids)


def _split_into_sequences(
    lengths: DataFrame, keys: Sequence[str], max_length: int
) -> DataFrame:
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    documents = materialize(lengths.select(*keys, length).dropna().distinct())
    last_piece = expr(f"greatest(length - 1, 0) div {max_length}")
    start = col("piece") * max_length
    return documents.withColumn("piece", explode(sequence(lit(0), last_piece))).select(
        *keys,
        "piece",
        start.alias("token_start"),
        least(col("length") - start, lit(max_length)).alias("n_tokens"),
    )


def _with_bucket_position(
    sequences: DataFrame, keys: Sequence[str], max_bucket_size: int, seed: int
) -> DataFrame:
    """Add ``place``, the zero-based position of each sequence within its bucket.

    Rows are numbered per hash range, then offset by the row count of earlier ranges, to distribute the sort.
    """
    slice_bits = max(
        (max_bucket_size // get_max_group_rows(sequences.sparkSession)).bit_length(),
        _MIN_SLICE_BITS,
    )
    sort_key = xxhash64(*keys, "piece", lit(seed))
    sliced = sequences.withColumn("slice", shiftright(sort_key, 64 - slice_bits))
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice"))
    offsets = (
        sliced.groupBy("bucket", "slice")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    row_num = row_number().over(
        Window.partitionBy("bucket", "slice").orderBy(
            sort_key, *keys, "piece", "n_tokens"
        )
    )
    return sliced.join(offsets, ["bucket", "slice"]).withColumn(
        "place", col("before") + row_num - 1
    )
