"""Hand texts to NumPy code about a megabyte at a time, so that its arrays stay small. No text is ever cut."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from shufflescope.llm.arrays import slice_by_budget
from shufflescope.llm.tables import text_or_empty
from shufflescope.operators.batches import Batches, Columns, arrow_schema, map_batches
from shufflescope.session import session_settings
from shufflescope.workspace import distribute_package

_CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """For jobs that work through texts chunk by chunk: larger Arrow batches would only wait in memory."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _CHUNK_BYTES)}
    )


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, in chunks sized by their ``text`` column."""
    for batch in batches:
        for rows in _chunk_slices(batch["text"]):
            yield batch[rows]


def map_text_chunks(
    texts: DataFrame,
    process: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """The rows that ``process`` returns for each chunk of a frame with a non-null ``text`` column."""

    def each_chunk(batches: Batches) -> Iterator[Columns]:
        return map(process, iter_text_chunks(batches))

    each_chunk.__name__ = getattr(process, "func", process).__name__
    return map_batches(texts, each_chunk, schema)


def text_metric_column(
    spark: SparkSession, measure: Callable[[pa.Array], np.ndarray], data_type: str
) -> Column:
    """A column computed from ``text`` by a function that gives one number per text. Other columns stay in the JVM."""
    distribute_package(spark)
    arrow_type = arrow_schema(f"value {data_type}").field(0).type

    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [measure(texts[rows]) for rows in _chunk_slices(texts)], arrow_type
        ).combine_chunks()

    # Left deterministic, the function would be evaluated once more for every filter on its result.
    return arrow_udf(measure_texts, data_type).asNondeterministic()(text_or_empty())


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_budget(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW,
        _CHUNK_BYTES,
    )
