"""Text corpus table schemas and document helpers shared by all operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, including any columns not listed in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, dropping rows with a null id because results could not reference them."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return valid_docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is non-null and not in ``ids``, with their columns unchanged."""
    excluded_id_col = temp_column_name()
    return docs.filter(col("doc_id").isNotNull()).join(
        ids.select(col("doc_id").alias(excluded_id_col)),
        col("doc_id") == col(excluded_id_col),
        "anti",
    )
