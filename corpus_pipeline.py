"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous stage. Results are materialized as Parquet in the shared
directory, so losing an executor never requires recomputing more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from shufflescope.llm.decontamination import drop_contaminated
from shufflescope.llm.line_dedup import remove_repeated_lines
from shufflescope.llm.packing import pack_documents
from shufflescope.llm.quality import drop_low_quality, train_quality_model
from shufflescope.llm.simhash import drop_near_duplicates
from shufflescope.llm.tables import load_corpus_table
from shufflescope.workspace import materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and drop low-quality documents, including any with no words."""
    return drop_low_quality(docs, train_quality_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and update ``n_chars``. Drop documents that lose all their words or have no ID."""
    # Nest the input columns in a struct to avoid name collisions with the columns the operator adds.
    other_columns = struct("*").withField("text", lit("")).alias("row")
    cleaned = remove_repeated_lines(docs.select("doc_id", "text", other_columns))
    n_chars = when(size("removed_lines") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return cleaned.filter(~col("emptied")).select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its batch and token IDs. A text with no tokens gets one row with no batch."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences. Empty input yields no rows."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
