"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    sha1,
    size,
    sort_array,
    when,
)

from shufflescope.llm import archive_reader, quality, search, token_counts
from shufflescope.llm.archive_writer import PAGE_ID_HEADER, write_archives
from shufflescope.llm.decontamination import contamination_report
from shufflescope.llm.licenses import scan_licenses
from shufflescope.llm.line_dedup import remove_repeated_lines
from shufflescope.llm.packing import pack_batches
from shufflescope.llm.simhash import group_near_duplicates
from shufflescope.llm.tables import load_corpus_table
from shufflescope.workspace import materialize, create_scratch_folder

QUERY_ID_STEP = 20
NEIGHBOURS = 20


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = group_near_duplicates(load_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into length-bucketed batches with a fixed token budget, minimizing padding."""
    return pack_batches(
        token_counts.with_token_counts(load_corpus_table(spark, data_dir, "documents"))
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised quality classifier and flag whether to keep it."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens retained by truncating to it."""
    return token_counts.length_profile(
        token_counts.length_histogram(load_corpus_table(spark, data_dir, "documents"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains an exact or near match of a benchmark passage."""
    return contamination_report(
        *(
            load_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all quantized embeddings, for each id divisible by 20."""
    vectors = search.quantize(load_corpus_table(spark, data_dir, "embeddings"))
    return search.top_k(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes; ``score`` is its highest template containment."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_labels = col("phrases.label")
    match_labels = F.filter("matches", lambda match: match["closest"])["label"]
    return scan_licenses(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(phrase_labels).alias("base_labels"),
        format_labels(concat(phrase_labels, match_labels)).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as ZIP-packaged WARC records, then read them back and return each page's metadata."""
    pages = load_corpus_table(spark, data_dir, "pages")
    archives = write_archives(
        pages, f"{create_scratch_folder(spark, 'archives')}/pages", datetime.now(UTC)
    )
    page_id = col("headers")[PAGE_ID_HEADER.lower()].cast("long")
    records = materialize(
        archive_reader.read_records(archive_reader.locate_records(archives)).select(
            "record_id",
            "record_type",
            "refers_to",
            page_id.alias("page_id"),
            page_id.alias("stored_with"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    return archive_reader.resolve_revisits(
        records, "stored_with", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("stored_with")).alias("refers_to"),
    )
