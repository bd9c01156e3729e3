"""A persistent application table, updated incrementally by upserting history-server polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from shufflescope.history import documents
from shufflescope.history.applications import first_attempt
from shufflescope.sources.keyed_table import KeyedTable
from shufflescope.streaming.launch import start_stream

_ATTEMPT_FIELDS = ["start_time", "end_time", "completed"]

# Ordering key for upserts. The highest value wins: latest fetch, then highest poll ID, then earliest page position.
_RECENCY_TYPE = "STRUCT<fetched_at: TIMESTAMP_LTZ, poll_id: BIGINT, priority: INT>"
_SCHEMA = f"app_id STRING, name STRING, start_time STRING, end_time STRING, completed BOOLEAN, recency {_RECENCY_TYPE}"
_POLL_SCHEMA = "poll_id BIGINT, fetched_at TIMESTAMP_LTZ"


class ApplicationTable:
    """A table with one row per application.

    Each row tracks its source poll, so polls can arrive late, be duplicated or be batched in any way.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rows = KeyedTable(spark, f"{folder}/rows", _SCHEMA, ["app_id"])
        self._unreadable = KeyedTable(
            spark, f"{folder}/unreadable_polls", _POLL_SCHEMA, ["poll_id"]
        )
        self._checkpoint = f"{folder}/checkpoint"

    def start_from(self, applications: DataFrame) -> None:
        """Initialize the table from a full snapshot. This is a no-op if the table is already initialized."""
        attempt_cols = [first_attempt(field).alias(field) for field in _ATTEMPT_FIELDS]
        null_recency = lit(None).cast(_RECENCY_TYPE).alias("recency")
        self._rows.upsert(
            applications.select("app_id", "name", *attempt_cols, null_recency),
            version=0,
        )

    def merge(self, polls: DataFrame) -> None:
        """Upsert a batch of polls, writing only rows that are newer than the stored ones."""
        pages = documents.decode_polls(polls)
        self._unreadable.upsert(documents.unreadable(pages))

        recency = struct("fetched_at", "poll_id", (-col("position")).alias("priority"))
        change = struct("name", *_ATTEMPT_FIELDS, recency.alias("recency"))
        changes = (
            documents.explode_poll_entries(pages)
            .dropna(subset="app_id")
            .groupBy("app_id")
            .agg(max_by(change, recency).alias("change"))
        )
        existing = (
            self._rows.read().select("app_id", "recency").dropna(subset="recency")
        )
        is_newer = col("recency").isNull() | (col("change.recency") > col("recency"))
        self._rows.upsert(
            changes.join(existing, "app_id", "left")
            .filter(is_newer)
            .select("app_id", "change.*")
        )

    def follow(self, poll_stream: DataFrame, **trigger) -> StreamingQuery:
        """Start a stream that merges each micro-batch of polls, with a trigger such as ``processingTime="1 minute"``."""
        writer = poll_stream.writeStream.foreachBatch(
            lambda polls, _batch_id: self.merge(polls)
        )
        return start_stream(self._spark, writer.trigger(**trigger), self._checkpoint)

    def read(self) -> DataFrame:
        """Return the current rows. ``poll_id`` is null for rows not updated since the initial snapshot."""
        return self._rows.read().select(
            "app_id", "name", *_ATTEMPT_FIELDS, "recency.poll_id"
        )

    def unreadable_polls(self) -> DataFrame:
        """Return the processed polls whose page could not be decoded."""
        return self._unreadable.read()
