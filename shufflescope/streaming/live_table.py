"""Materialize a streaming aggregate as an incrementally updated table.

Spark's state store holds the aggregate. After each micro-batch, changed rows are upserted with the
batch ID as the table version. Writes are idempotent: a batch replayed after a restart is not written
if its version already exists. There are no watermarks, so late rows always count and state never expires.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shufflescope.sources.keyed_table import KeyedTable
from shufflescope.streaming.launch import start_stream


@dataclass(frozen=True)
class LiveTable:
    """A streaming aggregate keyed by ``keys``, stored under ``folder`` along with its checkpoint.

    ``rejected`` is an optional stream of input lines to quarantine, and ``view`` is an optional
    transformation applied on read. Recreating the table with the same folder resumes from the checkpoint.
    """

    aggregate: DataFrame
    keys: Sequence[str]
    folder: str
    rejected: DataFrame | None = None
    view: Callable[[DataFrame], DataFrame] | None = None

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the streaming queries with a trigger such as ``processingTime="1 minute"``."""
        writers = {
            "table": self.aggregate.writeStream.outputMode("update").foreachBatch(
                self._store_batch
            )
        }
        if self.rejected is not None:
            writers["quarantine"] = self.rejected.writeStream.format("text").option(
                "path", f"{self.folder}/quarantine"
            )
        return [
            start_stream(
                self.aggregate.sparkSession,
                writer.trigger(**trigger),
                f"{self.folder}/checkpoints/{name}",
            )
            for name, writer in writers.items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the queries, and return the table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Can be called while the stream is running."""
        df = self._table().read()
        return self.view(df) if self.view else df

    def quarantined(self) -> DataFrame:
        """Return the input lines quarantined so far."""
        return self.aggregate.sparkSession.read.schema("line STRING").text(
            f"{self.folder}/quarantine"
        )

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.aggregate.sparkSession,
            f"{self.folder}/table",
            self.aggregate.schema,
            self.keys,
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table().upsert(batch_df, version=batch_id):
            # A replayed batch must still be executed so the state store advances to this version.
            batch_df.write.format("noop").mode("append").save()
