"""A merge-on-read Parquet table that supports upserts without rewriting unchanged rows."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, substring_index
from pyspark.sql.types import StructType

from shufflescope.sources.folders import finished_folders, path_exists, write_file
from shufflescope.sources.output import create_writer

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as versioned folders of changed rows. Reads return the latest row for each key.

    Every write goes to a new folder, which is committed once it has a ``_SUCCESS`` marker, so interrupted
    writes are never visible and nothing is overwritten. After ``compact_after`` batches of changes, compaction
    writes a snapshot that starts a new epoch in its own folder. Reads and upserts list only the latest epoch,
    so the cost per batch does not grow with the table's history. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    compact_after: int = 20

    def last_version(self) -> int:
        """Return the version of the latest committed upsert, or -1 for a new table."""
        return _get_latest_version(self._live_folders(self._latest_epoch()))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self._live_folders(self._latest_epoch()))

    def upsert(self, updates: DataFrame, version: int | None = None) -> bool:
        """Upsert ``updates``, one row per key. Return False without writing if ``version`` is already committed."""
        epoch = self._latest_epoch()
        live_folders = self._live_folders(epoch)
        if version is None:
            version = _get_latest_version(live_folders) + 1
        elif version <= _get_latest_version(live_folders):
            return False
        live_folders.append(self._write(updates, epoch, version, _CHANGES))
        if len(live_folders) > self.compact_after:
            self._write(self._merged(live_folders), epoch + 1, version, _SNAPSHOT)
            write_file(self.spark, self._marker(epoch + 1), b"")
        return True

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by the latest snapshot, for a retention job to delete."""
        return [
            folder
            for epoch in range(self._latest_epoch())
            for folder in self._finished_folders(epoch)
        ]

    def _latest_epoch(self) -> int:
        """Find the latest epoch. Epoch markers are contiguous, so an exponential search avoids listing them."""

        def is_marker_missing(epoch: int) -> bool:
            return not path_exists(self.spark, self._marker(epoch))

        upper_bound = 1
        while not is_marker_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_marker_missing
            )
            - 1
        )

    def _marker(self, epoch: int) -> str:
        return f"{self.path}/_epochs/{epoch}"

    def _epoch_folder(self, epoch: int) -> str:
        return f"{self.path}/epoch-{epoch}" if epoch else self.path

    def _finished_folders(self, epoch: int) -> list[str]:
        parent = self._epoch_folder(epoch)
        return [f"{parent}/{name}" for name in finished_folders(self.spark, parent)]

    def _live_folders(self, epoch: int) -> list[str]:
        folders = self._finished_folders(epoch)
        snapshot_indices = [
            index
            for index, folder in enumerate(folders)
            if _split_folder_name(folder)[1] == _SNAPSHOT
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _merged(self, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*folders)
        if len(folders) <= 1:
            return df
        version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        version = substring_index(
            substring_index(col("_metadata.file_path"), "/", -2), "-", 1
        ).cast("long")
        ranked_df = df.withColumn("_version", version).withColumn(
            "_age", row_number().over(version_window)
        )
        return ranked_df.filter(col("_age") == 1).select(df.columns)

    def _write(self, df: DataFrame, epoch: int, version: int, kind: str) -> str:
        # Folder names sort by version, and a version's snapshot sorts after its changes.
        folder = f"{self._epoch_folder(epoch)}/{version:012d}-{kind}-{uuid.uuid4().hex}"
        create_writer(df).parquet(folder)
        return folder


def _split_folder_name(folder: str) -> list[str]:
    return folder.rpartition("/")[2].split("-")


def _get_latest_version(folders: list[str]) -> int:
    return int(_split_folder_name(folders[-1])[0]) if folders else -1
