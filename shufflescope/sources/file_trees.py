"""List and read the files under a folder on the executors, to scale to any number of files.

Spark's file sources keep every file's status on the driver and copy it into the tasks of every scan. Here the
listing is a DataFrame. Each file is identified by ``_file``, its URL-encoded path relative to the folder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shufflescope.operators.batches import Batches, Columns, map_batches
from shufflescope.operators.unions import union_all
from shufflescope.sources.folders import (
    get_qualified_uri,
    is_local_filesystem,
    resolve_hadoop_path,
)
from shufflescope.workspace import materialize

# File names that Spark's file sources ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")
_ENTRIES_PER_BATCH = 10_000


def supports_distributed_listing(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder that executors can access through Arrow's file systems."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return False
    if is_local_filesystem(spark, path):
        return True
    return (
        map_batches(
            _root_folder_df(spark),
            partial(_check_folder_access, get_qualified_uri(spark, path)),
            "found BOOLEAN",
        )
        .first()
        .found
    )


def list_files_recursive(spark: SparkSession, path: str) -> DataFrame:
    """List all non-hidden files under a folder, breadth-first, as ``(_file, file_bytes)``."""
    list_folders = partial(_list_folders, get_qualified_uri(spark, path))
    folders = _root_folder_df(spark)
    level_listings = []
    while not folders.isEmpty():
        partitioned_folders = (
            folders.repartition(spark.sparkContext.defaultParallelism)
            if level_listings
            else folders
        )
        level_listings.append(
            materialize(
                map_batches(
                    partitioned_folders, list_folders, "_file STRING, file_bytes BIGINT"
                )
            )
        )
        folders = level_listings[-1].filter(col("file_bytes").isNull()).select("_file")
    return union_all(level_listings).filter(col("file_bytes").isNotNull())


def with_content(folder_uri: str, batches: Batches) -> Iterator[dict]:
    """Yield each :func:`list_files_recursive` row with ``_file`` replaced by the file's ``content``. Runs in a task.

    A file that has grown is read only up to its listed size, so every pass sees the same bytes. An unreadable
    file fails the task with the same error condition as Spark's file sources.
    """
    file_system, root = FileSystem.from_uri(folder_uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        path = root.rstrip("/") + unquote(row.pop("_file"))
        try:
            with file_system.open_input_file(path) as file:
                content = file.read(row["file_bytes"])
        except OSError as error:
            raise OSError(f"[FAILED_READ_FILE] Cannot read {path}: {error}") from error
        yield row | {"content": content}


def build_escaped_path(folder: str, relative_path: str) -> str:
    """Join a folder and a ``_file`` value, escaping glob characters that Spark's readers would otherwise expand."""
    return re.sub(
        r"[\\*?\[\]{}]", r"\\\g<0>", folder.rstrip("/") + unquote(relative_path)
    )


def _root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit("").alias("_file"))


def _check_folder_access(folder_uri: str, batches: Batches) -> Iterator[Columns]:
    for _ in batches:
        try:
            file_system, root = FileSystem.from_uri(folder_uri)
            found = file_system.get_file_info(root).type == FileType.Directory
        except (OSError, pa.ArrowException):
            found = False
        yield {"found": [found]}


def _list_folders(folder_uri: str, batches: Batches) -> Iterator[Columns]:
    file_system, root = FileSystem.from_uri(folder_uri)
    entries = (
        (f"{folder}/{quote(name)}", size)
        for batch in batches
        for folder in batch["_file"].to_pylist()
        for name, size in _iter_folder_entries(
            file_system, root.rstrip("/") + unquote(folder)
        )
    )
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield dict(zip(("_file", "file_bytes"), zip(*entry_batch)))


def _iter_folder_entries(
    file_system: FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for each non-hidden direct child of a folder. The size is None for subfolders."""
    if isinstance(file_system, LocalFileSystem):
        # Arrow loads a folder's entries all at once, whereas os.scandir iterates over them lazily.
        with os.scandir(folder) as entries:
            for entry in entries:
                if not _HIDDEN_FILE_PATTERN.fullmatch(entry.name) and (
                    entry.is_dir() or entry.is_file()
                ):
                    yield entry.name, entry.stat().st_size if entry.is_file() else None
    else:
        for entry in file_system.get_file_info(FileSelector(folder)):
            if not _HIDDEN_FILE_PATTERN.fullmatch(entry.base_name):
                yield entry.base_name, entry.size if entry.is_file else None
