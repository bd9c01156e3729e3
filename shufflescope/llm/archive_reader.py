"""Read ZIP-packaged web archives, such as WACZ, without extracting them.

Reading has three steps, each parallelized: parse the ZIP directories, convert the CDXJ indexes to byte ranges in
the ZIP files, and read those ranges. A large archive is split across tasks, and filtering the record locations
avoids reading the excluded records. Tasks use ``pyarrow.fs``, which supports mounted paths, HDFS and object stores.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    format_string,
    least,
    raise_error,
    regexp_replace,
    struct,
    when,
)

from shufflescope.llm import warc, zip_directory
from shufflescope.operators.batches import Batches, Columns, arrow_schema, map_batches
from shufflescope.workspace import materialize

_MEMBERS_SCHEMA = (
    "archive STRING, member STRING, method INT, offset BIGINT, length BIGINT"
)
_INDEX_ENTRIES_SCHEMA = (
    "archive STRING, file_name STRING, url STRING, start BIGINT, length BIGINT"
)
_RECORDS_SCHEMA = """
    archive STRING, member STRING, record_id STRING, record_type STRING, url STRING, refers_to STRING,
    headers MAP<STRING, STRING>, http_status INT, payload BINARY
"""
_INDEX_SUFFIX_PATTERN = r"\.cdxj?(\.gz)?$"
_GZIP_SIGNATURE = b"\x1f\x8b"
_READ_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1 << 10


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``archive`` URIs of the ``.zip`` and ``.wacz`` files in a folder without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{zip,wacz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("_metadata.file_path").alias("archive"))


def list_members(archives: DataFrame) -> DataFrame:
    """Return ``(archive, member, method, offset, length)`` for the members of each distinct, non-null ``archive``."""
    archive_uris = archives.select("archive").dropna()
    return _map_archive_rows(
        _repartition_by_keys(archive_uris, "archive").distinct(),
        _read_directory_rows,
        _MEMBERS_SCHEMA,
    )


def locate_records(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Return each indexed record's byte range in its ZIP file as ``(archive, member, url, offset, length)``.

    A ``STORED`` index is read in parallel in splits of about ``split_bytes``. Plain-text indexes are split at line
    boundaries, and gzipped indexes at the block boundaries listed in their ``.idx`` summary. A single compressed
    stream is not splittable.

    An unindexed WARC member produces one range with a null URL, so it is still read. The job fails if a WARC member
    uses ZIP compression, or if an index points outside the WARC members of its archive.
    """
    members = materialize(list_members(archives))
    index_splits = _map_archive_rows(
        _indexes_with_summaries(members),
        partial(_split_indexes, split_bytes),
        _MEMBERS_SCHEMA,
    )
    entries = materialize(
        _map_archive_rows(
            _repartition_by_keys(index_splits, "archive", "offset"),
            _read_index_rows,
            _INDEX_ENTRIES_SCHEMA,
        )
    )

    compression_error = raise_error(
        format_string("%s in %s is compressed, not stored.", "member", "archive")
    )
    warcs = members.filter(col("member").rlike(r"\.warc(\.gz)?$")).select(
        "archive",
        regexp_replace("member", "^archive/", "").alias("file_name"),
        "member",
        when(col("method") == zip_directory.STORED, col("offset"))
        .otherwise(compression_error)
        .alias("offset"),
        col("length").alias("size"),
    )
    in_bounds = (least("start", "length") >= 0) & (
        col("start") + col("length") <= col("size")
    )
    bounds_error = raise_error(
        format_string("The index of %s points outside %s.", "archive", "file_name")
    )
    offset = when(in_bounds, col("offset") + col("start")).otherwise(bounds_error)
    indexed = entries.join(warcs, ["archive", "file_name"], "left")
    unindexed = warcs.join(
        entries.select("archive", "file_name").distinct(),
        ["archive", "file_name"],
        "anti",
    )
    return indexed.select(
        "archive", "member", "url", offset.alias("offset"), "length"
    ).unionByName(
        unindexed.select("archive", "member", "offset", col("size").alias("length")),
        allowMissingColumns=True,
    )


def read_records(locations: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the records in the byte ranges returned by ``locate_records``, ignoring duplicate ranges.

    The columns are ``archive``, ``member``, ``record_id``, ``record_type``, ``url``, ``refers_to``, ``headers`` (all
    WARC headers, keyed by lowercase name), ``http_status`` and ``payload``. Missing headers produce nulls. Archives
    are distributed across tasks in splits of ``split_bytes``, and each task reads adjacent records as one range.
    A corrupt record fails the job.
    """
    ranges = locations.select("archive", "member", "offset", "length").dropna()
    splits = _repartition_by_keys(
        ranges.withColumn("split", expr(f"offset div {split_bytes}")),
        "archive",
        "split",
    )
    return _map_archive_rows(
        splits.sortWithinPartitions("archive", "offset"),
        _read_record_rows,
        _RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Replace ``columns`` in each revisit with the referenced record's values, or nulls if that record is missing.

    ``records`` is scanned more than once, so materialize it first if it is expensive to read.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = materialize(
        records.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(first(struct(*columns)).alias("original"))
        .select("refers_to", "original.*")
    )
    revisits = (
        records.filter(is_revisit).drop(*columns).join(originals, "refers_to", "left")
    )
    return records.filter(~is_revisit).unionByName(revisits)


def _indexes_with_summaries(members: DataFrame) -> DataFrame:
    """Left-join each index member to the ``.idx`` member with the same stem, adding a nullable ``summary`` column."""
    members_with_stem = members.withColumn(
        "stem", regexp_replace("member", rf"{_INDEX_SUFFIX_PATTERN}|\.idx$", "")
    )
    summaries = (
        members_with_stem.filter(col("member").endswith(".idx"))
        .groupBy("archive", "stem")
        .agg(F.max(struct("offset", "length", "method", "member")).alias("summary"))
    )
    return members_with_stem.filter(col("member").rlike(_INDEX_SUFFIX_PATTERN)).join(
        summaries, ["archive", "stem"], "left"
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    # Small rows trigger large reads, so set an explicit partition count to prevent AQE from coalescing partitions.
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def _map_archive_rows(
    df: DataFrame,
    read: Callable[[pa.NativeFile, Iterable[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    return map_batches(
        df, partial(_read_archives, read, arrow_schema(schema).names), schema
    )


def _read_archives(
    read: Callable, names: list[str], batches: Batches
) -> Iterator[Columns]:
    """Open an archive once per consecutive group of rows and batch the output of ``read``, prepending the URI."""
    buffered_rows, buffered_bytes = [], 0
    for archive, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("archive")
    ):
        with _open_archive(archive) as file:
            for output_row in read(file, rows):
                buffered_rows.append((archive, *output_row))
                buffered_bytes += _BYTES_PER_ROW + sum(
                    len(value) for value in output_row if isinstance(value, bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield dict(zip(names, zip(*buffered_rows)))
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield dict(zip(names, zip(*buffered_rows)))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(archive)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except Exception as error:
        error.add_note(f"While reading {archive}")
        raise


def _open_range(file: pa.NativeFile, offset: int, length: int) -> BinaryIO:
    return io.BufferedReader(
        file.get_stream(offset, length), min(max(length, 1), _READ_BYTES)
    )


def _decompress_if_gzipped(stream: BinaryIO) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(_GZIP_SIGNATURE)
        else stream
    )


class _DeflateReader(io.RawIOBase):
    """Streaming decompressor for a deflated ZIP member."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                io.DEFAULT_BUFFER_SIZE
            )
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self._inflater.eof:
                raise ValueError("A deflated ZIP member is cut off.")
        return 0


def _read_directory_rows(file: pa.NativeFile, _rows: Iterable[dict]) -> Iterator[tuple]:
    return zip_directory.list_members(file)


def _read_index_entries(file: pa.NativeFile, index: dict) -> Iterator[dict]:
    stream = _open_range(file, index["offset"], index["length"])
    if index["method"] == zip_directory.DEFLATED:
        stream = io.BufferedReader(_DeflateReader(stream))
    elif index["method"] != zip_directory.STORED:
        raise ValueError(f"Index {index['member']} is neither stored nor deflated.")
    return filter(None, map(warc.parse_index_line, _decompress_if_gzipped(stream)))


def _split_indexes(
    split_bytes: int, file: pa.NativeFile, indexes: Iterable[dict]
) -> Iterator[tuple]:
    for index in indexes:
        for start, end in pairwise(
            chain([0], _find_split_offsets(file, index, split_bytes), [index["length"]])
        ):
            yield index["member"], index["method"], index["offset"] + start, end - start


def _find_split_offsets(
    file: pa.NativeFile, index: dict, split_bytes: int
) -> Iterator[int]:
    """Yield valid split offsets within an index, in ascending order and at least ``split_bytes`` apart."""
    offset = index["offset"]
    length = index["length"]
    split_offset = 0
    if index["method"] != zip_directory.STORED or length <= split_bytes:
        return
    if file.read_at(len(_GZIP_SIGNATURE), offset) != _GZIP_SIGNATURE:
        while (split_offset := split_offset + split_bytes) < length:
            split_offset += len(
                io.BufferedReader(
                    file.get_stream(offset + split_offset, length - split_offset)
                ).readline()
            )
            yield split_offset
    elif index["summary"]:
        for block in _read_index_entries(file, index["summary"]):
            if split_offset + split_bytes <= int(block["offset"]) < length:
                yield (split_offset := int(block["offset"]))


def _read_index_rows(file: pa.NativeFile, indexes: Iterable[dict]) -> Iterator[tuple]:
    for index in indexes:
        for entry in _read_index_entries(file, index):
            file_name = entry["filename"].removeprefix("archive/")
            yield file_name, entry.get("url"), int(entry["offset"]), int(
                entry["length"]
            )


def _read_record_rows(file: pa.NativeFile, ranges: Iterable[dict]) -> Iterator[tuple]:
    for member, start, end in _merged(ranges):
        for record in warc.parse_records(
            _decompress_if_gzipped(_open_range(file, start, end - start))
        ):
            header_values = (
                record.headers.get(f"warc-{name}")
                for name in ("record-id", "type", "target-uri", "refers-to")
            )
            yield member, *header_values, record.headers, *record.status_and_payload()


def _merged(ranges: Iterable[dict]) -> Iterator[tuple[str, int, int]]:
    """Merge adjacent or overlapping ranges into ``(member, start, end)`` tuples. Input must be sorted by offset."""
    member, start, end = None, 0, 0
    for row in ranges:
        if row["member"] != member or row["offset"] > end:
            if member is not None:
                yield member, start, end
            member = row["member"]
            start = row["offset"]
            end = row["offset"]
        end = max(end, row["offset"] + row["length"])
    if member is not None:
        yield member, start, end
