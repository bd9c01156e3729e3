"""Read and write Spark event logs in the ``spark.eventLog.dir`` layout.

A log is either a single file named after its application, or a rolling log
``eventlog_v2_<app id>/events_<roll>_<app id>``. Files may be uncompressed, or compressed with any of Spark's four
codecs or with gzip. A line is keyed by its application, its roll index (0 for a single file) and its position in
the file, so the key is stable as the log grows and older rolls expire.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    rank,
    regexp_extract,
    replace,
    shiftleft,
    try_url_decode,
    when,
)

from shufflescope.operators.batches import Batches, Columns, map_batches
from shufflescope.operators.unions import union_all
from shufflescope.session import split_bytes
from shufflescope.sources import log_codecs
from shufflescope.sources.file_lists import (
    find_empty_files,
    list_input_files,
    read_binary_files,
)
from shufflescope.sources.file_trees import (
    list_files_recursive,
    build_escaped_path,
    supports_distributed_listing,
    with_content,
)
from shufflescope.sources.folders import (
    get_qualified_uri,
    path_exists,
    resolve_hadoop_path,
)
from shufflescope.sources.log_codecs import UNCOMPRESSED
from shufflescope.sources.positions import file_name, with_file_position
from shufflescope.sources.text import read_lines
from shufflescope.workspace import materialize

FILE_KEY = ["app_id", "roll"]
POSITION_BITS = 32

_CODEC_EXTENSIONS = "lz4|snappy|lzf|zstd|zst|gz"
_LOG_FILE_PATTERN = rf"(?s)\A(?:events_([0-9]{{1,9}})_)?(.*?)(?:\.json)?(?:\.({_CODEC_EXTENSIONS}))?(?:\.compact|\.inprogress)*\z"
# Spark never writes event logs in these formats, but its text reader can decompress them.
_HADOOP_CODEC_PATTERN = r"\.(?:bz2|deflate|gzip)\z"
_STATUS_PREFIX = "appstatus_"
_IN_PROGRESS_SUFFIX = ".inprogress"
_BATCH_BYTES = 4 << 20
# Estimated cost of opening a file, in equivalent bytes read. Used to choose the number of partitions.
_FILE_OPEN_COST_BYTES = 32 << 10


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``event_log`` table. A corrupt file gets a final error marker line, which is not valid JSON."""
    line = coalesce("line", concat(lit("<damaged file: "), "damage", lit(">")))
    return read_log_lines(spark, path).select("app_id", "line_no", line.alias("line"))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all log lines under a folder as ``(app_id, roll, place, line_no, codec, file_bytes, line, damage)``.

    An empty or corrupt file yields the complete lines that could be decoded, followed by a row with ``damage``
    set instead of ``line``. Any I/O error fails the job. An in-progress file is skipped if its completed
    version exists, as are rolls superseded by a compacted file.

    Folders are listed and read on the executors. A single file, a glob pattern, or a folder accessible only
    through Hadoop falls back to Spark's file sources, which keep the listing on the driver.
    """
    lines = (
        _read_lines_via_distributed_listing(spark, path)
        if supports_distributed_listing(spark, path)
        else _read_lines_via_scan(spark, path)
    )
    line_no = shiftleft(col("roll").cast("long"), POSITION_BITS) + col("place")
    return lines.select(
        *FILE_KEY,
        "place",
        line_no.alias("line_no"),
        "codec",
        "file_bytes",
        "line",
        "damage",
    )


def write_rolling_logs(lines: DataFrame, folder: str) -> None:
    """Write ``(app_id, roll, codec, place, line)`` rows to a new folder as rolling logs in Spark's native formats."""
    spark = lines.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"The output folder {folder} already exists.")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    sorted_lines = (
        lines.repartition(*FILE_KEY)
        .sortWithinPartitions(*FILE_KEY, "place")
        .select(*FILE_KEY, "codec", "line")
    )
    file_counts = map_batches(
        sorted_lines,
        partial(_write_rolling_log_batches, get_qualified_uri(spark, folder)),
        "files BIGINT",
    )
    file_counts.write.format("noop").mode("append").save()


def write_rolling_log_file(
    folder_uri: str, app_id: str, roll: int, codec: str, content: bytes
) -> None:
    """Atomically write one file of a rolling log from a task. A retry overwrites it."""
    file_system, root = FileSystem.from_uri(folder_uri)
    encoded_app_id = quote(app_id, safe="").replace(".", "%2E")
    log_folder = f"{root}/eventlog_v2_{encoded_app_id}"
    file_system.create_dir(log_folder)
    file_system.open_output_stream(
        f"{log_folder}/{_STATUS_PREFIX}{encoded_app_id}"
    ).close()
    with file_system.open_output_stream(
        temp_path := f"{log_folder}/.{uuid.uuid4().hex}"
    ) as file:
        file.write(content)
    file_system.move(temp_path, f"{log_folder}/events_{roll}_{encoded_app_id}.{codec}")


def _write_rolling_log_batches(folder_uri: str, batches: Batches) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    file_count = 0
    for (app_id, roll, codec), file_rows in groupby(rows, lambda row: row[:-1]):
        text = "".join(f"{row[-1]}\n" for row in file_rows).encode()
        write_rolling_log_file(
            folder_uri, app_id, roll, codec, log_codecs.compress(codec, text)
        )
        file_count += 1
    yield {"files": [file_count]}


def _file_metadata_columns() -> dict[str, Column]:
    """Return expressions that parse the file name, application ID, roll index and codec from ``_file``."""
    roll, app_id, extension = (
        regexp_extract(file_name(), _LOG_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "name": file_name(),
        "app_id": coalesce(
            try_url_decode(replace(app_id, lit("+"), lit("%2B"))), app_id
        ),
        "roll": coalesce(roll.try_cast("int"), lit(0)),
        "codec": when(extension == "", UNCOMPRESSED)
        .when(extension == "zst", "zstd")
        .otherwise(extension),
    }


def _is_log_file() -> Column:
    return ~col("name").startswith(_STATUS_PREFIX)


def _is_compressed() -> Column:
    """Return a metadata predicate for compressed files, which Spark evaluates before opening a file."""
    return regexp_extract("_metadata.file_name", _LOG_FILE_PATTERN, 3) != ""


def _with_superseded_flag(files: DataFrame) -> DataFrame:
    is_compacted = col("name").endswith(".compact")
    priority_window = Window.partitionBy(*FILE_KEY).orderBy(
        col("name").endswith(_IN_PROGRESS_SUFFIX), ~is_compacted, "name"
    )
    last_compacted_roll = F.max(when(is_compacted, col("roll")).otherwise(0)).over(
        Window.partitionBy("app_id")
    )
    is_superseded = (rank().over(priority_window) > 1) | (
        col("roll") < last_compacted_roll
    )
    return files.withColumns(_file_metadata_columns()).withColumn(
        "superseded", is_superseded
    )


def _read_lines_via_distributed_listing(spark: SparkSession, path: str) -> DataFrame:
    log_files = (
        list_files_recursive(spark, path)
        .withColumn("name", file_name())
        .filter(_is_log_file())
    )
    files = materialize(_with_superseded_flag(log_files).filter(~col("superseded")))
    is_empty = col("file_bytes") == 0
    # Spark's text reader splits large files across tasks, so the driver collects fewer of these paths than there are tasks.
    is_large = (col("codec") == UNCOMPRESSED) & (col("file_bytes") > split_bytes(spark))
    needs_scan = is_large | (~is_empty & col("name").rlike(_HADOOP_CODEC_PATTERN))
    unsplit_files = files.filter(~is_empty & ~needs_scan).select(
        *FILE_KEY, "codec", "file_bytes", "_file"
    )
    read_cost_bytes = (
        unsplit_files.agg(F.sum(col("file_bytes") + _FILE_OPEN_COST_BYTES)).first()[0]
        or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(read_cost_bytes / split_bytes(spark)),
    )

    line_dfs = [
        _decode_files_to_lines(
            unsplit_files.repartition(num_partitions),
            partial(with_content, get_qualified_uri(spark, path)),
        ),
        _empty_file_rows(files.filter(is_empty).drop("file_bytes")),
    ]
    if scan_paths := [
        build_escaped_path(path, file)
        for (file,) in files.filter(needs_scan).select("_file").collect()
    ]:
        line_dfs.append(
            _read_uncompressed_lines(
                spark,
                scan_paths,
                any(file.endswith(_IN_PROGRESS_SUFFIX) for file in scan_paths),
            )
        )
    return union_all(line_dfs)


def _read_lines_via_scan(spark: SparkSession, path: str) -> DataFrame:
    binary_files = read_binary_files(spark, path)
    files = materialize(_with_superseded_flag(list_input_files(binary_files)))
    is_uncompressed = _is_log_file() & (col("codec") == UNCOMPRESSED)
    has_uncompressed, may_grow = files.agg(
        bool_or(is_uncompressed), bool_or(col("name").endswith(_IN_PROGRESS_SUFFIX))
    ).first()

    empty_files = (
        find_empty_files(binary_files)
        .withColumns(_file_metadata_columns())
        .filter(_is_log_file())
    )
    line_dfs = [_read_compressed_lines(binary_files), _empty_file_rows(empty_files)]
    if has_uncompressed:
        line_dfs.append(_read_uncompressed_lines(spark, path, may_grow))
    return union_all(line_dfs).join(
        materialize(files.filter("superseded").select("name")), "name", "anti"
    )


def _empty_file_rows(files: DataFrame) -> DataFrame:
    return files.withColumns({"place": lit(0), "damage": lit("empty")})


def _read_uncompressed_lines(
    spark: SparkSession, path: str | list[str], may_grow: bool
) -> DataFrame:
    scan = read_lines(
        spark, path, ignoreCorruptFiles=False, ignoreMissingFiles=False
    ).filter(~_is_compressed())
    columns = _file_metadata_columns() | {"path": col("_file")}
    scan_with_size = scan.withColumn("file_bytes", col("_metadata.file_size"))
    return with_file_position(
        scan_with_size,
        "place",
        ["path"],
        first=0,
        file_columns=columns,
        may_grow=may_grow,
    )


def _read_compressed_lines(binary_files: DataFrame) -> DataFrame:
    files = binary_files.filter(_is_compressed()).withColumn(
        "_file", col("_metadata.file_path")
    )
    files_with_metadata = files.withColumns(_file_metadata_columns()).selectExpr(
        "name", *FILE_KEY, "codec", "length AS file_bytes", "content"
    )
    return _decode_files_to_lines(files_with_metadata, _iter_rows)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(batch.num_rows)
    )


def _decode_files_to_lines(
    files: DataFrame, fetch: Callable[[Batches], Iterator[dict]]
) -> DataFrame:
    """Decode ``files`` into one row per line. ``fetch`` yields each file's row, including its ``content``."""
    schema = f"{files.drop('_file', 'content').schema.toDDL()}, place BIGINT, line BINARY, damage STRING"
    lines = map_batches(files, partial(_decompress_files, fetch), schema)
    return lines.withColumn("line", col("line").cast("string"))


def _decompress_files(
    fetch: Callable[[Batches], Iterator[dict]], batches: Batches
) -> Iterator[Columns]:
    for file in fetch(batches):
        content, line_count = file.pop("content"), 0
        try:
            for lines in _iter_complete_lines(file["codec"], content):
                yield _build_line_batch(file, line_count, lines, None)
                line_count += len(lines)
            error_message = None if line_count else "empty"
        except log_codecs.CorruptFileError as error:
            error_message = str(error)
        if error_message:
            yield _build_line_batch(file, line_count, [None], error_message)


def _build_line_batch(
    file_metadata: dict,
    start_position: int,
    lines: list[bytes | None],
    error_message: str | None,
) -> Columns:
    constant_columns = {
        name: pa.repeat(value, len(lines))
        for name, value in (file_metadata | {"damage": error_message}).items()
    }
    return constant_columns | {
        "place": np.arange(start_position, start_position + len(lines)),
        "line": lines,
    }


def _iter_complete_lines(codec: str, content: bytes) -> Iterator[list[bytes]]:
    """Yield a file's lines in batches. If the file is corrupt, the trailing partial line is dropped."""
    lines, pending_chunks, batch_bytes = [], [], 0
    try:
        for chunk in log_codecs.decompress(codec, content):
            head, newline, tail = chunk.rpartition(b"\n")
            if newline:
                lines += b"".join([*pending_chunks, head, newline]).splitlines()
                pending_chunks = []
            pending_chunks.append(tail)
            if (batch_bytes := batch_bytes + len(chunk)) >= _BATCH_BYTES:
                yield lines
                lines, batch_bytes = [], 0
        if any(pending_chunks) and codec in log_codecs.CODECS_WITHOUT_EOF_MARKER:
            raise log_codecs.CorruptFileError("cut off")
    except log_codecs.CorruptFileError:
        yield lines
        raise
    yield lines + b"".join(pending_chunks).splitlines()
