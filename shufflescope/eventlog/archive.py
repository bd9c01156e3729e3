"""Load folders of event logs into a deduplicated table of lines, and report statistics for every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, octet_length

from shufflescope.eventlog import events
from shufflescope.eventlog.events import LINE_KEY, is_kind
from shufflescope.functions.columns import zero_if_null, sum_where
from shufflescope.functions.fields import line_size_bytes
from shufflescope.sources.event_files import FILE_KEY, UNCOMPRESSED, read_log_lines
from shufflescope.sources.output import append_new_rows
from shufflescope.workspace import materialize


def load_archive(spark: SparkSession, logs_dir: str, table_path: str) -> DataFrame:
    """Append new lines under ``logs_dir`` to a Parquet table and return one summary row per file read.

    The table has ``(app_id, roll, place, line_no, line)`` and can serve as ``event_log``. A file is ``damaged``
    if it is empty, truncated or undecodable. Its complete lines are still stored, but a truncated line is
    skipped so that a later load can add it.
    """
    raw_lines = materialize(read_log_lines(spark, logs_dir))
    file_stats = materialize(_summarize_files(raw_lines))
    any_duplicated, any_truncated = file_stats.agg(
        bool_or("copied"), bool_or("cut")
    ).first()
    if any_duplicated:
        raw_lines, file_stats = _deduplicate_copied_files(raw_lines, file_stats)
    # Truncation in a duplicated file can only be detected after deduplication.
    if any_truncated or any_duplicated:
        truncated_line_keys = materialize(
            file_stats.filter("cut").select(
                "app_id", col("last_line_no").alias("line_no")
            )
        )
        raw_lines = raw_lines.join(truncated_line_keys, LINE_KEY, "anti")
    complete_lines = raw_lines.filter(col("damage").isNull()).select(
        *FILE_KEY, "place", "line_no", "line"
    )
    append_new_rows(complete_lines, table_path, LINE_KEY)
    return file_stats.select(
        *FILE_KEY,
        "codec",
        "damaged",
        "n_lines",
        "text_bytes",
        "bad_lines",
        "task_ends",
        "write_bytes",
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Compute the per-file statistics needed by the load and its report in a single pass over the lines."""
    is_task_end = is_kind(events.TASK_END)
    is_malformed = col("damaged") & col("damage").isNull()
    decoded = events.decode_lines(
        lines, "write_bytes", keep=["roll", "codec", "file_bytes", "damage"]
    )
    file_stats = decoded.groupBy(*FILE_KEY, "codec").agg(
        (count("damage") > 0).alias("damaged"),
        count("line").alias("n_lines"),
        zero_if_null(F.sum(octet_length("line"))).alias("text_bytes"),
        count_if(is_malformed).alias("bad_lines"),
        count_if(is_task_end).alias("task_ends"),
        sum_where(is_task_end, "write_bytes").alias("write_bytes"),
        # Line numbers are contiguous within a file, so any extra rows come from a duplicate of that file.
        (count("*") > F.max("line_no") - F.min("line_no") + 1).alias("copied"),
        F.max("line_no").alias("last_line_no"),
        max_by(octet_length("line"), "line_no").alias("last_bytes"),
        max_by(is_malformed, "line_no").alias("last_is_bad"),
        (F.sum(line_size_bytes(col("line"))) > F.max("file_bytes")).alias(
            "lacks_line_end"
        ),
    )
    return _flag_truncated_files(file_stats)


def _deduplicate_copied_files(
    raw_lines: DataFrame, file_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the lines of files flagged as ``copied``, and return all lines and the updated file statistics.

    Duplicates only occur when several folders contain a file with the same name, so other files are not checked.
    """
    duplicate_file_keys = materialize(file_stats.filter("copied").select(*FILE_KEY))
    deduped_lines = materialize(
        raw_lines.join(duplicate_file_keys, FILE_KEY, "semi").dropDuplicates(LINE_KEY)
    )
    all_lines = raw_lines.join(duplicate_file_keys, FILE_KEY, "anti").unionByName(
        deduped_lines
    )
    return all_lines, materialize(
        file_stats.filter(~col("copied")).unionByName(_summarize_files(deduped_lines))
    )


def _flag_truncated_files(file_stats: DataFrame) -> DataFrame:
    """Flag uncompressed files as truncated (``cut``) if the last line is malformed and has no trailing newline.

    That line is subtracted from the file's totals. It is not a valid event, so the task totals need no adjustment.
    """
    is_truncated = (
        (col("codec") == UNCOMPRESSED) & col("last_is_bad") & col("lacks_line_end")
    )
    truncated_line_count = is_truncated.cast("int")
    return file_stats.withColumns(
        {
            "cut": is_truncated,
            "damaged": col("damaged") | is_truncated,
            "n_lines": col("n_lines") - truncated_line_count,
            "text_bytes": col("text_bytes")
            - truncated_line_count * zero_if_null("last_bytes"),
            "bad_lines": col("bad_lines") - truncated_line_count,
        }
    )
