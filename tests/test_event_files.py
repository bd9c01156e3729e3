"""Tests for event log directories: codecs, corrupt files and line deduplication. All corrupt files are synthetic."""

import bz2
import gzip
import json
import random

import pytest

from shufflescope.eventlog import queries
from shufflescope.eventlog.archive import load_archive
from shufflescope.eventlog.events import task_ends
from shufflescope.eventlog.tables import load_tasks
from shufflescope.session import session_settings
from shufflescope.sources.event_files import (
    read_event_log,
    read_log_lines,
    write_rolling_logs,
)
from shufflescope.sources.literals import create_dataframe
from shufflescope.sources.log_codecs import (
    SPARK_CODECS,
    CorruptFileError,
    compress,
    decompress,
)
from shufflescope.workloads.measure import recorded_events
from tests.support.listener_events import app_end, app_start, task_end
from tests.support.results import physical_plan, collect_sorted_rows


def to_json_lines(events):
    return "".join(f"{json.dumps(event)}\n" for event in events).encode()


def write_bytes(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def make_mixed_content():
    rng = random.Random(1)
    repeated_bytes = b"".join(
        bytes([length % 251]) * length for length in range(250, 560)
    )
    return (
        to_json_lines(task_end(task, run=task) for task in range(300))
        + rng.randbytes(70_000)
        + repeated_bytes
    )


def jvm_codec(spark, name):
    return spark._jvm.org.apache.spark.io.CompressionCodec.createCodec(
        spark._jsc.sc().getConf(), name
    )


def count_shuffle_records(spark, event_log_dir):
    tasks_df = task_ends(read_event_log(spark, str(event_log_dir)), "read_records")
    return sum(task.read_records for task in tasks_df.collect())


@pytest.mark.parametrize("codec", SPARK_CODECS)
def test_codecs_are_compatible_with_spark_jvm_codecs(spark, codec):
    content = make_mixed_content()
    java_io = spark._jvm.java.io
    jvm_input = java_io.ByteArrayInputStream(compress(codec, content))
    assert (
        bytes(jvm_codec(spark, codec).compressedInputStream(jvm_input).readAllBytes())
        == content
    )

    jvm_output = java_io.ByteArrayOutputStream()
    stream = jvm_codec(spark, codec).compressedContinuousOutputStream(jvm_output)
    stream.write(content[:10])
    stream.flush()
    stream.write(content[10:])
    stream.close()
    assert (
        b"".join(
            decompress(
                codec, bytes(jvm_output.toByteArray()) + compress(codec, content)
            )
        )
        == 2 * content
    )


@pytest.mark.parametrize("codec", SPARK_CODECS)
def test_corrupt_input_always_raises_corrupt_file_error(codec):
    rng = random.Random(2)
    compressed = compress(codec, to_json_lines(map(task_end, range(60))))
    for _ in range(300):
        offset = rng.randrange(len(compressed))
        with pytest.raises(CorruptFileError):
            list(
                decompress(
                    codec,
                    compressed[:offset]
                    + rng.randbytes(1)
                    + compressed[offset + 1 :]
                    + b"?",
                )
            )


def test_reads_spark_written_logs_for_every_codec_and_layout(spark, tmp_path):
    jvm, jvm_context = spark._jvm, spark._jsc.sc()
    log_formats = [
        (codec, rolling) for codec in SPARK_CODECS for rolling in (False, True)
    ]
    for codec, rolling in log_formats:
        conf = jvm_context.getConf().set("spark.eventLog.compression.codec", codec)
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            f"app-{codec}-{int(rolling)}",
            jvm_context.applicationAttemptId(),
            jvm.java.net.URI(tmp_path.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", str(rolling)),
            jvm_context.hadoopConfiguration(),
        )
        listener.start()
        listener.stop()
    lines = read_log_lines(spark, str(tmp_path)).collect()
    assert sorted(
        (row.app_id, row.roll, json.loads(row.line)["Event"]) for row in lines
    ) == sorted(
        (f"app-{codec}-{int(rolling)}", int(rolling), "SparkListenerLogStart")
        for codec, rolling in log_formats
    )


def test_corrupt_logs_keep_application_row_and_complete_lines(spark, tmp_path):
    text = to_json_lines(
        [
            app_start("crashed", 0),
            *(task_end(task, run=task * 7919) for task in range(2000)),
        ]
    )
    files = {codec: compress(codec, text) for codec in SPARK_CODECS} | {
        "gz": gzip.compress(text)
    }
    for codec, content in files.items():
        write_bytes(tmp_path / f"event_log/whole-{codec}.{codec}", content)
        write_bytes(
            tmp_path / f"event_log/cut-{codec}.{codec}", content[: len(content) // 2]
        )
        write_bytes(
            tmp_path / f"event_log/garbled-{codec}.{codec}", b"????" + content[4:]
        )
    write_bytes(
        tmp_path / "event_log/cut-between-blocks.snappy",
        compress("snappy", text[:-100]),
    )
    write_bytes(tmp_path / "event_log/garbled-to-nothing", b"")

    applications = queries.event_log_applications(spark, str(tmp_path)).collect()
    assert len(applications) == 17
    for row in applications:
        kind = row.app_id.split("-")[0]
        assert (row.name, row.bad_lines) == (
            None if kind == "garbled" else "crashed",
            int(kind != "whole"),
        ), row
        assert {
            "whole": row.n_lines == 2001,
            "cut": 500 < row.n_lines <= 2001,
            "garbled": row.n_lines == 1,
        }[kind], row


def test_missing_file_fails_the_job(spark, tmp_path):
    write_bytes(tmp_path / "app-1.zstd", compress("zstd", b"{}\n"))
    with session_settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        log_df = read_event_log(spark, str(tmp_path))
        (tmp_path / "app-1.zstd").unlink()
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            log_df.collect()


@pytest.mark.parametrize("ending", ["", ".lz4"])
def test_incremental_load_adds_only_new_lines_after_rolled_file_expires(
    spark, tmp_path, ending
):
    tasks_path, quarantine_path, lines_path = (
        str(tmp_path / name) for name in ("tasks", "quarantine", "lines")
    )
    for rolls in [(1, 2), (2, 3)]:
        log_dir = tmp_path / f"from-roll-{rolls[0]}"
        for roll in rolls:
            text = to_json_lines(task_end(10 * roll + task) for task in range(10))
            write_bytes(
                log_dir / f"eventlog_v2_a/events_{roll}_a{ending}",
                compress("lz4", text) if ending else text,
            )
        stored_df = load_tasks(
            read_event_log(spark, str(log_dir)), tasks_path, quarantine_path
        )
        load_archive(spark, str(log_dir), lines_path)
    assert sorted(row.task_id for row in stored_df.collect()) == list(range(10, 40))
    assert sorted(
        10 * row.roll + row.place for row in spark.read.parquet(lines_path).collect()
    ) == list(range(10, 40))


def test_superseded_log_files_do_not_affect_totals(spark, tmp_path):
    events = [
        app_start("Bench-sort-sort-2m", 0),
        task_end(1, written=10 * 2**20),
        app_end(5),
    ]
    for name in ("a", "b.zstd", "eventlog_v2_c/events_2_c.compact"):
        write_bytes(
            tmp_path / "event_log" / name,
            (
                compress("zstd", to_json_lines(events))
                if "zstd" in name
                else to_json_lines(events)
            ),
        )
    for name in (
        "a.inprogress",
        "b.inprogress",
        "eventlog_v2_c/events_1_c",
        "eventlog_v2_c/events_2_c",
    ):
        write_bytes(tmp_path / "event_log" / name, b"\n" + to_json_lines(events[:2]))
    report_df = queries.event_log_run_report(spark, str(tmp_path))
    assert collect_sorted_rows(report_df.select("app_id", "shuffle_write_mb")) == [
        ("a", 10),
        ("b", 10),
        ("c", 10),
    ]


def test_partial_line_is_stored_only_when_complete(spark, tmp_path):
    text = (
        to_json_lines([task_end(1, written=3), task_end(2, written=4)]) + b"bad line\n"
    )
    table_path = str(tmp_path / "table")
    write_bytes(tmp_path / "early/a.inprogress", text[:-30])
    write_bytes(tmp_path / "late/a", text)
    partial_report, final_report = (
        collect_sorted_rows(load_archive(spark, str(tmp_path / name), table_path))
        for name in ("early", "late")
    )
    assert partial_report == [("a", 0, "none", True, 1, text.index(b"\n"), 0, 1, 3)]
    assert final_report == [("a", 0, "none", False, 3, len(text) - 3, 1, 2, 7)]
    assert [
        row.line for row in sorted(spark.read.parquet(table_path).collect())
    ] == text.decode().splitlines()


def test_load_report_does_not_rescan_lines(spark, tmp_path):
    write_bytes(tmp_path / "logs/a", to_json_lines(map(task_end, range(50))))
    report_df = load_archive(spark, str(tmp_path / "logs"), str(tmp_path / "table"))
    assert spark.read.parquet(*report_df.inputFiles()).count() == 1
    assert "Exchange" not in physical_plan(report_df)


@pytest.mark.parametrize("logs", ["logs", "logs/*"])
def test_last_line_counts_as_truncated_only_if_unterminated_and_invalid(
    spark, tmp_path, logs
):
    event = json.dumps(task_end(1, written=3)).encode()
    table_path = str(tmp_path / "table")
    files = {
        "bad": b"[]\nnull\n",
        "blank": b"\n\n",
        "cut": b"bad\n" + event + '\n{"字'.encode(),
        "empty": b"",
        "garbled.lz4": b"????",
        "only-cut": event[:-1],
        "packed.zstd": compress("zstd", b"bad"),
        "unended": b"bad\n" + event,
    }
    for name, content in files.items():
        write_bytes(tmp_path / "logs" / name, content)
    report_df = load_archive(spark, str(tmp_path / logs), table_path)
    assert collect_sorted_rows(report_df) == [
        ("bad", 0, "none", False, 2, 6, 2, 0, 0),
        ("blank", 0, "none", False, 2, 0, 2, 0, 0),
        ("cut", 0, "none", True, 2, 3 + len(event), 1, 1, 3),
        ("empty", 0, "none", True, 0, 0, 0, 0, 0),
        ("garbled", 0, "lz4", True, 0, 0, 0, 0, 0),
        ("only-cut", 0, "none", True, 0, 0, 0, 0, 0),
        ("packed", 0, "zstd", False, 1, 3, 1, 0, 0),
        ("unended", 0, "none", False, 2, 3 + len(event), 1, 1, 3),
    ]
    stored_df = spark.read.parquet(table_path)
    assert stored_df.columns == ["app_id", "roll", "place", "line_no", "line"]
    assert collect_sorted_rows(stored_df.select("app_id", "place")) == sorted(
        (row.app_id, position)
        for row in report_df.collect()
        for position in range(row.n_lines)
    )


@pytest.mark.parametrize("folders", [["logs"], ["logs", "logs/backup"]])
def test_load_does_not_shuffle_lines_of_files_without_duplicates(
    spark, tmp_path, folders
):
    write_bytes(
        tmp_path / "logs/long.zstd",
        compress("zstd", to_json_lines(map(task_end, range(2000)))),
    )
    for folder in folders:
        write_bytes(tmp_path / folder / "short", to_json_lines([task_end(1)]))
    (recording_dir := tmp_path / "recording").mkdir()
    with recorded_events(spark, str(recording_dir)):
        report_df = load_archive(spark, str(tmp_path / "logs"), str(tmp_path / "table"))
        assert collect_sorted_rows(report_df.select("app_id", "n_lines")) == [
            ("long", 2000),
            ("short", 1),
        ]
    assert 0 < count_shuffle_records(spark, recording_dir) < 100


@pytest.mark.parametrize("logs", ["logs", "logs/*"])
def test_deduplicates_lines_of_files_copied_across_directories(spark, tmp_path, logs):
    line = to_json_lines([task_end(1, written=3)])
    table_path = str(tmp_path / "table")
    copies = {
        "alone": [2 * line],
        "cut": [line + line[:-9]] * 2,
        "empty": [b""] * 2,
        "events_1_rolled.lz4": [compress("lz4", 2 * line)] * 3,
        "events_2_rolled.lz4": [compress("lz4", line)],
        "garbled.lzf": [b"????"] * 2,
        "grown": [line, 3 * line],
        "odd-end": [line + b"bad\n"] * 2,
    }
    for name, contents in copies.items():
        for folder, content in enumerate(contents):
            write_bytes(tmp_path / f"logs/{folder}/{name}", content)
    line_length = len(line) - 1
    for _ in range(2):
        report_df = load_archive(spark, str(tmp_path / logs), table_path)
        assert collect_sorted_rows(report_df) == [
            ("alone", 0, "none", False, 2, 2 * line_length, 0, 2, 6),
            ("cut", 0, "none", True, 1, line_length, 0, 1, 3),
            ("empty", 0, "none", True, 0, 0, 0, 0, 0),
            ("garbled", 0, "lzf", True, 0, 0, 0, 0, 0),
            ("grown", 0, "none", False, 3, 3 * line_length, 0, 3, 9),
            ("odd-end", 0, "none", False, 2, line_length + 3, 1, 1, 3),
            ("rolled", 1, "lz4", False, 2, 2 * line_length, 0, 2, 6),
            ("rolled", 2, "lz4", False, 1, line_length, 0, 1, 3),
        ]
        assert collect_sorted_rows(
            spark.read.parquet(table_path).select("app_id", "roll", "place")
        ) == sorted(
            (row.app_id, row.roll, position)
            for row in report_df.collect()
            for position in range(row.n_lines)
        )


def test_rolling_logs_round_trip(spark, tmp_path):
    rows = [
        (app_id, roll, codec, position, line)
        for app_id, codec in zip(
            ["a/../b c+%41", "é.zstd", "", "_events_3_x.inprogress"], SPARK_CODECS
        )
        for roll in (1, 12)
        for position, line in enumerate(["\ufeff{}", "", "\u2028\x0b\x85字", " "])
    ]
    lines_df = create_dataframe(
        spark, rows, "app_id STRING, roll INT, codec STRING, place BIGINT, line STRING"
    )
    write_rolling_logs(lines_df, str(tmp_path / "new logs"))
    assert sorted(
        read_log_lines(spark, str(tmp_path / "new logs"))
        .select(lines_df.columns)
        .collect()
    ) == sorted(rows)


def test_archive_files_are_not_listed_on_driver(spark, tmp_path):
    text = to_json_lines([task_end(1, written=3)])
    log_dir = tmp_path / "logs"
    for index in range(600):
        codec = SPARK_CODECS[index % len(SPARK_CODECS)]
        write_bytes(
            log_dir / f"eventlog_v2_a{index}/events_1_a{index}.{codec}",
            compress(codec, text),
        )
        write_bytes(log_dir / f"plain{index}", text)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    report_rows = load_archive(spark, str(log_dir), str(tmp_path / "table")).collect()
    assert [(row.damaged, row.n_lines, row.write_bytes) for row in report_rows] == [
        (False, 1, 3)
    ] * 1200
    assert files_discovered.getCount() - initial_count < 600


@pytest.mark.parametrize("split", ["1k", "128m"])
def test_local_and_hadoop_only_filesystems_return_same_lines(spark, tmp_path, split):
    text = to_json_lines(map(task_end, range(40)))
    log_dir = tmp_path / "all logs"
    files = {
        "long [1]*+%41.inprogress": text,
        "deep/er/_day=1/marked": b"\xef\xbb\xbfa\r\nb\rc\n\n\xff\xfe\nunended",
        "eventlog_v2_r/events_1_r.lzf": compress("lzf", text),
        "eventlog_v2_r/events_2_r.lzf": b"",
        "eventlog_v2_r/appstatus_r": b"",
        "repacked.bz2": bz2.compress(text),
    }
    for name, content in (
        files | dict.fromkeys([".a", "_b", "_c/d", "e._COPYING_"], text)
    ).items():
        write_bytes(log_dir / name, content)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.logs{split}.link./in", tmp_path.as_uri()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        local_df, viewfs_df = (
            read_log_lines(spark, path)
            for path in (str(log_dir), f"viewfs://logs{split}/in/all logs")
        )
        assert local_df.dtypes == viewfs_df.dtypes
        assert local_df.count() == viewfs_df.count() == 127
        assert local_df.exceptAll(viewfs_df).count() == 0
