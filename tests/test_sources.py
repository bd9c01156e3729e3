"""Tests for raw file readers, stored tables and the shared workspace directory."""

import csv
import gzip
import json
import os
from itertools import product
from types import SimpleNamespace

import pytest
import zstandard

from shufflescope import workspace
from shufflescope.datasets import queries as datasets
from shufflescope.history import queries as history
from shufflescope.plans.grid import summarize_output_folders
from shufflescope.session import session_settings
from shufflescope.sources import csv_tables, history_files, keyed_table, text
from shufflescope.sources.event_files import read_event_log
from shufflescope.sources.keyed_table import KeyedTable
from shufflescope.sources.listings import list_result_files
from shufflescope.sources.literals import create_dataframe
from shufflescope.sources.tables import load_table
from shufflescope.streaming import queries as streaming
from shufflescope.workloads import queries as workloads
from tests.support.labs import make_line_rows, write_data_dir, write_text
from tests.support.results import physical_plan, collect_sorted_rows


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    tokens = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "é",
        "\u2028",
        "\x00",
        "\ufeff",
    ]
    names = [None, "", "null", "x" * 100_000]
    names += [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(tokens, repeat=length)
    ]
    rows = [(name, i / 7, name) for i, name in enumerate(names)]
    df = create_dataframe(spark, rows, "first STRING, mb DOUBLE, last STRING")
    assert (
        sorted(
            csv_tables.write_and_reload_csv(df, str(tmp_path / "csv")).collect(),
            key=lambda row: row.mb,
        )
        == rows
    )


def test_csv_is_compatible_with_other_tools(spark, tmp_path):
    name = 'export, "full"\nsecond line'
    csv_tables.write_csv(
        create_dataframe(spark, [(name, 1.5)], "name STRING, mb DOUBLE"),
        str(tmp_path / "ours"),
    )
    with next((tmp_path / "ours").glob("part-*")).open(newline="") as file:
        assert list(csv.reader(file)) == [["name", "mb"], [name, "1.5"]]

    with (tmp_path / "theirs.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["Name", "size_MB"], [name, 1.5], [None, None]])
    external_df = csv_tables.read_csv(
        spark, str(tmp_path / "theirs.csv"), "name STRING, mb DOUBLE"
    )
    assert external_df.collect() == [(name, 1.5), (None, None)]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"{i},{'x' * (i % 150)}" if i % 7 else "" for i in range(300)]
    write_text(tmp_path / "record_lines" / "dataset=048" / "a.csv", lines[:200])
    write_text(tmp_path / "record_lines" / "dataset=048" / "b.csv", lines[200:])
    write_text(tmp_path / "record_lines" / "dataset=2m" / "a.csv", lines[:3])
    write_text(tmp_path / "pair_lines" / "pairs.txt", lines)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records, pairs = (
            load_table(spark, str(tmp_path), name).collect()
            for name in ("record_lines", "pair_lines")
        )
    assert sorted((row.dataset, row.line_no, row.line) for row in records) == [
        (tag, line_no, line)
        for tag, count in [("048", 300), ("2m", 3)]
        for line_no, line in enumerate(lines[:count])
    ]
    assert sorted(
        (row.line_no, row.line) for row in pairs if row.file_name == "pairs.txt"
    ) == list(enumerate(lines))


def test_line_positions_are_stable_across_split_sizes_without_copying_lines(
    spark, tmp_path
):
    write_text(tmp_path / "part-00000", range(1, 3001))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = text.read_lines_in_order(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert lines_df.filter("position = int(line)").count() == 3000
        assert "hashpartitioning" not in physical_plan(lines_df)
    assert "line" not in spark.read.parquet(*lines_df.inputFiles()).columns


def test_pair_files_are_named_by_their_relative_path(spark, tmp_path):
    folder = tmp_path / "my lab+" / "pair_lines"
    names = ["a/part-00000", "b c/part-00000", "top"]
    for name in names:
        write_text(folder / name, ["1,1"])
    assert collect_sorted_rows(text.read_pair_files(spark, f"{folder}/")) == [
        (name, 0, "1,1") for name in names
    ]
    assert collect_sorted_rows(text.read_pair_files(spark, str(folder / "top"))) == [
        ("top", 0, "1,1")
    ]


def test_text_files_preserve_byte_order_marks(spark, tmp_path):
    records = ["\ufeff1,5,0", "2,5,3", "\ufeff\ufeff3,5,1"]
    pairs = ["\ufeff1,2", "1,5", "\ufeff1,2"]
    data_dir = write_data_dir(
        tmp_path,
        record_lines=make_line_rows("2m", records),
        pair_lines=make_line_rows("pairs", pairs),
    )
    assert sorted(
        row.line for row in datasets.scan_lines(spark, data_dir).collect()
    ) == sorted(records)
    assert [
        row.line for row in sorted(workloads.sort_skewed(spark, data_dir).collect())
    ] == [*records[::2], records[1]]
    assert [
        row.line for row in workloads.sort_by_id(spark, data_dir).collect()
    ] == records[1:2]
    assert [
        query(spark, data_dir).first().total
        for query in (workloads.sum_by_key, streaming.stream_sum_by_key)
    ] == [5, 5]


def test_read_datasets_rejects_files_outside_partition_folders(spark, tmp_path):
    write_text(tmp_path / "data.csv", ["1,2,3"])
    with pytest.raises(ValueError, match="folders"):
        text.read_datasets(spark, str(tmp_path))


def test_reads_plain_compressed_and_rolling_event_logs(spark, tmp_path):
    write_text(tmp_path / "app-1.inprogress", ["a", "", "b"])
    (tmp_path / "application_2_0001.gz").write_bytes(gzip.compress(b"c\n"))
    rolling_dir = tmp_path / "eventlog_v2_app-3"
    write_text(rolling_dir / "appstatus_app-3", [])
    for index in (2, 10):
        (rolling_dir / f"events_{index}_app-3.zstd").write_bytes(
            zstandard.compress(f"roll {index}\n".encode())
        )
    assert collect_sorted_rows(read_event_log(spark, str(tmp_path))) == [
        *(("app-1", line_no, line) for line_no, line in enumerate(["a", "", "b"])),
        ("app-3", 10 << 32, "roll 10"),
        ("app-3", 2 << 32, "roll 2"),
        ("application_2_0001", 0, "c"),
    ]


def test_recovers_lines_from_truncated_compressed_log(spark, tmp_path):
    # Simulate the truncated log of a crashed application.
    lines = [f"line {i * 7919}" for i in range(60_000)]
    compressed = zstandard.compress("\n".join(lines).encode())
    (tmp_path / "app-1.zstd").write_bytes(compressed[: len(compressed) // 2])
    *recovered_lines, error_marker = [
        row.line for row in sorted(read_event_log(spark, str(tmp_path)).collect())
    ]
    assert recovered_lines and recovered_lines == lines[: len(recovered_lines)]
    assert error_marker == "<damaged file: cut off>"


def test_reports_run_on_exported_json_documents(spark, tmp_path):
    # Synthetic exports, including one truncated document.
    attempt = {
        "startTime": "2026-03-09T14:05:31.250GMT",
        "endTime": "2026-03-09T14:05:33.000GMT",
        "sparkUser": "ann",
    }
    listing = [
        {"id": app_id, "name": "Bench-hash-sort-2m", "attempts": [attempt]}
        for app_id in ("007", "cut")
    ]
    documents = {
        "applications/list.json": listing,
        "app_polls/poll-0012.json": listing[:1],
        "stage_lists/app_id=007/stages.json": [
            {"stageId": 3, "attemptId": 1, "shuffleReadBytes": 2**20}
        ],
        "stage_details/app_id=007/stage_id=3/attempt_id=1/detail.json": {
            "tasks": {"1": {"taskMetrics": {"diskBytesSpilled": 2**19}}}
        },
    }
    for path, document in documents.items():
        write_text(tmp_path / path, [json.dumps(document, indent=2)])
    write_text(tmp_path / "stage_lists/app_id=cut/stages.json", ['[{"stageId": 0, '])

    data_dir = str(tmp_path)
    assert [
        (row[0], row[-1])
        for row in collect_sorted_rows(history.runtime_report(spark, data_dir))
    ] == [("007", 1.75), ("cut", 1.75)]
    assert [
        row[-3:]
        for row in collect_sorted_rows(history.shuffle_volume_report(spark, data_dir))
    ] == [(1, 0, True), (0, 0, False)]
    assert [
        row[-3:] for row in collect_sorted_rows(history.spill_report(spark, data_dir))
    ] == [(0, 0.5, True)]
    assert [
        row[:3]
        for row in collect_sorted_rows(history.scan_applications(spark, data_dir))
    ] == [(12, 1, "007")]
    assert collect_sorted_rows(history.unreadable_documents(spark, data_dir)) == [
        ("stage_lists", "cut/stages")
    ]


def test_truncated_pages_and_empty_documents_are_reported(spark, tmp_path, caplog):
    # Synthetic exports with truncated and empty documents.
    write_text(tmp_path / "applications/page-1.json", ['[{"id": "a"}]'])
    write_text(tmp_path / "applications/page-2.json", ['[{"id": "b"'])
    write_text(tmp_path / "app_polls/7.json", [])
    write_text(tmp_path / "stage_lists/app_id=a%3Ab/list", [])
    write_text(tmp_path / "stage_details/app_id=a/stage_id=3/attempt_id=1/detail", [])
    assert collect_sorted_rows(history.unreadable_documents(spark, str(tmp_path))) == [
        ("app_polls", "polls/7"),
        ("applications", "polls/2"),
        ("stage_details", "a/stages/3/1"),
        ("stage_lists", "a:b/stages"),
    ]
    assert (
        load_table(spark, str(tmp_path), "applications").count() == 1
        and "Unreadable pages" in caplog.text
    )


def test_read_applications_keeps_record_from_latest_page(spark, tmp_path):
    for name, fetched_at in [("new", 2_000), ("old", 1_000)]:
        path = write_text(
            tmp_path / f"{name}.json",
            [json.dumps([{"id": "a", "name": name}, {"name": "no id"}])],
        )
        os.utime(path, (fetched_at, fetched_at))
    assert collect_sorted_rows(
        history_files.read_applications(spark, str(tmp_path))
    ) == [("a", "new", None)]


def test_list_result_files_includes_hidden_files(spark, tmp_path):
    for path, lines in {
        "done/_SUCCESS": [],
        "done/part-0": ["abc"],
        "stopped/_temporary/0/part-0": ["x"],
    }.items():
        write_text(tmp_path / "1" / path, lines)
    files_df = list_result_files(
        create_dataframe(spark, [(1,), (2,)], "campaign_id BIGINT"), str(tmp_path)
    )
    assert collect_sorted_rows(summarize_output_folders(files_df)) == [
        (1, "done", True, 1, 4, False),
        (1, "stopped", False, 0, 0, True),
    ]


def test_keyed_table_upserts_compacts_and_ignores_interrupted_writes(spark, tmp_path):
    schema = "k INT, v STRING"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], compact_after=2)
    assert table.read().isEmpty()

    expected = {}
    for version, changes in enumerate(
        [{1: "a", 2: "a"}, {2: None, None: "b"}, {}, {1: "d", None: "d"}]
    ):
        # Simulate an interrupted write.
        write_text(
            tmp_path / f"{version:012d}-changes-stopped" / "part-0.parquet", ["cut off"]
        )
        assert table.upsert(
            create_dataframe(spark, list(changes.items()), schema), version
        )
        assert not table.upsert(
            create_dataframe(spark, [(1, "replayed")], schema), version
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.superseded_folders()) == 3


def test_upsert_folder_listing_does_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    listed_folders = []
    list_folders = keyed_table.finished_folders

    def list_folders_spy(*args):
        listed_folders.extend(names := list_folders(*args))
        return names

    monkeypatch.setattr(keyed_table, "finished_folders", list_folders_spy)
    counts = []
    for epochs in (1, 250):
        # Create synthetic folders for 20 versions per epoch.
        folder = tmp_path / str(epochs)
        for version in range(20 * epochs):
            write_text(
                folder / f"epoch-{version // 20 + 1}/{version:012d}-changes-0/_SUCCESS",
                [],
            )
            write_text(folder / f"_epochs/{version // 20 + 1}", [])
        table = KeyedTable(spark, str(folder), "k INT", ["k"])
        listed_folders.clear()
        table.upsert(create_dataframe(spark, [(1,)], "k INT"))
        counts.append(len(listed_folders))
        assert table.last_version() == 20 * epochs and table.read().collect() == [(1,)]
    assert counts == [20, 20]


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "kept"))
    dfs = workspace.materialize(spark.range(5)), spark.read.parquet(
        str(tmp_path / "kept")
    )
    paths = [df.inputFiles()[0].removeprefix("file://") for df in dfs]
    workspace.release_materialized(*dfs)
    assert list(map(os.path.exists, paths)) == [False, True]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
