"""Tests that streaming tables match batch results after every micro-batch, regardless of arrival order or restarts."""

import random

import pyarrow.parquet as pq
import pytest

from shufflescope.sources.tables import load_table
from shufflescope.streaming import progress, sql, telemetry, totals
from shufflescope.streaming.arrivals import read_table_stream, backfill
from shufflescope.streaming.launch import STATE_PARTITIONS_CONF
from tests.support.labs import (
    make_arrow_table,
    field_of,
    pair_of,
    read_table_rows,
    write_data_dir,
    write_text,
)
from tests.support.results import assert_matches_sql

LIVE_TABLES = [
    ("record_lines", totals.record_counts, sql.STREAM_COUNT_BY_KEY_SQL),
    ("pair_lines", totals.pair_sums, sql.STREAM_SUM_BY_KEY_SQL),
    ("event_log", telemetry.runs, sql.STREAM_RUN_TOTALS_SQL),
    ("event_log", telemetry.shuffle_windows, sql.STREAM_SHUFFLE_WINDOWS_SQL),
    ("event_log", telemetry.open_tasks, sql.STREAM_OPEN_TASKS_SQL),
    ("result_files", progress.campaign_progress, sql.STREAM_CAMPAIGN_PROGRESS_SQL),
]

PARSERS = {"record_lines": lambda line: field_of(line, 1), "pair_lines": pair_of}


def write_input_file(path, source, rows):
    if source in PARSERS:
        write_text(path, [row[-1] for row in rows])
    else:
        pq.write_table(make_arrow_table(source, rows), path)


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's commit files to simulate a crash between writing the batch and committing it."""
    commit_files = [
        *output_dir.glob(f"checkpoints/*/commits/{batch_id}"),
        *output_dir.glob(f"checkpoints/*/commits/.{batch_id}.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize(
    ("source", "build", "statement"),
    LIVE_TABLES,
    ids=[case[1].__name__ for case in LIVE_TABLES],
)
def test_stream_handles_out_of_order_input_restarts_and_replay(
    spark, awkward_lab, tmp_path, source, build, statement
):
    rows = read_table_rows(awkward_lab, source)
    random.Random(1).shuffle(rows)
    static_inputs = (
        [load_table(spark, awkward_lab, "campaigns")]
        if source == "result_files"
        else []
    )
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "live"
    ingested_rows = []
    input_dir.mkdir()

    for batch_id in range(3):
        write_input_file(input_dir / f"file-{batch_id}", source, rows[batch_id::3])
        ingested_rows += rows[batch_id::3]
        live_table = build(
            read_table_stream(spark, str(input_dir), source),
            str(output_dir),
            *static_inputs,
        )
        tables = {
            "campaigns": read_table_rows(awkward_lab, "campaigns"),
            source: ingested_rows,
        }
        snapshot_dir = write_data_dir(tmp_path / f"lab-{batch_id}", **tables)
        assert_matches_sql(live_table.catch_up(), snapshot_dir, statement)
        if batch_id == 1:
            delete_checkpoint_commit(output_dir, batch_id)

    if source in PARSERS:
        malformed_lines = sorted(
            line for *_, line in rows if PARSERS[source](line) is None
        )
        assert (
            sorted(row.line for row in live_table.quarantined().collect())
            == malformed_lines
        )


def test_running_stream_writes_only_updated_keys(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_text(input_dir / "first", ["1,5", "2,7", "3,1"])
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    live_table = totals.pair_sums(
        read_table_stream(spark, str(input_dir), "pair_lines"), str(tmp_path / "live")
    )
    queries = live_table.start(processingTime="100 milliseconds")
    try:
        queries[0].processAllAvailable()
        write_text(tmp_path / "second", ["2,-7"])
        (tmp_path / "second").rename(input_dir / "second")
        queries[0].processAllAvailable()
        assert sorted(live_table.read().collect()) == [(1, 5, 1), (2, 0, 2), (3, 1, 1)]
    finally:
        for query in queries:
            query.stop()
    assert spark.read.parquet(
        str(max((tmp_path / "live" / "table").iterdir()))
    ).collect() == [(2, 0, 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_backfill_runs_in_multiple_micro_batches(spark, awkward_lab, tmp_path):
    totals.pair_sums(
        backfill(spark, awkward_lab, "pair_lines"), str(tmp_path)
    ).catch_up()
    assert len(list((tmp_path / "table").iterdir())) == 3


def test_state_partitions_default_to_session_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(STATE_PARTITIONS_CONF)
    session.conf.set("spark.sql.shuffle.partitions", "3")
    write_text(tmp_path / "inbox" / "first", ["1,5"])
    totals.pair_sums(
        read_table_stream(session, str(tmp_path / "inbox"), "pair_lines"),
        str(tmp_path / "live"),
    ).catch_up()
    assert len(list(tmp_path.glob("live/checkpoints/table/state/0/[0-9]*"))) == 3
