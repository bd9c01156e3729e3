"""End-to-end tests for CLI commands, from argument parsing to output files."""

import re
from pathlib import Path

import pytest

from shufflescope import catalog, cli
from shufflescope.archive.queries import workload_summary
from tests.support.labs import write_text, read_output_lines


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = cli.parse_arguments([str(arg) for arg in argv])
        args.handler(spark, args)

    return run_command


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert all(
        name in output and query.__doc__ in output
        for name, query in catalog.get_all_queries().items()
    )


def test_documentation_covers_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", docs, re.MULTILINE) == list(
        catalog.get_all_queries()
    )


@pytest.mark.parametrize(
    ("words", "name"),
    [
        ("run in out hash sort-skew 64m", "Bench-hash-sort-skew-64m"),
        ("pairs in out group", "Bench-group"),
    ],
)
def test_application_name_matches_report_format(words, name):
    assert cli.build_application_name(cli.parse_arguments(words.split())) == name


@pytest.mark.parametrize(
    "words",
    [
        "run in out hash join 2m",
        "pairs in out sort",
        "query nothing lab",
        "follow campaign-progress in out",
    ],
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        cli.parse_arguments(words.split())


def test_benchmark_pipeline_end_to_end(spark, run, tmp_path):
    run("generate", 50, tmp_path / "data")
    run("run", tmp_path / "data", tmp_path / "results", "hash", "sort", "1m")
    assert read_output_lines(
        tmp_path / "results" / "hash_sort_1m"
    ) == read_output_lines(tmp_path / "data")

    run("ladder", tmp_path / "record_lines", "--steps", "10:1m", "20:2m")
    run(
        "sweep",
        tmp_path / "record_lines",
        tmp_path / "results",
        "--workloads",
        "reduce",
    )
    for _ in range(2):
        run("archive", tmp_path / "results" / "report", tmp_path, 7)
    (summary,) = workload_summary(spark, str(tmp_path)).collect()
    assert summary[:4] == (7, "reduce", "sort", 2) and summary.min_sec > 0

    run("ingest", tmp_path / "record_lines", tmp_path / "typed")
    assert (
        spark.read.parquet(str(tmp_path / "typed")).filter("status = 'ok'").count()
        == 30
    )
    run(
        "query",
        "ladder_consistency",
        tmp_path,
        "--output",
        tmp_path / "check",
        "--format",
        "csv",
    )
    assert read_output_lines(tmp_path / "check")[1:] == ["1m,2m,10,0,0,0"]


def test_pair_sums_in_batch_and_streaming_modes(run, tmp_path, capsys):
    write_text(tmp_path / "pairs" / "a.txt", ["1,40", "1,2", "oops"])
    run(
        "pairs",
        tmp_path / "pairs",
        tmp_path / "sums",
        "group",
        "--quarantine",
        tmp_path / "bad",
    )
    assert (
        read_output_lines(tmp_path / "sums"),
        read_output_lines(tmp_path / "bad"),
    ) == (["(1,42)"], ["oops"])
    run("follow", "pair-sums", tmp_path / "pairs", tmp_path / "live")
    assert "42" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "folders", "expected"),
    [
        (
            "report",
            ["out"],
            ["out/runtime", "out/shuffle", "out/spill", "out/spill_dropped"],
        ),
        ("log-report", ["out"], ["out/runtime", "out/shuffle", "out/spill"]),
        ("repair", ["out"], ["out/runtime_runs", "out/shuffle_runs", "out/spill_runs"]),
        ("load-tasks", ["tasks", "bad"], ["tasks", "bad"]),
        (
            "merge-polls",
            ["out"],
            ["out/rows/*1-changes-*", "out/unreadable_polls/*-changes-*"],
        ),
        ("merge-runs", ["out"], ["out/*-changes-*"]),
        ("list-results", ["results", "out"], ["out"]),
    ],
)
def test_batch_jobs_write_expected_outputs(
    run, awkward_lab, tmp_path, command, folders, expected
):
    run(command, awkward_lab, *(tmp_path / folder for folder in folders))
    assert all(list(tmp_path.glob(f"{folder}/_SUCCESS")) for folder in expected)


def test_loaded_logs_are_queryable_as_event_log_table(run, tmp_path, capsys):
    write_text(
        tmp_path / "logs" / "app-7",
        ['{"Event": "SparkListenerApplicationStart", "App Name": "nightly"}'],
    )
    run(
        "load-logs",
        tmp_path / "logs",
        tmp_path / "lab" / "event_log.parquet",
        tmp_path / "report",
    )
    assert read_output_lines(tmp_path / "report")[-1] == "app-7,0,none,false,1,65,0,0,0"
    run("query", "event_log_applications", tmp_path / "lab")
    assert "nightly" in capsys.readouterr().out
