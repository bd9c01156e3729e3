"""Tests for stored reports and merges, including that loads are idempotent and order-independent."""

import csv

import pytest
from pyspark.sql.functions import col

from shufflescope.archive.curves import pivot_runtimes
from shufflescope.archive.intake import archive_report, read_report_table
from shufflescope.archive.labels import repair_labels
from shufflescope.archive.run_table import RunTable
from shufflescope.archive.sql import MERGE_RUN_TABLES_SQL
from shufflescope.eventlog.runs import build_run_report, write_run_tables
from shufflescope.eventlog.sql import EVENT_LOG_TASKS_SQL, EVENTS
from shufflescope.eventlog.tables import load_tasks
from shufflescope.history import queries as history
from shufflescope.history.application_table import ApplicationTable
from shufflescope.history.publish import Report
from shufflescope.history.sql import UPSERT_APPLICATIONS_SQL
from shufflescope.sources.tables import load_table, load_tables
from tests.support.awkward import MALFORMED_DOCUMENTS
from tests.support.labs import write_text
from tests.support.results import assert_matches_sql, collect_sorted_rows


def read_csv_rows(folder):
    rows = []
    for path in sorted(folder.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def count_stored_rows(spark, folder):
    return spark.read.option("recursiveFileLookup", "true").parquet(str(folder)).count()


@pytest.mark.parametrize(
    "batches",
    [["poll_id = 5", "poll_id != 5"], ["poll_id > 5", "poll_id = 4", "poll_id = 5"]],
)
def test_poll_merge_is_idempotent_and_order_independent(
    spark, awkward_lab, tmp_path, batches
):
    applications_df, polls_df = load_tables(
        spark, awkward_lab, "applications", "app_polls"
    )
    for batch_filter in batches:
        table = ApplicationTable(spark, str(tmp_path))
        table.start_from(applications_df)
        table.merge(polls_df.filter(batch_filter))
    count_before = count_stored_rows(spark, tmp_path / "rows")
    table.merge(polls_df)
    assert count_stored_rows(spark, tmp_path / "rows") == count_before
    assert_matches_sql(table.read(), awkward_lab, UPSERT_APPLICATIONS_SQL)
    assert table.read().filter("app_id = 'retried'").first() == (
        "retried",
        "first",
        "raw",
        None,
        True,
        5,
    )
    assert table.unreadable_polls().count() == len(MALFORMED_DOCUMENTS) + 1


@pytest.mark.parametrize(
    "sources", [["spill", "shuffle", "runtime"], ["runtime", "spill", "shuffle"]]
)
def test_run_table_merge_is_idempotent_and_order_independent(
    spark, awkward_lab, tmp_path, sources
):
    table = RunTable(spark, str(tmp_path))
    runs_by_source = {
        source: load_table(spark, awkward_lab, f"{source}_runs") for source in sources
    }
    for source in sources:
        table.merge(**{source: runs_by_source[source]})
    count_before = count_stored_rows(spark, tmp_path)
    table.merge(**runs_by_source)
    assert count_stored_rows(spark, tmp_path) == count_before
    assert_matches_sql(table.read(), awkward_lab, MERGE_RUN_TABLES_SQL)
    with pytest.raises(ValueError, match="memory"):
        table.merge(memory=runs_by_source["spill"])


def test_reloading_logs_adds_only_new_lines(spark, awkward_lab, tmp_path):
    log_df = load_table(spark, awkward_lab, "event_log")
    for batch_df in (log_df.filter("line_no < 15"), log_df, log_df):
        tasks_df = load_tasks(
            batch_df, str(tmp_path / "tasks"), str(tmp_path / "damaged")
        )
    assert_matches_sql(tasks_df, awkward_lab, EVENT_LOG_TASKS_SQL)
    malformed_sql = f"WITH {EVENTS} SELECT DISTINCT l.* FROM event_log l JOIN events USING (app_id, line_no) WHERE e IS NULL"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "damaged")), awkward_lab, malformed_sql
    )


def test_every_benchmark_run_is_in_the_spill_table_or_reported_as_dropped(
    spark, awkward_lab, tmp_path
):
    Report(str(tmp_path)).write_spill(
        *load_tables(spark, awkward_lab, "applications", "stage_lists", "stage_details")
    )
    included_ids = [row["app_id"] for row in read_csv_rows(tmp_path / "spill")]
    drop_reasons = {
        row["app_id"]: row["problem"]
        for row in read_csv_rows(tmp_path / "spill_dropped")
    }
    runs = history.filter_name_prefix(spark, awkward_lab).collect()
    assert sorted([*included_ids, *drop_reasons]) == sorted(row.app_id for row in runs)
    assert (drop_reasons["name-1"], drop_reasons["no-user"]) == (
        "unreadable",
        "missing",
    )


@pytest.mark.parametrize(
    "report", [history.shuffle_volume_report, history.spill_report]
)
def test_report_with_limit_includes_only_latest_runs(spark, stored_lab, report):
    latest_app_ids = {
        row.app_id for row in history.latest_runs(spark, stored_lab).collect()
    }
    expected = [
        row
        for row in collect_sorted_rows(report(spark, stored_lab))
        if row[0] in latest_app_ids
    ]
    assert (
        expected
        and collect_sorted_rows(report(spark, stored_lab, latest=36)) == expected
    )


def test_runtime_report_with_limit_does_not_filter_by_app_name(spark, awkward_lab):
    report_df = history.runtime_report(spark, awkward_lab, latest=2)
    assert [row[:2] for row in collect_sorted_rows(report_df)] == [
        ("name-19", ""),
        ("name-20", None),
    ]


def test_write_run_tables_writes_csv_with_header(spark, awkward_lab, tmp_path):
    write_run_tables(
        build_run_report(load_table(spark, awkward_lab, "event_log")).filter(
            "app_id = 'busy'"
        ),
        str(tmp_path),
    )
    (runtime,), (shuffle,), (spill,) = (
        read_csv_rows(tmp_path / name) for name in ("runtime", "shuffle", "spill")
    )
    assert (runtime["workload"], runtime["size_tag"], runtime["runtime_sec"]) == (
        "sort-skew",
        "2m",
        "8.0",
    )
    assert (shuffle["app_id"], shuffle["shuffle_write_mb"]) == ("busy", "0.062")
    assert float(spill["spill_disk_mb"]) == 3 / 2**20


def test_repair_labels_is_idempotent(spark, awkward_lab):
    repaired_df = repair_labels(load_table(spark, awkward_lab, "runtime_runs"))
    assert not repaired_df.filter(col("repaired")).isEmpty()
    assert collect_sorted_rows(
        repair_labels(repaired_df).drop("repaired")
    ) == collect_sorted_rows(repaired_df.drop("repaired"))


def test_archive_report_adds_history_reports_and_preserves_existing_runs(
    spark, awkward_lab, tmp_path
):
    applications_df, stage_lists_df, stage_details_df = load_tables(
        spark, awkward_lab, "applications", "stage_lists", "stage_details"
    )
    report = Report(str(tmp_path / "report"))
    report_tables = {
        "runtime_runs": report.write_runtime(applications_df),
        "shuffle_runs": report.write_shuffle(applications_df, stage_lists_df),
        "spill_runs": report.write_spill(
            applications_df, stage_lists_df, stage_details_df
        ),
    }
    write_text(
        tmp_path / "spill_runs" / "old.csv",
        ["header", "old,1,Bench-hash-sort-2m,hash,sort,2m,0,0"],
    )
    archive_report(spark, report.folder, 4, str(tmp_path))
    assert (
        load_table(spark, str(tmp_path), "spill_runs").filter("campaign_id = 1").count()
        == 1
    )
    for name, report_df in report_tables.items():
        archived_df = load_table(spark, str(tmp_path), name).filter("campaign_id = 4")
        assert collect_sorted_rows(
            archived_df.drop("campaign_id")
        ) == collect_sorted_rows(report_df.drop("complete"))


def test_mislabelled_external_csv_pivots_correctly(spark, tmp_path):
    lines = [
        "app_id,name,manager,workload,size,start,end,runtime_sec",
        "a,Trial-hash-sort-skew-16m,hash,sort,skew,,,40.0",
        "b,Trial-sort-sort-skew-16m,sort,sort,skew,,,43.0",
        "c,Trial-sort-sort-16m,sort,sort,16m,,,28.5",
    ]
    runs_df = read_report_table(
        spark, write_text(tmp_path / "runs.csv", lines), "runtime", 1
    )
    assert collect_sorted_rows(pivot_runtimes(runs_df)) == [(1, 16, None, 28.5, 41.5)]
