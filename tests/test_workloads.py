"""Tests for the file-to-file workload jobs, verified through their output files."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shufflescope.datasets import generate
from shufflescope.eventlog import events
from shufflescope.operators.layout import sort_scan
from shufflescope.operators.parsing import filter_valid_fields
from shufflescope.session import session_settings
from shufflescope.sources.event_files import read_event_log
from shufflescope.sources.text import read_datasets, read_lines
from shufflescope.workloads import jobs, layouts, measure, queries, sweep
from shufflescope.workloads.jobs import Destination
from tests.support.labs import (
    field_of,
    read_lines_by_file,
    make_line_rows,
    pair_of,
    read_table_rows,
    write_data_dir,
    write_text,
    read_output_lines,
)
from tests.support.results import collect_sorted_rows

# Lexicographic and numeric order differ for both sort keys.
RECORDS = ["10,7,1", "2,7,900", "1,30,1", "9,7,10", "3,0,2"]


@pytest.fixture
def many_files(spark):
    """Simulate large data by spreading small outputs over many tasks and reading small files in many splits."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def scan(spark, tmp_path):
    return lambda lines: read_lines(spark, write_text(tmp_path / "input.txt", lines))


def test_record_workloads(scan, tmp_path):
    for workload in jobs.KEY_FIELDS:
        jobs.run_record_workload(
            scan(RECORDS), workload, Destination(str(tmp_path / workload))
        )
        assert (tmp_path / workload / "_SUCCESS").exists()
    assert sorted(read_output_lines(tmp_path / "reduce")) == [
        "(0,1)",
        "(30,1)",
        "(7,3)",
    ]
    assert read_output_lines(tmp_path / "sort") == [
        "1,30,1",
        "2,7,900",
        "3,0,2",
        "9,7,10",
        "10,7,1",
    ]
    assert read_output_lines(tmp_path / "sort-skew")[2:] == [
        "3,0,2",
        "9,7,10",
        "2,7,900",
    ]


@pytest.mark.parametrize("operation", jobs.PAIR_OPERATIONS)
def test_pair_sums_do_not_overflow_int32(scan, tmp_path, operation):
    jobs.run_pair_workload(
        scan(["1,2147483647", "+1,01,", "2,-7"]),
        operation,
        Destination(str(tmp_path / "out")),
    )
    assert sorted(read_output_lines(tmp_path / "out")) == ["(1,2147483648)", "(2,-7)"]


@pytest.mark.parametrize(
    ("run", "name", "good", "bad"),
    [
        (jobs.run_record_workload, "reduce", "x,7,y", "1, 7,1"),
        (jobs.run_record_workload, "sort", "7", "2147483648,1,1"),
        (jobs.run_record_workload, "sort-skew", ",,7,", "1,2"),
        (jobs.run_pair_workload, "reduce", "1,2,", "1,2,3"),
        (jobs.run_pair_workload, "group", "1,2", ""),
    ],
)
def test_malformed_line_fails_strict_job_and_is_otherwise_quarantined(
    scan, tmp_path, run, name, good, bad
):
    with pytest.raises(Exception, match="Malformed line"):
        run(scan([good, bad]), name, Destination(str(tmp_path / "strict")))
    assert not (tmp_path / "strict" / "_SUCCESS").exists()

    run(
        scan([good, bad, bad]),
        name,
        Destination(str(tmp_path / "out"), str(tmp_path / "bad")),
    )
    assert read_output_lines(tmp_path / "bad") == [bad, bad]
    assert len(read_output_lines(tmp_path / "out")) == 1


def test_existing_output_is_replaced_only_with_overwrite(scan, tmp_path):
    output_dir = tmp_path / "out"
    quarantine_dir = tmp_path / "bad"
    write_text(output_dir / "part-old", ["old"])
    with pytest.raises(FileExistsError):
        jobs.run_record_workload(
            scan(["1,2,3"]), "reduce", Destination(str(output_dir), str(quarantine_dir))
        )
    assert read_output_lines(output_dir) == ["old"] and not quarantine_dir.exists()

    jobs.run_record_workload(
        scan(["1,2,3"]), "reduce", Destination(str(output_dir), overwrite=True)
    )
    assert read_output_lines(output_dir) == ["(2,1)"]


def test_unknown_workload_or_operation_raises(scan, tmp_path):
    with pytest.raises(ValueError, match="Unknown workload 'group'"):
        jobs.run_record_workload(scan([]), "group", Destination(str(tmp_path / "out")))
    with pytest.raises(ValueError, match="Unknown operation 'sort'"):
        jobs.run_pair_workload(scan([]), "sort", Destination(str(tmp_path / "out")))


@pytest.mark.parametrize(("spread", "is_even"), [(True, True), (False, False)])
def test_spread_hot_keys_balances_duplicate_lines_across_sort_tasks(
    scan, tmp_path, spread, is_even
):
    lines = ["5,5,1"] * 8000 + [f"{n},0,{n}" for n in range(2000)]
    jobs.sort_records(
        scan(lines),
        ["skew_key"],
        Destination(str(tmp_path / "out")),
        8,
        spread_hot_keys=spread,
    )
    assert (
        max(map(len, read_lines_by_file(tmp_path / "out"))) < 1.5 * len(lines) / 8
    ) == is_even
    keys = [field_of(line, 2) for line in read_output_lines(tmp_path / "out")]
    assert keys == sorted(field_of(line, 2) for line in lines)


def test_sort_recovers_from_lost_shuffle_files(spark, scan, many_files):
    lines = [f"{i},0,{1 if i % 5 else i}" for i in range(10_000)]
    sorted_rdd = sort_scan(
        filter_valid_fields(scan(lines), "skew_key"), ["skew_key"], partitions=8
    ).rdd
    first_half = spark.sparkContext.runJob(sorted_rdd, list, range(4))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    result = first_half + spark.sparkContext.runJob(sorted_rdd, list, range(4, 8))
    assert sorted(row.line for row in result) == sorted(lines)
    assert [row.skew_key for row in result] == sorted(
        field_of(line, 2) for line in lines
    )


@pytest.mark.parametrize(
    ("query", "indexes"),
    [
        (queries.sort_by_id, [0]),
        (queries.sort_skewed, [2]),
        (queries.balanced_range_sort, [2, 0]),
    ],
)
def test_sort_queries_return_all_valid_lines_in_key_order(
    spark, lab, many_files, query, indexes
):
    def get_sort_key(line):
        return tuple(field_of(line, index) for index in indexes)

    valid_lines = [
        line
        for *_, line in read_table_rows(lab, "record_lines")
        if None not in get_sort_key(line)
    ]
    result = sorted(query(spark, lab).collect())
    assert [row.position for row in result] == list(range(1, len(valid_lines) + 1))
    assert [row[1 : 1 + len(indexes)] for row in result] == sorted(
        map(get_sort_key, valid_lines)
    )
    assert [get_sort_key(row.line) for row in result] == sorted(
        map(get_sort_key, valid_lines)
    )
    assert Counter(row.line for row in result) == Counter(valid_lines)


def test_balanced_range_sort_fills_its_partitions_evenly(spark, stored_lab):
    partition_ids = [
        row.partition_id
        for row in sorted(queries.balanced_range_sort(spark, stored_lab).collect())
    ]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == set(
        range(8)
    )
    assert max(Counter(partition_ids).values()) <= 1.5 * len(partition_ids) / 8


def assert_keys_colocated(rows):
    key_partition_pairs = {(row.k, row.partition_id) for row in rows}
    assert len(key_partition_pairs) == len({row.k for row in rows})
    keys_per_partition = Counter(
        partition_id for _, partition_id in key_partition_pairs
    )
    assert keys_per_partition.keys() <= set(range(16))
    assert (
        len(key_partition_pairs) < 500
        or max(keys_per_partition.values()) <= len(key_partition_pairs) / 8
    )


def test_hash_redistribute(spark, lab, many_files):
    result = queries.hash_redistribute(spark, lab).collect()
    keyed_rows = [
        (dataset, line_no, field_of(line, 1), line)
        for dataset, line_no, line in read_table_rows(lab, "record_lines")
    ]
    assert sorted(row[:4] for row in result) == sorted(
        row for row in keyed_rows if row[2] is not None
    )
    assert_keys_colocated(result)


def test_sort_redistribute(spark, lab, many_files):
    result = queries.sort_redistribute(spark, lab).collect()
    pairs = [
        (name, line_no, *pair)
        for name, line_no, line in read_table_rows(lab, "pair_lines")
        if (pair := pair_of(line))
    ]
    assert sorted(row[:4] for row in result) == sorted(pairs)
    assert_keys_colocated(result)
    rows_by_partition = defaultdict(list)
    for row in result:
        rows_by_partition[row.partition_id].append((row.position, row.k))
    for rows in rows_by_partition.values():
        assert sorted(rows) == list(enumerate(sorted(key for _, key in rows), start=1))


def test_hot_key_partition_is_written_by_multiple_tasks(spark, tmp_path, many_files):
    records_df = generate.records(spark, 200_000).repartition(8, "id")
    hashed_df = layouts.write_hash_partitioned(
        records_df, "skew_key", 2, str(tmp_path / "hash")
    )
    sorted_df = layouts.write_sorted_partitions(
        records_df, "skew_key", 2, ["id"], str(tmp_path / "sort")
    )
    hot_partition_id = hashed_df.filter("skew_key = 1").first().partition_id
    for layout in ("hash", "sort"):
        paths = sorted(
            (tmp_path / layout / f"partition_id={hot_partition_id}").glob("part-*")
        )
        file_tables = [pq.ParquetFile(path).read() for path in paths]
        assert max(map(len, file_tables)) < 200_000 / 4

    file_rows = [
        (row["skew_key"], row["id"])
        for table in file_tables
        for row in table.to_pylist()
    ]
    ordered_rows = (
        sorted_df.filter(col("partition_id") == hot_partition_id)
        .orderBy("position")
        .select("skew_key", "id")
        .collect()
    )
    assert ordered_rows == file_rows == sorted(file_rows, key=lambda row: row[0])


def test_sweep_rerun_overwrites_partial_output(spark, tmp_path):
    write_text(tmp_path / "ladder" / "dataset=2m" / "data.csv", [*RECORDS, "1,2"])
    datasets = read_datasets(spark, str(tmp_path / "ladder"))
    runs = sweep.plan_runs(spark, str(tmp_path / "ladder"), "hash")
    destination = Destination(
        str(tmp_path / "out"), str(tmp_path / "bad"), overwrite=True
    )
    sweep.run_sweep(datasets, runs, destination)
    first_summary = collect_sorted_rows(
        sweep.summarize_outputs(spark, runs, destination)
    )
    assert first_summary[2] == (
        "2m",
        "sort-skew",
        "Bench-hash-sort-skew-2m",
        "hash_sort-skew_2m",
        1,
        5,
        35,
        1,
        900,
    )

    interrupted_dir = tmp_path / "out" / "hash_sort_2m"
    write_text(interrupted_dir / "part-99999", ["0,0,0"])
    write_text(interrupted_dir / "_temporary" / "0" / "part-00000", ["0,0,0"])
    sweep.run_sweep(datasets, runs, destination, at_once=3)
    assert (
        collect_sorted_rows(sweep.summarize_outputs(spark, runs, destination))
        == first_summary
    )
    assert (interrupted_dir / "_SUCCESS").exists() and not (
        interrupted_dir / "_temporary"
    ).exists()


def test_measure_workloads_reports_every_run(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = {
        (row.size_tag, row.workload): row
        for row in queries.measure_workloads(spark, data_dir).collect()
    }
    tags = {dataset for dataset, *_ in read_table_rows(data_dir, "record_lines")}
    assert result.keys() == {
        (tag, workload)
        for tag in tags
        for workload in [*jobs.KEY_FIELDS, "sort-skew-untreated"]
    }
    for run in result.values():
        assert run.quarantine_sec > 0
        assert run.runtime_sec >= run.longest_task_sec > 0 and run.task_ends >= 2
        assert run.shuffle_read_mb == run.shuffle_write_mb and run.spill_disk_mb == 0
    assert (
        result["64m", "sort"].shuffle_write_mb
        > result["64m", "reduce"].shuffle_write_mb
    )
    assert (
        result["64m", "sort"].shuffle_write_mb > result["2m", "sort"].shuffle_write_mb
    )
    assert (
        result["64m", "sort-skew-untreated"].max_task_share
        > 0.75
        > 0.2
        > result["64m", "sort-skew"].max_task_share
    )


def test_measure_skew_penalty_is_consistent_with_input(spark, stored_lab, tmp_path):
    rows = [
        row for row in read_table_rows(stored_lab, "record_lines") if row[0] == "64m"
    ]
    rows += make_line_rows("no ids", ["x,1,+01", "x,1,1", "x,1,2"]) + make_line_rows(
        "no keys", ["x"]
    )
    data_dir = write_data_dir(tmp_path, record_lines=rows)
    result = {
        row[:2]: row for row in queries.measure_skew_penalty(spark, data_dir).collect()
    }
    skewed_variants = ("untreated", "treated")
    assert result.keys() == {
        ("64m", "plain"),
        *((tag, variant) for tag in ("64m", "no ids") for variant in skewed_variants),
    }
    for (tag, variant), run in result.items():
        key_counts = Counter(
            field_of(line, 2 if variant in skewed_variants else 0)
            for dataset, _, line in rows
            if dataset == tag
        )
        del key_counts[None]
        assert (
            run.n_lines == run.shuffled_records == key_counts.total()
            and run.top_key_lines == max(key_counts.values())
        )
        unsplittable_count = 1 if variant == "treated" else run.top_key_lines
        assert (
            unsplittable_count
            <= run.max_task_records
            <= 1.5 * run.n_lines / 8 + unsplittable_count
        )
        assert (
            run.max_task_share == run.max_task_records / run.n_lines
            and run.runtime_sec * run.shuffle_write_mb > 0
        )
        assert run.penalty == (
            run.runtime_sec / result[tag, "plain"].runtime_sec if tag == "64m" else None
        )


def test_require_complete_log_raises_on_missing_events(spark, tmp_path):
    write_text(tmp_path / "ladder" / "dataset=2m" / "data.csv", RECORDS)
    datasets = read_datasets(spark, str(tmp_path / "ladder"))
    run = sweep.Run("sort", "sort", "2m", partitions=2)
    log_df = measure.capture_sweep_log(
        datasets, [run], Destination(str(tmp_path / "out")), warm_up=False
    )
    logged_events = sorted(events.decode_lines(log_df, "task_id").collect())

    def find_first_line_no(kind):
        return next(event.line_no for event in logged_events if event.kind == kind)

    kinds = [
        events.JOB_START,
        events.JOB_END,
        events.STAGE_SUBMITTED,
        events.STAGE_COMPLETED,
        events.TASK_END,
    ]
    last_task_id = max(event.task_id or 0 for event in logged_events)
    for dropped_line_nos in [
        *([find_first_line_no(kind)] for kind in kinds),
        [event.line_no for event in logged_events if event.task_id == last_task_id],
    ]:
        with pytest.raises(RuntimeError, match="incomplete"):
            measure.require_complete_log(
                log_df.filter(~col("line_no").isin(dropped_line_nos))
            )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_grouping_shuffles_all_pairs_and_splits_hot_key_across_tasks(
    spark, tmp_path, adaptive
):
    num_pairs = 1_000_000
    key_expr = "IF(id % 5 = 0, id % 1000, 1)"
    spark.range(num_pairs).selectExpr(f"concat({key_expr}, ',', hash(id))").write.text(
        str(tmp_path / "pairs")
    )
    (tmp_path / "log").mkdir()
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        with measure.recorded_events(spark, str(tmp_path / "log")):
            jobs.run_pair_workload(
                read_lines(spark, str(tmp_path / "pairs")),
                "group",
                Destination(f"{tmp_path}/out"),
            )
    tasks = events.task_ends(
        read_event_log(spark, str(tmp_path / "log")), "stage_id", "read_records"
    ).collect()
    first_shuffle_stage_id = min(task.stage_id for task in tasks if task.read_records)
    assert (
        sum(
            task.read_records
            for task in tasks
            if task.stage_id == first_shuffle_stage_id
        )
        == num_pairs
    )
    assert max(task.read_records for task in tasks) <= num_pairs / 3


def test_measure_sweep_reports_disk_spill(spark, tmp_path):
    generate.write_ladder(
        spark, str(tmp_path / "ladder"), [(100, "1m"), (20_000, "2m")]
    )
    runs = sweep.plan_runs(spark, str(tmp_path / "ladder"), workloads=["sort-skew"])
    datasets = read_datasets(spark, str(tmp_path / "ladder"))
    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_conf.set(threshold_key, "5000")
    try:
        metrics_df = measure.measure_sweep(
            datasets, runs, Destination(str(tmp_path / "out")), spread_hot_keys=False
        )
    finally:
        executor_conf.remove(threshold_key)
    assert {row.size_tag: row.spill_disk_mb > 0 for row in metrics_df.collect()} == {
        "1m": False,
        "2m": True,
    }


def test_measure_workloads_without_datasets(spark, empty_lab):
    assert queries.measure_workloads(spark, empty_lab).isEmpty()
    assert queries.measure_skew_penalty(spark, empty_lab).isEmpty()
