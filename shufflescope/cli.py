"""Command-line interface. Run ``python -m shufflescope <command>``, or pass the same file to ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shufflescope import catalog
from shufflescope.archive.intake import archive_report
from shufflescope.archive.labels import write_repaired_runs
from shufflescope.archive.run_table import RunTable
from shufflescope.datasets import generate, ingest
from shufflescope.eventlog.archive import load_archive
from shufflescope.eventlog.runs import build_run_report, write_run_tables
from shufflescope.eventlog.tables import load_tasks
from shufflescope.functions.labels import RUN_PREFIX, WORKLOADS
from shufflescope.history.application_table import ApplicationTable
from shufflescope.history.publish import Report
from shufflescope.session import build_session
from shufflescope.sources import text
from shufflescope.sources.csv_tables import write_csv
from shufflescope.sources.listings import list_result_files
from shufflescope.sources.output import create_writer
from shufflescope.sources.schemas import RUN_MEASURES
from shufflescope.sources.tables import load_table, load_tables
from shufflescope.streaming import progress, telemetry, totals
from shufflescope.streaming.arrivals import read_table_stream
from shufflescope.workloads import jobs, measure, sweep

# Maps each live table to its source table and builder function.
_LIVE_TABLES = {
    "record-counts": ("record_lines", totals.record_counts),
    "pair-sums": ("pair_lines", totals.pair_sums),
    "runs": ("event_log", telemetry.runs),
    "shuffle-windows": ("event_log", telemetry.shuffle_windows),
    "open-tasks": ("event_log", telemetry.open_tasks),
    "campaign-progress": ("result_files", progress.campaign_progress),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark application."""
    args = parse_arguments(argv)
    if args.command == "list":
        _list_queries()
        return
    with build_session(build_application_name(args), dict(args.conf)) as spark:
        args.handler(spark, args)


def build_application_name(args: argparse.Namespace) -> str:
    """Build the Spark application name. For benchmark runs, it encodes the labels that reports parse."""
    if args.command == "run":
        return sweep.Run(args.manager, args.workload, args.size_tag).name
    if args.command == "pairs":
        return f"{RUN_PREFIX}-{args.operation}"
    return f"shufflescope {args.command}"


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments. Call ``args.handler(spark, args)`` to run the selected command."""
    parser = argparse.ArgumentParser(
        prog="shufflescope", description="Run shuffle workloads and analyze their cost."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler, *paths: str, supports_overwrite: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path in paths:
            subparser.add_argument(path)
        if supports_overwrite:
            subparser.add_argument(
                "--overwrite",
                action="store_true",
                help="replace existing output folders",
            )
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this folder instead of showing its first rows",
    )
    query_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    generate_parser = add_command("generate", _generate)
    generate_parser.add_argument("count", type=int)
    generate_parser.add_argument("output")
    ladder_parser = add_command("ladder", _ladder, "output")
    ladder_parser.add_argument(
        "--steps",
        nargs="+",
        type=_parse_ladder_step,
        default=generate.DEFAULT_LADDER,
        metavar="COUNT:TAG",
    )
    for subparser in (generate_parser, ladder_parser):
        subparser.add_argument("--seed", type=int, default=generate.DEFAULT_SEED)

    run_parser = add_command("run", _run, "input", "output", "manager")
    run_parser.add_argument("workload", choices=WORKLOADS)
    run_parser.add_argument("size_tag")
    pairs_parser = add_command("pairs", _pairs, "input", "output")
    pairs_parser.add_argument("operation", choices=jobs.PAIR_OPERATIONS)
    sweep_parser = add_command("sweep", _sweep, "datasets", "output")
    sweep_parser.add_argument(
        "--manager", default=sweep.DEFAULT_MANAGER, help="the manager label of the runs"
    )
    sweep_parser.add_argument(
        "--workloads", nargs="+", choices=WORKLOADS, default=WORKLOADS
    )
    sweep_parser.add_argument(
        "--cold",
        action="store_true",
        help="skip the unrecorded trial on the first dataset",
    )
    for subparser in (run_parser, pairs_parser, sweep_parser):
        subparser.add_argument(
            "--quarantine",
            help="write malformed lines to this folder instead of failing",
        )
    for subparser in (run_parser, sweep_parser):
        subparser.add_argument(
            "--untreated-skew", action="store_true", help="let one task sort a hot key"
        )

    add_command("ingest", _ingest, "datasets", "table", supports_overwrite=False)
    report_parser = add_command("report", _report, "data_dir", "output")
    report_parser.add_argument(
        "--latest", type=int, help="cover only the newest so many runs; a sweep has 36"
    )
    for subparser in (
        report_parser,
        add_command("log-report", _log_report, "data_dir", "output"),
    ):
        subparser.add_argument(
            "--prefix",
            default=RUN_PREFIX,
            help="what the names of benchmark runs start with",
        )
    add_command(
        "archive", _archive, "report", "data_dir", supports_overwrite=False
    ).add_argument("campaign_id", type=int)
    add_command("repair", _repair, "data_dir", "output")
    add_command("load-logs", _load_logs, "logs", "table", "report")
    add_command(
        "load-tasks",
        _load_tasks,
        "data_dir",
        "table",
        "quarantine",
        supports_overwrite=False,
    )
    add_command(
        "merge-polls", _merge_polls, "data_dir", "table", supports_overwrite=False
    )
    add_command(
        "merge-runs", _merge_runs, "data_dir", "table", supports_overwrite=False
    )
    add_command("list-results", _list_results, "data_dir", "results", "output")

    follow_parser = add_command("follow", _follow, supports_overwrite=False)
    follow_parser.add_argument("name", choices=_LIVE_TABLES)
    follow_parser.add_argument("arrivals")
    follow_parser.add_argument("table")
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute', instead of catching up",
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    follow_parser.add_argument(
        "--plans",
        metavar="DATA_DIR",
        help="the data folder with the campaigns, for campaign-progress",
    )

    args = parser.parse_args(argv)
    if args.command == "follow" and (args.name == "campaign-progress") != bool(
        args.plans
    ):
        follow_parser.error("--plans is needed for campaign-progress, and only there")
    return args


def _list_queries() -> None:
    for package in catalog.PACKAGES:
        print(f"{package}:")
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<26} {query.__doc__}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a data folder."""
    result = catalog.get_all_queries()[args.name](spark, args.data_dir)
    if args.output is None:
        result.show(truncate=40)
    elif args.format == "csv":
        write_csv(result, args.output, args.overwrite)
    else:
        create_writer(result, args.overwrite).parquet(args.output)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate one dataset of records."""
    generate.write_dataset(spark, args.count, args.output, args.seed, args.overwrite)


def _ladder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate datasets of increasing size (a ladder), from 2 to 64 million records by default."""
    generate.write_ladder(spark, args.output, args.steps, args.seed, args.overwrite)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one record workload and write the result to OUTPUT/<manager>_<workload>_<size_tag>."""
    run = sweep.Run(args.manager, args.workload, args.size_tag)
    sweep.run_benchmark(
        text.read_lines(spark, args.input),
        run,
        _build_destination(args),
        not args.untreated_skew,
    )


def _pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sum k,v lines per key, with map-side combine (reduce) or without it (group)."""
    jobs.run_pair_workload(
        text.read_lines(spark, args.input), args.operation, _build_destination(args)
    )


def _sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the workloads on every dataset in a ladder and write the run tables to OUTPUT/report."""
    datasets = text.read_datasets(spark, args.datasets)
    runs = sweep.plan_runs(spark, args.datasets, args.manager, args.workloads)
    run_metrics = measure.measure_sweep(
        datasets, runs, _build_destination(args), not args.untreated_skew, not args.cold
    )
    report = write_run_tables(run_metrics, f"{args.output}/report", args.overwrite)
    report.orderBy("start_time").drop("app_id", "name", "start_time", "end_time").show(
        len(runs)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load record files into a typed table, replacing earlier loads of the same datasets."""
    ingest.load_records(text.read_record_files(spark, args.datasets), args.table)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the runtime, shuffle and spill tables from history-server documents."""
    applications, stage_lists, stage_details = load_tables(
        spark, args.data_dir, "applications", "stage_lists", "stage_details"
    )
    report = Report(args.output, args.latest, args.prefix, args.overwrite)
    report.write_runtime(applications)
    report.write_shuffle(applications, stage_lists)
    report.write_spill(applications, stage_lists, stage_details)


def _log_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the runtime, shuffle and spill tables from event logs."""
    report = build_run_report(
        load_table(spark, args.data_dir, "event_log"), args.prefix
    )
    write_run_tables(report, args.output, args.overwrite)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a report's three run tables to a data folder, as one campaign."""
    archive_report(spark, args.report, args.campaign_id, args.data_dir)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the archived run tables as CSV, with runs deduplicated and labels corrected."""
    for name in (f"{source}_runs" for source in RUN_MEASURES):
        write_repaired_runs(
            load_table(spark, args.data_dir, name),
            f"{args.output}/{name}",
            args.overwrite,
        )


def _load_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new lines from a folder of event logs to a table, and write a per-file CSV report."""
    write_csv(load_archive(spark, args.logs, args.table), args.report, args.overwrite)


def _load_tasks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load task-end events from event logs into a task table."""
    load_tasks(
        load_table(spark, args.data_dir, "event_log"), args.table, args.quarantine
    )


def _merge_polls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge polls of the history server into a stored application table."""
    table = ApplicationTable(spark, args.table)
    table.start_from(load_table(spark, args.data_dir, "applications"))
    table.merge(load_table(spark, args.data_dir, "app_polls"))


def _merge_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the three run tables into one stored table."""
    sources = {
        source: load_table(spark, args.data_dir, f"{source}_runs")
        for source in RUN_MEASURES
    }
    RunTable(spark, args.table).merge(**sources)


def _list_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the table result_files by listing RESULTS/<campaign_id> for every campaign."""
    files = list_result_files(
        load_table(spark, args.data_dir, "campaigns"), args.results
    )
    create_writer(files, args.overwrite).parquet(args.output)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table from the files that arrive in a folder."""
    source, build_table = _LIVE_TABLES[args.name]
    static_inputs = [load_table(spark, args.plans, "campaigns")] if args.plans else []
    table = build_table(
        read_table_stream(spark, args.arrivals, source, args.files_per_batch),
        args.table,
        *static_inputs,
    )
    if args.every is None:
        table.catch_up().show(truncate=40)
    else:
        table.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()


def _build_destination(args: argparse.Namespace) -> jobs.Destination:
    return jobs.Destination(args.output, args.quarantine, args.overwrite)


def _parse_setting(assignment: str) -> tuple[str, str]:
    key, value = assignment.split("=", 1)
    return key, value


def _parse_ladder_step(step: str) -> tuple[int, str]:
    count, tag = step.split(":", 1)
    return int(count), tag
