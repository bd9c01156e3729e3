"""Run a corpus query and store its result: ``python -m shufflescope.llm <query> <data folder> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shufflescope.llm import queries
from shufflescope.session import build_session
from shufflescope.sources.output import create_writer


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and write the selected query's result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="shufflescope.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    create_writer(
        queries_by_name[args.query](build_session(args.query), args.data_dir)
    ).parquet(args.output)


if __name__ == "__main__":
    main()
