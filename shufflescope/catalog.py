"""Query registry. A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "datasets",
    "workloads",
    "plans",
    "history",
    "eventlog",
    "archive",
    "streaming",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries keyed by name, in definition order."""
    module = importlib.import_module(f"shufflescope.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
