"""Parse and format run names and size tags.

A benchmark run is named ``<prefix>-<manager>-<workload>-<size tag>``, as in
``Bench-hash-sort-skew-64m``, and writes to the folder ``<manager>_<workload>_<size tag>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    replace,
    when,
)

RUN_PREFIX = "Bench"
LABELS = ("manager", "workload", "size_tag")

# A standard sweep runs every shuffle manager and workload combination at six sizes, for 36 runs.
MANAGERS = ("hash", "sort")
WORKLOADS = ("reduce", "sort", "sort-skew")
RUNS_PER_SWEEP = 36

# Only the workload may contain hyphens.
_RUN_NAME_PATTERN = r"\A[^-]+-([^-]+)-([^\n]+)-([0-9]+m)\z"


def parse_run_labels(name: Column | str) -> list[Column]:
    """Parse a run name into ``manager``, ``workload`` and ``size_tag`` columns; all null if it does not match."""
    return [
        nullif(regexp_extract(name, _RUN_NAME_PATTERN, group), lit("")).alias(label)
        for group, label in enumerate(LABELS, start=1)
    ]


def run_name(*labels: Column | str, prefix: str = RUN_PREFIX) -> Column:
    """Build a run name from the manager, workload and size tag (record jobs) or the operation (pair jobs)."""
    return concat_ws("-", lit(prefix), *labels)


def output_label(
    manager: Column | str, workload: Column | str, tag: Column | str
) -> Column:
    """Build the name of a run's output folder."""
    return concat_ws("_", manager, workload, tag)


def parse_size_tag(tag: Column | str) -> Column:
    """Parse a size tag into millions of records (``64m`` -> 64); null unless removing ``m`` leaves 1-9 digits."""
    digits = replace(tag, lit("m"), lit(""))
    return when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))


def size_label(millions: Column | str) -> Column:
    """Format a record count in millions as a size tag (64 -> ``64m``)."""
    return concat(millions, lit("m"))
