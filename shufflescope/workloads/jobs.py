"""The five shuffle benchmark jobs.

For ``id,value,skew_key`` records, ``reduce`` counts lines per value, ``sort`` sorts by id and
``sort-skew`` sorts by the skewed key. For ``k,v`` pairs, ``reduce`` and ``group`` both sum per key,
with and without map-side aggregation respectively.

By default, a job fails on the first malformed line. If a ``quarantine`` directory is set, it
writes malformed lines there and continues.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shufflescope.eventlog.events import QUARANTINE_PROPERTY
from shufflescope.functions.fields import PAIR_FIELDS
from shufflescope.operators.aggregation import count_by_key, group_then_sum, sum_by_key
from shufflescope.operators.layout import range_sort, sort_scan
from shufflescope.operators.parsing import (
    all_not_null,
    require_fields,
    with_pair,
    with_record_fields,
)
from shufflescope.session import job_property, get_shuffle_partitions
from shufflescope.sources.folders import path_exists
from shufflescope.sources.text import write_lines, write_totals

# Shuffle key for each record workload.
KEY_FIELDS = {"reduce": "value", "sort": "id", "sort-skew": "skew_key"}

PAIR_OPERATIONS = {"reduce": sum_by_key, "group": group_then_sum}

# Spark pads part file numbers to five digits; beyond that, file name order no longer matches sort order.
_MAX_SORT_PARTITIONS = 100_000


@dataclass(frozen=True)
class Destination:
    """Output locations for a job. Writing to an existing directory fails unless ``overwrite`` is set."""

    output: str
    quarantine: str | None = None
    overwrite: bool = False


def run_record_workload(
    lines: DataFrame,
    workload: str,
    to: Destination,
    spread_hot_keys: bool = True,
    partitions: int | None = None,
) -> None:
    """Run 'reduce', 'sort' or 'sort-skew' on a text scan. Only sorts use ``spread_hot_keys`` and ``partitions``."""
    _validate_choice("workload", workload, KEY_FIELDS)
    key = KEY_FIELDS[workload]
    if workload == "reduce":
        valid_df = _validate_records(with_record_fields(lines, key), [key], to)
        write_totals(count_by_key(valid_df, key), to.output, key, "n", to.overwrite)
    else:
        sort_records(lines, [key], to, partitions, spread_hot_keys)


def run_pair_workload(lines: DataFrame, operation: str, to: Destination) -> None:
    """Run 'reduce' or 'group' on a text scan."""
    _validate_choice("operation", operation, PAIR_OPERATIONS)
    valid_df = _validate_records(with_pair(lines), PAIR_FIELDS, to)
    write_totals(
        PAIR_OPERATIONS[operation](valid_df, "k", "v"),
        to.output,
        "k",
        "total",
        to.overwrite,
    )


def sort_records(
    lines: DataFrame,
    fields: Sequence[str],
    to: Destination,
    partitions: int | None = None,
    spread_hot_keys: bool = True,
) -> None:
    """Sort the lines of a text scan numerically by ``fields`` and write them unchanged.

    Disable ``spread_hot_keys`` only to measure the cost of unmitigated skew.
    """
    valid_df = _validate_records(with_record_fields(lines, *fields), fields, to)
    sort_fn = sort_scan if spread_hot_keys else range_sort
    sorted_df = sort_fn(
        valid_df.select("line", *fields),
        fields,
        partitions=_choose_partition_count(lines, partitions),
    )
    write_lines(sorted_df, to.output, to.overwrite)


def _choose_partition_count(
    lines: DataFrame, requested_partitions: int | None
) -> int | None:
    if requested_partitions:
        return min(requested_partitions, _MAX_SORT_PARTITIONS)
    # A sort shuffles its entire input, so use the input partition count when it exceeds the session setting.
    input_partitions = lines.rdd.getNumPartitions()
    shuffle_partitions = get_shuffle_partitions(lines.sparkSession)
    if input_partitions <= shuffle_partitions <= _MAX_SORT_PARTITIONS:
        return None
    return min(max(input_partitions, shuffle_partitions), _MAX_SORT_PARTITIONS)


def _validate_records(
    parsed: DataFrame, fields: Sequence[str], to: Destination
) -> DataFrame:
    if not to.overwrite and path_exists(parsed.sparkSession, to.output):
        raise FileExistsError(f"The output folder {to.output} already exists.")
    if to.quarantine is None:
        return require_fields(parsed, *fields)
    # Write quarantined lines first, so the output's _SUCCESS marker means the whole job succeeded.
    with job_property(parsed.sparkSession, QUARANTINE_PROPERTY, "true"):
        write_lines(parsed.filter(~all_not_null(*fields)), to.quarantine, to.overwrite)
    return parsed.filter(all_not_null(*fields))


def _validate_choice(param_name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown {param_name} {value!r}; choose from {', '.join(choices)}."
        )
