"""Parse the ``line`` column of record and pair files into integer columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, assert_true, col, concat, inline, lit, struct

from shufflescope.functions.fields import (
    PAIR_FIELDS,
    RECORD_FIELDS,
    parse_int_field,
    parse_int_fields,
)


def with_record_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """Add the given record fields, each parsed independently and null if it is not an integer."""
    parsed = [
        parse_int_field(col("line"), RECORD_FIELDS.index(field)).alias(field)
        for field in fields
    ]
    return _with_struct_fields(lines, struct(*parsed))


def with_record(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``value`` and ``skew_key``; a line is a valid record if none of them is null."""
    return _with_struct_fields(lines, parse_int_fields(col("line"), RECORD_FIELDS))


def with_pair(lines: DataFrame) -> DataFrame:
    """Add ``k`` and ``v``; a line is a valid pair if neither is null."""
    return _with_struct_fields(lines, parse_int_fields(col("line"), PAIR_FIELDS))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def filter_valid_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse the given record fields and keep the lines where all of them are integers."""
    return with_record_fields(lines, *fields).filter(all_not_null(*fields))


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse all three record fields and drop malformed lines."""
    return with_record(lines).filter(all_not_null(*RECORD_FIELDS))


def parse_valid_pairs(lines: DataFrame) -> DataFrame:
    """Parse ``k`` and ``v`` and drop malformed lines."""
    return with_pair(lines).filter(all_not_null(*PAIR_FIELDS))


def require_fields(parsed: DataFrame, *fields: str) -> DataFrame:
    """Validate in strict mode: pass rows through unchanged, and fail the job on the first null required field."""
    error_message = concat(
        lit(f"Malformed line, expected integer {' and '.join(fields)}: "), "line"
    )
    return parsed.filter(assert_true(all_not_null(*fields), error_message).isNull())


def _with_struct_fields(lines: DataFrame, fields: Column) -> DataFrame:
    # A generator parses each line once; with a projection, every filter on a field would parse it again.
    return lines.select("*", inline(array(fields)))
