"""Parse and format integer fields in comma-separated lines.

A valid integer is an optional sign followed by ASCII digits, has no whitespace and fits in 32 bits.
Spark's cast alone is too lenient because it trims whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    rtrim,
    struct,
    substring_index,
    when,
)

RECORD_FIELDS = ("id", "value", "skew_key")
PAIR_FIELDS = ("k", "v")

_INTEGER_PATTERN = "[+-]?[0-9]+"


def parse_int_field(line: Column, index: int) -> Column:
    """Parse the integer at 0-based ``index``; null if missing or invalid. Other fields are not validated."""
    digits = regexp_extract(
        line, rf"\A{'[^,]*,' * index}({_INTEGER_PATTERN})(?![^,])", 1
    )
    return nullif(digits, lit("")).try_cast("int")


def parse_int_fields(line: Column, names: Sequence[str]) -> Column:
    """Parse a line into a struct, or return null unless it has exactly one integer per name.

    Trailing commas are ignored. A value that overflows 32 bits produces a null field.
    """
    pattern = rf"\A{','.join([_INTEGER_PATTERN] * len(names))},*\z"
    fields = [
        substring_index(substring_index(line, ",", position), ",", -1)
        .try_cast("int")
        .alias(name)
        for position, name in enumerate(names, start=1)
    ]
    return when(line.rlike(pattern), struct(*fields))


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring trailing empty fields."""
    return regexp_count(rtrim(line, lit(",")), lit(",")) + 1


def format_pair(key: Column | str, value: Column | str) -> Column:
    """Format an aggregation result as a ``(key,value)`` output line."""
    return concat(lit("("), key, lit(","), value, lit(")"))


def parse_formatted_key(line: Column) -> Column:
    """Extract the key from a ``(key,value)`` line."""
    return substring_index(substring_index(line, ",", 1), "(", -1).cast("int")


def parse_formatted_value(line: Column) -> Column:
    """Extract the value from a ``(key,value)`` line."""
    return substring_index(substring_index(line, ",", -1), ")", 1).cast("long")


def line_size_bytes(line: Column) -> Column:
    """Return the UTF-8 size of a line in bytes, including its newline."""
    return octet_length(line).cast("long") + 1
