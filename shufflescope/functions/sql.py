"""DuckDB SQL equivalents of the column functions, used in each package's reference queries."""

from __future__ import annotations

_RUN_NAME_PATTERN = "[^-]+-([^-]+)-(.+)-([0-9]+m)"


def parse_int(text: str) -> str:
    """Build SQL that strictly parses a 32-bit integer, returning null for invalid input."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT) END"


def parse_size_tag(tag: str) -> str:
    """Build SQL that parses a size tag into millions of records, returning null for invalid input."""
    digits = f"replace({tag}, 'm', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]{{1,9}}') THEN try_cast({digits} AS INT) END"


def parse_run_labels(name: str) -> str:
    """Build SQL that extracts the three label columns from a run name."""
    return ", ".join(
        f"nullif(regexp_extract({name}, '^{_RUN_NAME_PATTERN}$', {group}), '') AS {label}"
        for group, label in enumerate(("manager", "workload", "size_tag"), start=1)
    )


def to_gmt_timestamp(text: str) -> str:
    """Build SQL that parses a history-server timestamp, returning null for invalid input."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}GMT"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%gGMT') END"


def json_of_type(text: str, json_type: str) -> str:
    """Build SQL that casts text to JSON; null unless it is a well-formed ``json_type`` ('ARRAY' or 'OBJECT')."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{json_type}' THEN try_cast({text} AS JSON) END"


def extract_counter(document: str, pointer: str) -> str:
    """Build SQL that extracts the counter at a JSON pointer, defaulting to 0."""
    return f"coalesce(({document} ->> '{pointer}')::BIGINT, 0)"


def shuffle_mib(n_bytes: str) -> str:
    """Build SQL that converts bytes to MiB, rounding half to even at three decimals with exact integer arithmetic."""
    thousandths = f"(({n_bytes})::HUGEINT * 1000 // 1048576)"
    remainder = f"(({n_bytes})::HUGEINT * 1000 % 1048576)"
    return f"({thousandths} + ({remainder} + {thousandths} % 2 > 524288)::INT)::DOUBLE / 1000"
