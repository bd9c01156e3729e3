"""Compare query results with DuckDB and inspect physical plans."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _normalize_and_sort_rows(df.toArrow().to_pylist())


def run_reference_sql(data_dir, sql):
    """Run a DuckDB query against a data directory and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return column_names, _normalize_and_sort_rows(
            dict(zip(column_names, row)) for row in result.fetchall()
        )


def assert_matches_sql(df, data_dir, sql):
    expected_columns, expected = run_reference_sql(data_dir, sql)
    assert df.columns == expected_columns, f"{df.columns} != {expected_columns}"
    actual = collect_sorted_rows(df)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"In {data_dir}: {got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"In {data_dir}: {len(actual)} rows instead of {len(expected)}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _normalize_and_sort_rows(rows):
    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(map(normalize_timestamp, row.values())) for row in rows), key=sort_key
    )
