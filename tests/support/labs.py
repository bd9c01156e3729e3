"""Build small data directories and tables from Python rows."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_TEXTS = pa.list_(pa.string())
_ATTEMPT_TYPE = pa.struct(
    {
        "start_time": _TEXT,
        "end_time": _TEXT,
        "spark_user": _TEXT,
        "completed": pa.bool_(),
    }
)
_RUN_COLUMNS = {
    "app_id": _TEXT,
    "campaign_id": _LONG,
    "name": _TEXT,
    "manager": _TEXT,
    "workload": _TEXT,
    "size_tag": _TEXT,
}

_TABLE_COLUMNS = {
    "record_lines": {"dataset": _TEXT, "line_no": _LONG, "line": _TEXT},
    "pair_lines": {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT},
    "event_log": {"app_id": _TEXT, "line_no": _LONG, "line": _TEXT},
    "applications": {
        "app_id": _TEXT,
        "name": _TEXT,
        "attempts": pa.list_(_ATTEMPT_TYPE),
    },
    "app_polls": {"poll_id": _LONG, "fetched_at": _INSTANT, "body": _TEXT},
    "stage_lists": {"app_id": _TEXT, "body": _TEXT},
    "stage_details": {
        "app_id": _TEXT,
        "stage_id": _INT,
        "attempt_id": _INT,
        "body": _TEXT,
    },
    "campaigns": {
        "campaign_id": _LONG,
        "cluster_name": _TEXT,
        "started_at": _INSTANT,
        **dict.fromkeys(["workers", "worker_cores", "worker_memory_gb"], _INT),
        **dict.fromkeys(["sizes", "managers", "workloads"], _TEXTS),
    },
    "runtime_runs": {
        **_RUN_COLUMNS,
        "start_time": _TEXT,
        "end_time": _TEXT,
        "runtime_sec": _DOUBLE,
    },
    "shuffle_runs": {
        **_RUN_COLUMNS,
        "shuffle_read_mb": _DOUBLE,
        "shuffle_write_mb": _DOUBLE,
    },
    "spill_runs": {
        **_RUN_COLUMNS,
        "spill_memory_mb": _DOUBLE,
        "spill_disk_mb": _DOUBLE,
    },
    "result_files": {
        "campaign_id": _LONG,
        "file_path": _TEXT,
        "bytes": _LONG,
        "modified_at": _INSTANT,
    },
}


def make_arrow_table(table_name, rows):
    columns = _TABLE_COLUMNS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def table(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_data_dir(data_dir, **tables):
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in _TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def make_line_rows(source, lines):
    """Build ``(source, line_no, line)`` rows, serializing non-string lines as JSON."""
    return [
        (source, line_no, line if isinstance(line, str) else json.dumps(line))
        for line_no, line in enumerate(lines)
    ]


def write_text(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_lines_by_file(output_dir):
    """Read the lines of each part file, in file name order, without using Spark."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(Path(output_dir).glob("part-*"))
    ]


def read_output_lines(output_dir):
    return [line for lines in read_lines_by_file(output_dir) for line in lines]


def parse_int(text):
    """Parse a signed 32-bit integer in pure Python, returning None if it is invalid or out of range."""
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def field_of(line, index):
    fields = line.split(",")
    return parse_int(fields[index]) if index < len(fields) else None


def pair_of(line):
    numbers = tuple(parse_int(field) for field in line.rstrip(",").split(","))
    return numbers if len(numbers) == 2 and None not in numbers else None
