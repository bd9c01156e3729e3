"""Read and write run tables as CSV with a header.

Application names can contain commas, quotes, whitespace and line breaks, and may be empty or null. The
options below preserve all of these, using the same quoting style as spreadsheets and pandas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shufflescope.sources.output import create_writer

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field is always read as null. A custom nullValue keeps a quoted "" as an empty string.
_NULL_SENTINEL = "\uffff<null>\uffff"

# Multiline CSV files are not splittable, so keep each file small enough for one task.
_ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a DataFrame as a folder of CSV files, each with a header."""
    create_writer(df, overwrite).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header. Columns are matched by position, so header names are ignored."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", nullValue=_NULL_SENTINEL)
        .csv(path)
    )


def write_and_reload_csv(
    df: DataFrame, path: str, overwrite: bool = False
) -> DataFrame:
    """Write a DataFrame as CSV and read it back with the same schema."""
    write_csv(df, path, overwrite)
    return read_csv(df.sparkSession, path, df.schema)
