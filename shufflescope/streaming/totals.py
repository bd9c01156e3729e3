"""Streaming counts and sums per key over incoming record and pair files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shufflescope.functions.fields import PAIR_FIELDS
from shufflescope.operators.aggregation import count_by_key
from shufflescope.operators.parsing import all_not_null, with_pair, with_record_fields
from shufflescope.streaming.live_table import LiveTable


def record_counts(lines: DataFrame, folder: str) -> LiveTable:
    """Build a live table of record counts by the ``value`` field. Lines without a valid value are quarantined."""
    parsed = with_record_fields(lines, "value").withColumnRenamed("value", "k")
    is_valid = all_not_null("k")
    return LiveTable(
        count_by_key(parsed.filter(is_valid), "k"),
        ["k"],
        folder,
        parsed.filter(~is_valid).select("line"),
    )


def pair_sums(lines: DataFrame, folder: str) -> LiveTable:
    """Build a live table of the sum and count of values per key. Malformed lines are quarantined."""
    parsed = with_pair(lines)
    is_valid = all_not_null(*PAIR_FIELDS)
    sums = (
        parsed.filter(is_valid)
        .groupBy("k")
        .agg(F.sum("v").alias("total"), count("*").alias("n"))
    )
    return LiveTable(sums, ["k"], folder, parsed.filter(~is_valid).select("line"))
