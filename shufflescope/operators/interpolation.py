"""Interpolate failed readings in a series of measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, isnan, last, struct, when


def fill_zero_gaps(
    points: DataFrame, series_keys: Sequence[str], x: str, y: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is ``y`` with zeros linearly interpolated over ``x``, and a ``filled`` flag.

    The anchors are the nearest positive values on either side. Zeros missing an anchor are unchanged, and
    negative, null and NaN values are neither filled nor used. ``points`` must already be aggregated to
    one row per series and ``x``, so the number of distinct ``x`` values bounds the size of a series.
    """
    anchor = when(
        (col(y) > 0) & ~isnan(y), struct(col(x).alias("x"), col(y).alias("y"))
    )

    def nearest_anchor(sort_order: Column) -> Column:
        # Use a preceding frame for both sides: Spark would rescan an unbounded following frame for every row.
        window = (
            Window.partitionBy(*series_keys)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(anchor, ignorenulls=True).over(window)

    left, right = col("_left"), col("_right")
    is_gap = col(y).eqNullSafe(0) & left.isNotNull() & right.isNotNull()
    interpolated = left["y"] + (right["y"] - left["y"]) * (col(x) - left["x"]) / (
        right["x"] - left["x"]
    )
    return (
        points.withColumns(
            {"_left": nearest_anchor(asc(x)), "_right": nearest_anchor(desc(x))}
        )
        .withColumns(
            {output_col: when(is_gap, interpolated).otherwise(col(y)), "filled": is_gap}
        )
        .drop("_left", "_right")
    )
