"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    get,
    greatest,
    median,
    shiftright,
    sort_array,
)

from shufflescope.operators.hot_groups import group_key, split_hot_groups
from shufflescope.operators.ordered import with_running_sum
from shufflescope.workspace import materialize

_KEYS = "_keys"


def aggregate_with_medians(
    df: DataFrame, keys: Sequence[str], medians: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and ``medians``, which maps output names to input columns.

    Spark's ``median`` collects a group's values in one task, so it is used only for groups within
    the size limit. Medians of hot groups are computed from a distributed running count.
    """
    regular_df, hot_df = split_hot_groups(df, keys)
    result = regular_df.groupBy(*keys).agg(
        *aggregates, *(median(column).alias(name) for name, column in medians.items())
    )
    if hot_df is None:
        return result

    keyed_df = hot_df.withColumn(_KEYS, group_key(keys))
    hot_aggs = keyed_df.groupBy(_KEYS, *keys).agg(
        count("*").alias("_rows"), *aggregates
    )
    return result.unionByName(
        hot_aggs.join(_medians_by_rank(keyed_df, medians), _KEYS, "left").select(
            result.columns
        )
    )


def array_median(values: Column | str) -> Column:
    """Return the median of a small array without nulls, or null if it is empty."""
    sorted_values = sort_array(values)
    size = array_size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _medians_by_rank(keyed_df: DataFrame, medians: Mapping[str, str]) -> DataFrame:
    measures = [
        col(column).cast("double").alias(name) for name, column in medians.items()
    ]
    values = (
        keyed_df.select(_KEYS, *measures)
        .unpivot(_KEYS, list(medians), "measure", "value")
        .dropna(subset="value")
    )
    series_keys = [_KEYS, "measure"]
    histogram = materialize(
        values.groupBy(*series_keys, "value").agg(count("*").alias("n"))
    )
    totals = materialize(histogram.groupBy(*series_keys).agg(F.sum("n").alias("total")))
    ranked = with_running_sum(
        histogram, series_keys, ["value"], col("n"), "through"
    ).join(totals, series_keys)

    # Only the middle one or two values have at most half of the rows on either side.
    rows_below = col("through") - col("n")
    rows_above = col("total") - col("through")
    middle_values = ranked.filter(2 * greatest(rows_below, rows_above) <= col("total"))
    return (
        middle_values.groupBy(_KEYS).pivot("measure", list(medians)).agg(avg("value"))
    )
