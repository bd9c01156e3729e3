"""Detect hot groups, which are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct

from shufflescope.session import get_max_group_rows
from shufflescope.workspace import materialize

GROUP = "_group"


def group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct: a null-safe join key that matches nulls the way grouping does."""
    return struct(*keys) if keys else struct(lit(True).alias("whole_table"))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups and the rows of hot groups (``None`` if no group is hot).

    A group is hot if it exceeds ``spark.shufflescope.maxGroupRows`` rows. The input is materialized
    once, eagerly, and group sizes are counted with map-side partial aggregation.
    """
    df = materialize(df)
    sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = sizes.filter(col("_rows") > get_max_group_rows(df.sparkSession)).select(
        group_key(keys).alias(GROUP)
    )
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialize(hot_keys)
    is_hot = group_key(keys) == col(GROUP)
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )
