"""Running calculations over ordered groups of any size.

A window function processes each group in a single task, so these operators apply one directly only to
groups within the size limit. Hot groups are range partitioned and processed in parallel, and each
partition's result is combined with the carry-over from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    lit,
    reverse,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shufflescope.functions.columns import zero_if_null
from shufflescope.operators.hot_groups import GROUP, group_key, split_hot_groups
from shufflescope.workspace import materialize

_RANGE_PARTITION_ID = "_slice"
_CARRY = "_carry"


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the running sum of non-null ``value`` within each group, including the current row."""
    regular_df, hot_df = split_hot_groups(df, keys)
    result = regular_df.withColumn(
        output_col,
        F.sum(value).over(
            _preceding_rows_window(keys, order_by, through=Window.currentRow)
        ),
    )
    if hot_df is None:
        return result

    partitioned = _range_partition(hot_df, keys, order_by)
    subtotals = partitioned.groupBy(GROUP, _RANGE_PARTITION_ID).agg(
        F.sum(value).alias("subtotal")
    )
    carries = subtotals.withColumn(
        _CARRY,
        F.sum("subtotal").over(_preceding_rows_window([GROUP], [_RANGE_PARTITION_ID])),
    )
    local_sum = F.sum(value).over(
        _preceding_rows_window(
            [*keys, _RANGE_PARTITION_ID], order_by, through=Window.currentRow
        )
    )
    return result.unionByName(
        _apply_carries(
            partitioned, carries, output_col, zero_if_null(_CARRY) + local_sum
        )
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each group."""
    return with_running_sum(df, keys, order_by, lit(1), output_col)


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    count: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: an array of non-null ``value_col`` from up to ``count`` preceding rows, oldest first.

    The ``order_by`` columns must uniquely identify a row within its group.
    """
    regular_df, hot_df = split_hot_groups(df, keys)
    result = regular_df.withColumn(
        output_col,
        collect_list(value_col).over(
            _preceding_rows_window(keys, order_by, since=-count)
        ),
    )
    if hot_df is None:
        return result

    partitioned = _range_partition(hot_df, keys, order_by)
    descending_window = Window.partitionBy(GROUP, _RANGE_PARTITION_ID).orderBy(
        *map(desc, order_by)
    )
    tails = (
        partitioned.withColumn("_from_end", row_number().over(descending_window))
        .filter(col("_from_end") <= count)
        .groupBy(GROUP, _RANGE_PARTITION_ID)
        .agg(
            sort_array(collect_list(struct("_from_end", value_col)), asc=False)[
                value_col
            ].alias("tail")
        )
    )
    preceding_tails = collect_list("tail").over(
        _preceding_rows_window([GROUP], [_RANGE_PARTITION_ID], since=-count)
    )
    carries = tails.withColumn(
        _CARRY, when(size(preceding_tails) > 0, flatten(preceding_tails))
    )
    local_values = collect_list(value_col).over(
        _preceding_rows_window([*keys, _RANGE_PARTITION_ID], order_by, since=-count)
    )
    history = coalesce(concat(_CARRY, local_values), local_values)
    return result.unionByName(
        _apply_carries(
            partitioned,
            carries,
            output_col,
            reverse(F.slice(reverse(history), 1, count)),
        )
    )


def _preceding_rows_window(
    keys: Sequence[str],
    order_by: Sequence[str],
    since: int = Window.unboundedPreceding,
    through: int = -1,
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(since, through)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every downstream reader the same partitioning.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned.withColumn(_RANGE_PARTITION_ID, spark_partition_id())
    ).withColumn(GROUP, group_key(keys))


def _apply_carries(
    partitioned: DataFrame, carries: DataFrame, output_col: str, result: Column
) -> DataFrame:
    # Only a partition's first group can start in an earlier one, so at most one carry per partition is broadcast.
    non_null_carries = carries.filter(col(_CARRY).isNotNull()).select(
        GROUP, _RANGE_PARTITION_ID, _CARRY
    )
    joined = partitioned.join(
        broadcast(non_null_carries), [GROUP, _RANGE_PARTITION_ID], "left"
    )
    return joined.withColumn(output_col, result).drop(
        GROUP, _RANGE_PARTITION_ID, _CARRY
    )
