"""Profile the reducer load of a keyed shuffle and plan balanced partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from shufflescope.functions.columns import floor_div, zero_if_null
from shufflescope.operators.aggregation import count_by_key
from shufflescope.operators.ordered import with_running_sum
from shufflescope.sources.literals import create_dataframe
from shufflescope.workspace import materialize


def compute_reducer_loads(
    df: DataFrame, key: str, partition_counts: Sequence[int] = (4, 32, 200)
) -> DataFrame:
    """Return each reducer's row count, key count and top key for an integer key modulo each partition count.

    Rows are counted per key once, and those counts are reused for every partition count.
    """
    join_keys = ["n_partitions", "partition_id"]
    loads = (
        count_by_key(df, key)
        .withColumn("n_partitions", explode(lit(list(partition_counts))))
        .groupBy("n_partitions", pmod(key, "n_partitions").alias("partition_id"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_keys"),
            min_by(key, struct(-col("n"), key)).alias("top_key"),
            F.max("n").alias("top_key_rows"),
        )
    )
    all_reducers = create_dataframe(
        df.sparkSession,
        [
            (count, partition)
            for count in partition_counts
            for partition in range(count)
        ],
        "n_partitions INT, partition_id INT",
    )
    total_rows = F.sum("n_rows").over(Window.partitionBy("n_partitions"))
    return (
        all_reducers.join(loads, join_keys, "left")
        .fillna(0, ["n_rows", "n_keys", "top_key_rows"])
        .withColumn(
            "load_ratio", try_divide(col("n_rows") * col("n_partitions"), total_rows)
        )
    )


def plan_balanced_partitions(
    df: DataFrame, key: str, partitions: int = 32, slack_percent: int = 10
) -> DataFrame:
    """Plan row counts per key and partition so that no partition exceeds the target size by more than the slack.

    The cumulative row count, in key order, is split into equal ranges. A key no larger than the slack
    is assigned entirely to the partition where it starts; only larger keys are split.
    """
    counts = materialize(count_by_key(df, key))
    total_rows = counts.agg(zero_if_null(F.sum("n"))).first()[0]
    target_size = max(1, -(-total_rows // partitions))

    n, end = col("n"), col("end")
    start = end - n
    is_small_key = n * 100 <= target_size * slack_percent
    last_row = when(is_small_key, start).otherwise(end - 1)
    partition_ids = sequence(
        floor_div(start, target_size), floor_div(last_row, target_size)
    )
    partition_start = col("partition_id") * target_size
    overlap = least(end, partition_start + target_size) - greatest(
        start, partition_start
    )
    return (
        with_running_sum(counts, [], [key], n, "end")
        .withColumn("partition_id", explode(partition_ids))
        .select(
            key,
            col("partition_id").cast("int"),
            when(is_small_key, n).otherwise(overlap).alias("n_rows"),
        )
    )
