"""Exact metrics for key skew and its effect on a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, try_divide, when

from shufflescope.functions.columns import sum_where
from shufflescope.functions.fields import PAIR_FIELDS
from shufflescope.operators.aggregation import count_by_key
from shufflescope.operators.parsing import all_not_null, with_pair


def profile_keys(df: DataFrame, key: str, hot_percent: float = 1) -> DataFrame:
    """Compute each key's row count, share and rank, flagging keys with at least ``hot_percent`` of the rows as hot.

    Ranks are computed per distinct count to avoid sorting the keys. N rows have fewer than sqrt(2N)
    distinct counts: under five million for ten trillion rows.
    """
    counts = count_by_key(df, key)
    rank_window = Window.orderBy(desc("n"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        counts.groupBy("n")
        .agg(count("*").alias("n_keys"))
        .select(
            "n",
            (F.sum("n_keys").over(rank_window) - col("n_keys") + 1).alias("key_rank"),
            F.sum(col("n") * col("n_keys")).over(unbounded_window).alias("all_rows"),
        )
    )
    return counts.join(broadcast(ranks), "n").select(
        key,
        "n",
        (col("n") / col("all_rows")).alias("share"),
        "key_rank",
        (col("n") * 100 >= col("all_rows") * hot_percent).alias("is_hot"),
    )


def compute_combiner_savings(pair_lines: DataFrame) -> DataFrame:
    """Compare each pair file's shuffle record count with and without a map-side combine within the file."""
    valid_key = when(all_not_null(*PAIR_FIELDS), col("k")).alias("k")
    by_key = (
        with_pair(pair_lines).groupBy("file_name", valid_key).agg(count("*").alias("n"))
    )
    by_file = by_key.groupBy("file_name").agg(
        sum_where(col("k").isNull(), "n").alias("rejected_lines"),
        sum_where(col("k").isNotNull(), "n").alias("group_records"),
        count("k").alias("reduce_records"),
    )
    records_saved = col("group_records") - col("reduce_records")
    return by_file.withColumn("saved_share", try_divide(records_saved, "group_records"))
