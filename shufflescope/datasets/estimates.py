"""Single-pass estimates for sizing a shuffle. Only fixed-size sketches are shuffled, not the raw keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
)

from shufflescope.datasets.checks import SORT_FIELDS
from shufflescope.functions.fields import RECORD_FIELDS
from shufflescope.operators.parsing import with_record_fields

# 2**15 registers give a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15

# Limits a quantile's rank error to 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000

# Number of keys the frequent-items sketch tracks per potential hot key.
_TRACKED_PER_HOT_KEY = 20

# Task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64


def distinct_keys(lines: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Return the exact non-null count and a HyperLogLog distinct count estimate per dataset and field."""
    field_stats = [
        struct(
            lit(field).alias("key_field"),
            count(field).alias("n_rows"),
            hll_sketch_estimate(hll_sketch_agg(field, _DISTINCT_SKETCH_BITS)).alias(
                "distinct_keys"
            ),
        )
        for field in fields
    ]
    by_dataset = (
        with_record_fields(lines, *fields)
        .groupBy("dataset")
        .agg(array(*field_stats).alias("fields"))
    )
    return by_dataset.select("dataset", inline("fields"))


def estimate_range_bounds(
    lines: DataFrame, num_ranges: int = 16, fields: Sequence[str] = SORT_FIELDS
) -> DataFrame:
    """Estimate the bounds of equal-sized range partitions per dataset and field. Hot keys yield repeated bounds."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        with_record_fields(lines, *fields)
        .groupBy("dataset")
        .agg(
            *(
                percentile_approx(field, quantiles, _QUANTILE_ACCURACY).alias(field)
                for field in fields
            )
        )
        .unpivot("dataset", list(fields), "sort_field", "bounds")
        .select(
            "dataset", "sort_field", posexplode("bounds").alias("place", "upper_key")
        )
    )
    return bounds.select(
        "dataset", "sort_field", (col("place") + 1).alias("bound_no"), "upper_key"
    )


def estimate_hot_keys(df: DataFrame, key: str, min_share: float = 0.005) -> DataFrame:
    """Return hot keys and their ``estimated_rows``, using a frequent-items sketch.

    Keys with at least ``min_share`` of the rows are included, and keys with under half of that are excluded.
    The threshold is midway between these limits, and the sketch's error is smaller than the gap to either.
    """
    threshold = 0.75 * min_share
    max_hot_keys = math.ceil(2 / min_share)
    max_items_tracked = lit(max_hot_keys * _TRACKED_PER_HOT_KEY)
    sketches = (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", key, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n"),
    )
    return (
        merged.select(
            "n",
            inline(call_function("approx_top_k_estimate", "sketch", lit(max_hot_keys))),
        )
        .filter(col("count") >= threshold * col("n"))
        .select(col("item").alias(key), col("count").alias("estimated_rows"))
    )
