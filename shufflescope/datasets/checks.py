"""Data quality checks that validate stored datasets against the benchmark's assumptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from shufflescope.datasets.generate import (
    HOT_KEY,
    MAX_SKEW_KEY,
    MAX_VALUE,
    MAX_WARM_KEY,
)
from shufflescope.functions.fields import RECORD_FIELDS, line_size_bytes
from shufflescope.operators.parsing import (
    all_not_null,
    parse_valid_records,
    with_record,
    with_record_fields,
)
from shufflescope.workspace import materialize

SORT_FIELDS = ("id", "skew_key")


def profile_datasets(lines: DataFrame) -> DataFrame:
    """Compute the size, id coverage, mean value and key skew of each dataset."""
    is_valid = all_not_null(*RECORD_FIELDS)
    records = with_record(lines).select(
        "dataset",
        line_size_bytes(col("line")).alias("line_bytes"),
        *(when(is_valid, col(field)).alias(field) for field in RECORD_FIELDS),
    )
    value = col("value")
    skew_key = col("skew_key")
    return records.groupBy("dataset").agg(
        F.count("*").alias("n_lines"),
        F.sum("line_bytes").alias("file_bytes"),
        F.count("id").alias("n_records"),
        count_distinct("id").alias("distinct_ids"),
        avg(value).alias("mean_value"),
        avg((skew_key == HOT_KEY).cast("int")).alias("hot_share"),
        avg(skew_key.between(HOT_KEY + 1, MAX_WARM_KEY).cast("int")).alias(
            "warm_share"
        ),
        count_if(
            ~value.between(0, MAX_VALUE) | ~skew_key.between(1, MAX_SKEW_KEY)
        ).alias("out_of_range"),
    )


def check_ladder_consistency(lines: DataFrame) -> DataFrame:
    """Count each dataset's duplicate ids, and its ids that are missing or changed in the next larger dataset.

    The largest dataset has no output row. The comparison uses three counts with partial aggregation (by
    record, by id and by dataset), so the records of a heavily skewed id are never collected in one task.
    """
    steps = materialize(
        lines.groupBy("dataset")
        .count()
        .select(
            "dataset",
            lead("dataset")
            .over(Window.orderBy("count", "dataset"))
            .alias("next_dataset"),
        )
        .filter(col("next_dataset").isNotNull())
    )
    step_datasets = steps.selectExpr(
        "dataset AS step", "explode(array(dataset, next_dataset)) AS dataset"
    )
    is_current_dataset = col("dataset") == col("step")
    by_record = (
        parse_valid_records(lines)
        .join(step_datasets, "dataset")
        .groupBy("step", *RECORD_FIELDS)
        .agg(
            count_if(is_current_dataset).alias("own"),
            count_if(~is_current_dataset).alias("next"),
        )
    )
    by_id = by_record.groupBy("step", "id").agg(
        F.sum("own").alias("own"),
        F.sum("next").alias("next"),
        bool_or(least("own", "next") == 0).alias("differs"),
    )
    metrics = {
        "n_ids": F.count("*"),
        "repeated_ids": count_if(col("own") > 1),
        "missing_ids": count_if(col("next") == 0),
        "changed_ids": count_if((col("next") > 0) & col("differs")),
    }
    by_step = (
        by_id.filter(col("own") > 0)
        .groupBy(col("step").alias("dataset"))
        .agg(*(count.alias(name) for name, count in metrics.items()))
    )
    return steps.join(by_step, "dataset", "left").fillna(0, list(metrics))


def check_sort_order(
    lines: DataFrame, fields: Sequence[str] = SORT_FIELDS, block_bits: int = 18
) -> DataFrame:
    """For each dataset and field, count the lines whose key is smaller than the previous non-null key.

    Adjacent keys are compared in parallel within blocks of ``2 ** block_bits`` line numbers. Only the
    first and last key of each block are then compared across blocks.
    """
    group_keys = ["dataset", "sort_field"]
    preceding_rows_window = (
        Window.partitionBy("dataset", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = (
        with_record_fields(lines, *fields)
        .withColumn("block", shiftright("line_no", block_bits))
        .withColumns(
            {
                f"previous_{field}": last(field, ignorenulls=True).over(
                    preceding_rows_window
                )
                for field in fields
            }
        )
        .groupBy("dataset", "block")
        .agg(array(*map(_block_order_stats, fields)).alias("fields"))
        .select("dataset", "block", inline("fields"))
    )
    preceding_blocks_window = (
        Window.partitionBy(*group_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_boundary_descent = col("first_key") < last("last_key", ignorenulls=True).over(
        preceding_blocks_window
    )
    first_descent_line = when(col("starts_lower"), col("first_line")).otherwise(
        col("first_descent_line")
    )
    return (
        block_stats.withColumn("starts_lower", is_boundary_descent)
        .groupBy(*group_keys)
        .agg(
            F.sum("n_keys").alias("n_keys"),
            (F.sum("descents") + count_if("starts_lower")).alias("descents"),
            F.min(first_descent_line).alias("first_descent_line"),
        )
        .withColumn("is_sorted", col("descents") == 0)
    )


def _block_order_stats(field: str) -> Column:
    is_descent = col(field) < col(f"previous_{field}")
    keyed_line_no = when(col(field).isNotNull(), col("line_no"))
    return struct(
        lit(field).alias("sort_field"),
        F.count(field).alias("n_keys"),
        count_if(is_descent).alias("descents"),
        F.min(when(is_descent, col("line_no"))).alias("first_descent_line"),
        F.min(keyed_line_no).alias("first_line"),
        min_by(field, keyed_line_no).alias("first_key"),
        max_by(field, keyed_line_no).alias("last_key"),
    )
