"""Generate deterministic records with a sequential, a uniform and a heavily skewed key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shufflescope.sources.literals import create_dataframe
from shufflescope.sources.text import write_records
from shufflescope.workspace import materialize

DEFAULT_SEED = 42

# The default ladder (datasets of increasing size), as (record count, size tag) pairs.
DEFAULT_LADDER = tuple(
    (millions * 1_000_000, f"{millions}m") for millions in (2, 4, 8, 16, 32, 64)
)

# The key distribution. `value` is uniform on 0..MAX_VALUE. `skew_key` is HOT_KEY in HOT_PERCENT of
# the records, uniform on 1..MAX_WARM_KEY in WARM_PERCENT, and uniform on 1..MAX_SKEW_KEY in the rest.
MAX_VALUE = 1_000_000
HOT_KEY = 1
HOT_PERCENT = 80
MAX_WARM_KEY = 10
WARM_PERCENT = 15
MAX_SKEW_KEY = 1_000_000

_MAX_RECORDS_PER_TASK = 8_000_000
_MIN_RECORDS_PER_TASK = 50_000
_ID_CHUNK_SIZE = 4096


def records(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate records with ids 0 to ``count - 1``.

    Each pseudorandom value is a hash of the seed and the id, so the output is deterministic across
    clusters and retries, and a smaller dataset is a prefix of every larger one.
    """
    if count < 0:
        raise ValueError(f"The record count must not be negative: {count}")
    return spark.range(
        count, numPartitions=_choose_num_partitions(spark, count)
    ).select("id", *_random_columns(seed))


def ladder(
    spark: SparkSession,
    steps: Sequence[tuple[int, str]] = DEFAULT_LADDER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate records for every ``(count, tag)`` step, with the tag in the ``dataset`` column."""
    tags = [tag for _, tag in steps]
    if len(set(tags)) < len(tags):
        raise ValueError(f"Size tags must be distinct: {tags}")
    return generate_ladder_from_steps(
        create_dataframe(spark, steps, "count BIGINT, dataset STRING"), seed
    )


def generate_ladder_from_steps(steps: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate records like :func:`ladder` from a DataFrame of any size with one ``count`` per ``dataset``."""
    steps = materialize(steps)
    min_count, total_count = (
        value or 0 for value in steps.agg(F.min("count"), F.sum("count")).first()
    )
    if min_count < 0:
        raise ValueError(f"The record count must not be negative: {min_count}")
    num_tasks = _choose_num_partitions(steps.sparkSession, total_count)
    id_ranges = steps.filter(col("count") > 0).selectExpr(
        "dataset", "0L AS first", "count - 1 AS last"
    )
    task_ranges = _split_ranges(
        id_ranges, math.ceil(total_count / num_tasks) or 1
    ).repartitionByRange(2 * num_tasks, "dataset", "first")
    chunks = _split_ranges(
        task_ranges.sortWithinPartitions("dataset", "first"), _ID_CHUNK_SIZE
    )
    return chunks.withColumn("id", explode(sequence("first", "last"))).select(
        "id", *_random_columns(seed), "dataset"
    )


def write_dataset(
    spark: SparkSession,
    count: int,
    output_path: str,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
) -> None:
    """Generate ``count`` records into a folder of headerless ``id,value,skew_key`` files."""
    write_records(records(spark, count, seed), output_path, overwrite)


def write_ladder(
    spark: SparkSession,
    output_path: str,
    steps: Sequence[tuple[int, str]] = DEFAULT_LADDER,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
) -> None:
    """Generate all ladder datasets in one job and write each to ``<output_path>/dataset=<tag>/``."""
    write_records(ladder(spark, steps, seed), output_path, overwrite)


def _choose_num_partitions(spark: SparkSession, count: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_RECORDS_PER_TASK
    )
    return max(1, parallelism, math.ceil(count / _MAX_RECORDS_PER_TASK))


def _split_ranges(ranges: DataFrame, chunk_size: int) -> DataFrame:
    """Split each inclusive id range from ``first`` to ``last`` into chunks of at most ``chunk_size`` ids."""
    chunks = ranges.withColumn(
        "first", explode(sequence("first", "last", lit(chunk_size)))
    )
    return chunks.withColumn("last", least("last", col("first") + (chunk_size - 1)))


def _random_columns(seed: int) -> list[Column]:
    """Derive the ``value`` and ``skew_key`` columns from the seed and the record ``id``."""

    def random_int(salt: int, upper_bound: int) -> Column:
        return pmod(
            xxhash64(lit(seed).cast("long"), lit(salt), "id"), lit(upper_bound)
        ).cast("int")

    percentile = random_int(1, 100)
    skew_key = (
        when(percentile < HOT_PERCENT, HOT_KEY)
        .when(percentile < HOT_PERCENT + WARM_PERCENT, 1 + random_int(2, MAX_WARM_KEY))
        .otherwise(1 + random_int(2, MAX_SKEW_KEY))
    )
    return [random_int(0, MAX_VALUE + 1).alias("value"), skew_key.alias("skew_key")]
