"""Run NumPy code on the Arrow batches of a task, holding only a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shufflescope.workspace import distribute_package

Columns = Mapping[str, object]
Batches = Iterable[pa.RecordBatch]


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """The Arrow form of a Spark schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    frame: DataFrame,
    process: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``process`` with the batches of each task.

    It yields the result in pieces, as arrays by column name. A column that a piece lacks is null there.
    """
    distribute_package(frame.sparkSession)
    declared = arrow_schema(schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in process(batches):
            absent = dict.fromkeys(
                declared.names, pa.nulls(len(next(iter(columns.values()))))
            )
            yield from pa.Table.from_pydict(
                {**absent, **columns}, declared
            ).to_batches()

    # Plans and task metrics show the step under this name.
    run.__name__ = getattr(process, "func", process).__name__
    return frame.mapInArrow(run, schema)


def rebatch(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows`` each, but for a shorter last one."""
    waiting, count = [], 0
    for batch in batches:
        while count + batch.num_rows >= rows:
            yield pa.Table.from_batches([*waiting, batch.slice(0, rows - count)])
            waiting, count, batch = [], 0, batch.slice(rows - count)
        waiting.append(batch)
        count += batch.num_rows
    if count:
        yield pa.Table.from_batches(waiting)
