"""Merge the runtime, shuffle and spill tables into a persisted table with one correctly labelled row per run."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from shufflescope.archive.labels import repair_labels
from shufflescope.operators.unions import union_all
from shufflescope.sources.keyed_table import KeyedTable
from shufflescope.sources.schemas import RUN_MEASURES

_IDENTITY_FIELDS = {
    "campaign_id": "BIGINT",
    "name": "STRING",
    "manager": "STRING",
    "workload": "STRING",
    "size_tag": "STRING",
}


def _source_struct_type(source: str) -> str:
    fields = {**_IDENTITY_FIELDS, **dict.fromkeys(RUN_MEASURES[source], "DOUBLE")}
    return f"STRUCT<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"


class RunTable:
    """Table of runs with one struct column per source, so merges are idempotent and sources may arrive in any order."""

    def __init__(self, spark: SparkSession, table_dir: str):
        source_ddl = ", ".join(
            f"{source} {_source_struct_type(source)}" for source in RUN_MEASURES
        )
        self._rows = KeyedTable(
            spark, table_dir, f"app_id STRING, {source_ddl}", ["app_id"]
        )

    def merge(self, **sources: DataFrame) -> None:
        """Upsert rows from any of ``runtime``, ``shuffle`` and ``spill``. Only new or changed runs are written."""
        if not sources or not sources.keys() <= RUN_MEASURES.keys():
            raise ValueError(
                f"Name one or more of {', '.join(RUN_MEASURES)}, not {sorted(sources)}."
            )
        source_dfs = [
            repair_labels(runs).select(
                "app_id", struct(*_IDENTITY_FIELDS, *RUN_MEASURES[source]).alias(source)
            )
            for source, runs in sources.items()
        ]
        incoming = (
            union_all(source_dfs)
            .groupBy("app_id")
            .agg(*(F.max(source).alias(f"new_{source}") for source in sources))
        )
        merged_cols = {source: coalesce(f"new_{source}", source) for source in sources}
        is_unchanged = reduce(
            operator.and_,
            (expr.eqNullSafe(col(source)) for source, expr in merged_cols.items()),
        )
        changes = (
            incoming.join(self._rows.read(), "app_id", "left")
            .filter(~is_unchanged)
            .withColumns(merged_cols)
        )
        self._rows.upsert(changes.select("app_id", *RUN_MEASURES))

    def read(self) -> DataFrame:
        """Return the merged runs, coalescing each label in source order: runtime, shuffle, spill."""
        return self._rows.read().select(
            "app_id",
            *(
                coalesce(*(f"{source}.{field}" for source in RUN_MEASURES)).alias(field)
                for field in _IDENTITY_FIELDS
            ),
            *(
                f"{source}.{measure}"
                for source, measures in RUN_MEASURES.items()
                for measure in measures
            ),
            reduce(
                operator.add,
                (col(source).isNotNull().cast("int") for source in RUN_MEASURES),
            ).alias("n_sources"),
        )
