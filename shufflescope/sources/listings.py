"""List the files in campaign output folders.

Spark's file sources ignore names that start with an underscore or a dot, but completion checks depend
on those files. The folders are therefore listed on the executors, through Arrow's file systems.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from shufflescope.sources.schemas import TABLE_SCHEMAS


def list_result_files(campaigns: DataFrame, results_path: str) -> DataFrame:
    """Build the ``result_files`` table from ``<results_path>/<campaign_id>/``. A missing folder produces no rows.

    ``results_path`` must be an absolute path or a URI.
    """

    def list_campaign_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, root = fs.FileSystem.from_uri(results_path.rstrip("/"))
        for campaign_id in (
            campaign_id for batch in batches for campaign_id in batch["campaign_id"]
        ):
            folder = f"{root}/{campaign_id}"
            entries = file_system.get_file_info(
                fs.FileSelector(folder, allow_not_found=True, recursive=True)
            )
            files = [
                (
                    campaign_id,
                    entry.path.removeprefix(f"{folder}/"),
                    entry.size,
                    entry.mtime,
                )
                for entry in entries
                if entry.is_file
            ]
            if files:
                yield pd.DataFrame(
                    files, columns=["campaign_id", "file_path", "bytes", "modified_at"]
                )

    num_partitions = campaigns.sparkSession.sparkContext.defaultParallelism
    partitioned_ids = campaigns.select("campaign_id").repartition(
        num_partitions, "campaign_id"
    )
    return partitioned_ids.mapInPandas(
        list_campaign_files, TABLE_SCHEMAS["result_files"]
    )
