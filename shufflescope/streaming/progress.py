"""Track campaign progress from a stream of output file metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shufflescope.plans.grid import expand_campaign_grid, success_marker_path
from shufflescope.streaming.live_table import LiveTable


def campaign_progress(
    result_files: DataFrame, folder: str, campaigns: DataFrame
) -> LiveTable:
    """Track how many of each campaign's planned outputs have a ``_SUCCESS`` marker, and the latest marker time."""
    marker_key = ["campaign_id", "file_path"]
    expected_df = expand_campaign_grid(campaigns).select(
        "campaign_id", success_marker_path("output_label").alias("file_path")
    )
    completed_counts = (
        result_files.filter(col("file_path").endswith("/_SUCCESS"))
        .join(expected_df, marker_key, "left_semi")
        .dropDuplicates(marker_key)
        .groupBy("campaign_id")
        .agg(count("*").alias("done"), F.max("modified_at").alias("last_done_at"))
    )

    def add_completion_status(stored_df: DataFrame) -> DataFrame:
        planned_counts = expected_df.groupBy("campaign_id").agg(
            count_distinct("file_path").alias("planned")
        )
        return (
            campaigns.select("campaign_id")
            .join(planned_counts, "campaign_id", "left")
            .join(stored_df, "campaign_id", "left")
            .fillna(0, ["planned", "done"])
            .withColumn("complete", (col("done") == col("planned")) & (col("done") > 0))
        )

    return LiveTable(
        completed_counts, ["campaign_id"], folder, view=add_completion_status
    )
