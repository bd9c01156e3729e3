"""Ingest the run tables of a completed campaign into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shufflescope.sources.csv_tables import read_csv
from shufflescope.sources.output import append_new_rows
from shufflescope.sources.schemas import REPORT_COLUMNS, TABLE_SCHEMAS
from shufflescope.sources.tables import uses_raw_source, load_table


def read_report_table(
    spark: SparkSession, path: str, table: str, campaign_id: int
) -> DataFrame:
    """Read a campaign's 'runtime', 'shuffle' or 'spill' CSV into the archive schema, ignoring extra columns."""
    archive_schema = StructType.fromDDL(TABLE_SCHEMAS[f"{table}_runs"])
    runs = read_csv(
        spark,
        path,
        StructType([archive_schema[column] for column in REPORT_COLUMNS[table]]),
    )
    return runs.withColumn("campaign_id", lit(campaign_id).cast("long")).select(
        archive_schema.names
    )


def archive_report(
    spark: SparkSession, report_dir: str, campaign_id: int, data_dir: str
) -> None:
    """Append the three run tables in ``report_dir`` to those in ``data_dir``, skipping runs already archived."""
    for table in REPORT_COLUMNS:
        name = f"{table}_runs"
        parquet_path = f"{data_dir}/{name}.parquet"
        if uses_raw_source(spark, data_dir, name):
            # The Parquet table will take precedence over the CSV files, so seed it with their rows.
            load_table(spark, data_dir, name).write.parquet(parquet_path)
        append_new_rows(
            read_report_table(spark, f"{report_dir}/{table}", table, campaign_id),
            parquet_path,
            ["app_id"],
        )
