"""List a scan's input files as a DataFrame. This is the only way to detect empty files, which produce no scan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``length`` and ``content`` of each file under a folder. An unreadable file fails the scan."""
    read_options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": False,
        "ignoreMissingFiles": False,
    }
    return spark.read.format("binaryFile").options(**read_options).load(path)


def count_files(scan: DataFrame) -> int:
    """Count a scan's input files without transferring their paths out of the JVM."""
    return len(scan._jdf.inputFiles())


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the URIs of a scan's input files in a ``_file`` column."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    file_uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        file_uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("_file")


def find_empty_files(binary_files: DataFrame) -> DataFrame:
    """Return the ``_file`` of each zero-byte file in a :func:`read_binary_files` scan."""
    # Normalize the URIs, because the listing and the scan format an empty host differently.
    listed_uri, scanned_uri = (
        regexp_replace(column, r"\A(\w+):/+", "$1:/") for column in ("_file", "scanned")
    )
    return list_input_files(binary_files).join(
        binary_files.selectExpr("_metadata.file_path AS scanned"),
        listed_uri == scanned_uri,
        "anti",
    )
