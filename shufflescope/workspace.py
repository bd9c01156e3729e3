"""Manage intermediate files on storage shared by all executors.

Intermediate results are written under the directory set in ``spark.checkpoint.dir``, so they
survive executor loss.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shufflescope.sources.folders import (
    get_qualified_uri,
    resolve_hadoop_path,
    write_file,
)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shufflescope-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named scratch directory that is deleted when the application exits."""
    scratch_dir = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. Return it unchanged if already materialized.

    This truncates lineage and gives the optimizer accurate size statistics, so that a later join
    broadcasts the result only if it really is small.
    """
    if df in _scratch_tables:
        return df
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(scratch_dir)
    materialized_df = spark.read.schema(df.schema).parquet(scratch_dir)
    _scratch_tables[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if scratch_dir := _scratch_tables.pop(df, None):
            file_system, path = resolve_hadoop_path(df.sparkSession, scratch_dir)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it, wherever the driver loaded it from.

    A package imported from an archive is skipped, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(get_qualified_uri(spark, zip_path))
    _contexts_with_package.add(spark.sparkContext)
