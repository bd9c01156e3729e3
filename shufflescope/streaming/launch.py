"""Start streaming queries with defaults tuned for unbounded state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shufflescope.session import session_settings, get_shuffle_partitions
from shufflescope.sources.folders import is_local_filesystem

STATE_PARTITIONS_CONF = "spark.shufflescope.statePartitions"

# State never expires and would outgrow the heap, so store it on disk with RocksDB.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local file system, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_FILESYSTEM_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start or resume a streaming query. Session settings override the defaults and are left unchanged.

    The number of state partitions is fixed on first start. It comes from ``spark.shufflescope.statePartitions``,
    falling back to the session's ``spark.sql.shuffle.partitions``.
    """
    defaults = _STATE_STORE_DEFAULTS | (
        _LOCAL_FILESYSTEM_DEFAULTS if is_local_filesystem(spark, checkpoint) else {}
    )
    settings = {key: spark.conf.get(key, default) for key, default in defaults.items()}
    settings["spark.sql.shuffle.partitions"] = spark.conf.get(
        STATE_PARTITIONS_CONF, str(get_shuffle_partitions(spark))
    )
    with session_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint)
