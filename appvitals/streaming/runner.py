"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from appvitals.session import session_settings
from appvitals.storage import get_filesystem_scheme

# RocksDB keeps state on disk and checkpoints it as a changelog, so state can exceed executor memory.
_DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint file manager spawns several shell commands per committed file.
_MOUNTED_FS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    checkpoint: str,
    every: timedelta | None = None,
) -> None:
    """Run the named queries concurrently until all terminate. If one fails, the others are stopped.

    Configuration already set on the session takes precedence over the defaults above.
    """
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    defaults = {
        **_DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    if get_filesystem_scheme(spark, checkpoint) == "file":
        defaults |= _MOUNTED_FS_CONF
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    active_queries = []
    try:
        with session_settings(spark, missing_conf):
            for name, writer in writers.items():
                active_queries.append(
                    writer.option("checkpointLocation", f"{checkpoint}/{name}")
                    .trigger(**trigger)
                    .start()
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def append_to_folder(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer to a Parquet sink, whose commit log exposes each batch to readers exactly once."""
    return stream.writeStream.format("parquet").option("path", folder)


def read_committed_output(stream: DataFrame, folder: str) -> DataFrame:
    """Read the rows that :func:`append_to_folder` has committed for the stream so far."""
    return stream.sparkSession.read.schema(stream.schema).parquet(folder)
