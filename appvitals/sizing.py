"""Helpers that scale task and partition counts with input size.

Spark sizes tasks by compressed bytes. A high-cardinality aggregation, or one that explodes its input first, needs
many times that in memory. These helpers only affect partitioning, never the result.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.session import session_settings
from appvitals.storage import file_size
from appvitals.workspace import checkpointed, materialized

# On-disk bytes that one task can explode and aggregate within a few hundred megabytes of memory.
TASK_BYTES = 8 << 20
# Rows, counted after fan-out, that one task can aggregate in that memory even if every grouping key is distinct.
ROWS_PER_TASK = 400_000
_FILE_SAMPLE_SIZE = 32
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_task_count(df: DataFrame, task_bytes: int | None = None) -> int:
    """Estimate one task per ``task_bytes`` (default ``TASK_BYTES``) of input files, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        _estimate_split_count(df, task_bytes or TASK_BYTES),
    )


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum micro-batch size that keeps each core and state partition within ``TASK_BYTES``."""
    num_cores = spark.sparkContext.defaultParallelism
    return TASK_BYTES * min(num_cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


def limit_task_size(
    df: DataFrame, shuffle_bytes: int | None = None
) -> AbstractContextManager[None]:
    """Temporarily cap task input at about twice ``TASK_BYTES``, or at ``shuffle_bytes`` for shuffle reads if given.

    The initial shuffle partition count scales with the input file size of ``df``. Stricter session settings are kept.
    """
    spark = df.sparkSession
    limits = {
        "spark.sql.files.maxPartitionBytes": 2 * TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes
        or 2 * TASK_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key, str(limit))))
        for key, limit in limits.items()
    }
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    settings[_INITIAL_PARTITIONS_KEY] = max(
        num_partitions, 2 * _estimate_split_count(df, TASK_BYTES)
    )
    return session_settings(spark, {key: str(value) for key, value in settings.items()})


def materialize_with_task_limit(df: DataFrame) -> DataFrame:
    """Materialize ``df`` under :func:`limit_task_size`. A lazy result would run after the settings are restored."""
    with limit_task_size(df):
        return materialized(df)


def checkpoint_with_task_limit(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` under :func:`limit_task_size`, so that downstream tasks stay bounded too.

    Use this instead of :func:`materialize_with_task_limit` for results that grow with the input. A checkpoint
    preserves its partitions, whereas a table's files would be packed into large splits again.
    """
    with limit_task_size(df):
        return checkpointed(df)


def repartition_for_fanout(
    df: DataFrame, keys: Sequence[str], fanout: int
) -> DataFrame:
    """Checkpoint ``df`` and repartition it by ``keys`` so that tasks can expand each row into ``fanout`` rows.

    Input file size does not predict the row count after an aggregation, so rows are counted during the checkpoint.
    """
    observed_df = df.observe("stored_rows", F.count("*"))
    checkpointed_df = checkpoint_with_task_limit(observed_df)
    row_count = (
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply("stored_rows")
        .getLong(0)
    )
    return checkpointed_df.repartition(
        max(estimate_task_count(df), math.ceil(row_count * fanout / ROWS_PER_TASK)),
        *keys,
    )


def _estimate_split_count(df: DataFrame, size: int) -> int:
    """Estimate the split count from an evenly spaced file sample, since checking every remote file would be slow."""
    files = sorted(df.inputFiles())
    sample_sizes = [
        file_size(df.sparkSession, file)
        for file in files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    ]
    return (
        math.ceil(len(files) * sum(sample_sizes) / len(sample_sizes) / size)
        if files
        else 0
    )
