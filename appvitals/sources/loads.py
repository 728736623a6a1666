"""Split a stored log into its original loads, to backfill its history or replay it through a job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.times import time_literal
from appvitals.session import session_settings
from appvitals.sizing import TASK_BYTES
from appvitals.storage import list_folder
from appvitals.workspace import create_scratch_folder


def split_into_loads(log: DataFrame, boundaries: Sequence[datetime]) -> list[str]:
    """Write the log to one scratch folder per load in a single pass. Each boundary is the inclusive start of a load.

    If the log is sorted by ``loaded_at``, each load's files preserve that order when sorted by name.
    """
    root = create_scratch_folder(log.sparkSession, "loads")
    df = log.drop("event_date")
    load_index = sum(
        (
            (F.col("loaded_at") >= time_literal(start)).cast("int")
            for start in boundaries
        ),
        F.lit(0),
    )
    # Limit the row group size: each one is fully buffered on write and read by a single task, regardless of split size.
    writer = df.withColumn("load", load_index).write.option(
        "parquet.block.size", TASK_BYTES
    )
    # Allow one concurrent file writer per load so that tasks do not have to sort their rows by load first.
    with session_settings(
        log.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(boundaries) + 2)},
    ):
        writer.mode("append").partitionBy("load").parquet(root)
    folders = [f"{root}/load={load}" for load in range(len(boundaries) + 1)]
    for folder in folders:
        if not list_folder(log.sparkSession, folder):
            df.filter(F.lit(False)).write.parquet(folder)
    return folders
