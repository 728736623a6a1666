"""Checkpointing and materialization of intermediate results, so that they survive executor loss.

Results are stored under ``spark.checkpoint.dir``, a folder shared by all nodes in the cluster.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from appvitals.storage import ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_step_folders: ContextVar[list[ManagedFolder]] = ContextVar("step_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _local_checkpoint_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the application ends."""
    return _create_temp_folder(spark, label).location


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, so that later actions reuse the computation and see the same result."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    Iterative algorithms use this rather than :func:`checkpointed`: the next step is planned from the
    actual table size, not from size estimates that multiply with every join.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark, "table")
    _step_folders.get([]).append(folder)
    df.write.mode("append").parquet(folder.location)
    table = spark.read.schema(df.schema).parquet(folder.location)
    _table_folders[table] = folder
    return table


def materialize_with_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``df`` and return it with the values of ``aggregates`` over the whole table."""
    table = materialized(df)
    return table, tuple(table.agg(*aggregates).first())


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of ``step(*args)``, then delete the intermediate tables that the step materialized."""
    folders = []
    token = _step_folders.set(folders)
    try:
        df = step(*args)
    finally:
        _step_folders.reset(token)
    table = materialized(df)
    for folder in folders:
        folder.remove()
    return table


def release(*tables: DataFrame) -> None:
    """Delete the storage of tables returned by :func:`materialized`. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def _create_temp_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_checkpoint_folder(spark)}/appvitals-{label}", temporary=True
    )


def _local_checkpoint_folder() -> str:
    folder = tempfile.mkdtemp(prefix="appvitals-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
