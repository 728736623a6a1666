"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from appvitals.shipping import ship_package

_SLICE_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and limit Arrow batches to about one slice, unless a limit is already set.

    Several copies of each batch are held off-heap on the executor, and by default a text batch can reach 64 MB.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _SLICE_BYTES * 7 // 8)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to slices of a few megabytes or a single large row."""
    prepare_tasks(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                yield pa.record_batch(list(func(batch_slice)), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. Groups are loaded in full, so the caller must bound their size."""
    prepare_tasks(groups.session)

    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(process_group, schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Sequence],
    schema: str,
    chunk_rows: int = 500_000,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups sorted by key, like a batched ``applyInArrow`` for many tiny groups.

    All columns must be numeric and non-null. They are passed as NumPy arrays, in the column order of ``df``.
    """
    prepare_tasks(df.sparkSession)
    output_schema = arrow_schema(schema)
    key_indices = [df.columns.index(key) for key in keys]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append([column.to_numpy() for column in batch.columns])
            row_count += len(batch)
            if row_count >= chunk_rows:
                columns = [np.concatenate(parts) for parts in zip(*buffer)]
                last_group_start = np.flatnonzero(
                    group_start_mask(*(columns[index] for index in key_indices))
                )[-1]
                yield pa.record_batch(
                    list(func(*(column[:last_group_start] for column in columns))),
                    schema=output_schema,
                )
                buffer, row_count = [
                    [column[last_group_start:] for column in columns]
                ], 0
        if buffer:
            yield pa.record_batch(
                list(func(*map(np.concatenate, zip(*buffer)))), schema=output_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each group. The keys must be sorted."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch
