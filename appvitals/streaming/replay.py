"""Replay stored logs through a streaming job in their original arrival order, to test it on real traffic."""

import time
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.session import session_settings
from appvitals.sizing import limit_task_size
from appvitals.sources.loads import split_into_loads
from appvitals.storage import (
    list_folder,
    make_folder,
    move_folder,
    set_modification_time,
)
from appvitals.workspace import create_scratch_folder

_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def replay(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    logs: Mapping[str, DataFrame],
    loads: int = 3,
) -> DataFrame:
    """Replay the logs in ``loads`` parts of similar size, in arrival order, and return the job's result.

    Each log gets a scratch input folder, which is passed to the job under the log's key. The job is restarted
    from its checkpoint after each load.
    """
    if loads < 1:
        raise ValueError("a replay needs at least one load")
    folder = create_scratch_folder(spark, "replay")
    boundaries = _compute_load_boundaries(logs.values(), loads)
    staged_loads = {
        name: _write_load_files(log, boundaries) for name, log in logs.items()
    }
    input_folders = {name: f"{folder}/inbox-{name}" for name in logs}
    modification_times = count(int(time.time()) * 1000, 1000)

    for load in range(len(boundaries) + 1):
        for name in logs:
            # A stream that splits a load into batches reads files by modification time, which must follow ``loaded_at``.
            for file in list_folder(spark, staged_loads[name][load]):
                set_modification_time(
                    spark,
                    f"{staged_loads[name][load]}/{file}",
                    next(modification_times),
                )
            make_folder(spark, input_folders[name])
            move_folder(
                spark, staged_loads[name][load], f"{input_folders[name]}/{load}"
            )
        # Results finalized by one load are emitted with the next, so only the last load needs a no-data batch.
        with session_settings(
            spark, {_NO_DATA_BATCHES_KEY: str(load == len(boundaries)).lower()}
        ):
            result = job(spark, **input_folders, checkpoint=f"{folder}/checkpoint")
    return result


def _write_load_files(log: DataFrame, boundaries: list[datetime]) -> list[str]:
    """Write the loads as files small enough that even a small batch has one file per core."""
    with limit_task_size(log):
        return split_into_loads(log.repartitionByRange("loaded_at"), boundaries)


def _compute_load_boundaries(logs: Iterable[DataFrame], loads: int) -> list[datetime]:
    arrival_times = reduce(DataFrame.union, (log.select("loaded_at") for log in logs))
    quantiles = arrival_times.agg(
        F.percentile_approx("loaded_at", [load / loads for load in range(loads)], 100)
    ).first()[0]
    return sorted(set(quantiles or []))[1:]
