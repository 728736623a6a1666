"""Running totals for skewed keys that are too large for one task.

A plain window sends all rows of a key to one task. Here each key's rows are split into ordered buckets.
Each bucket is scanned independently, and only one summary row per bucket enters the per-key window.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class RunningAggregate:
    """An input value, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum, which is null until the first non-null value."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative maximum."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum."""
    return RunningAggregate(as_column(value), F.min, F.least)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    descending: bool = False,
    include_current: bool = True,
) -> DataFrame:
    """Add a column for each of ``totals``, aggregated over each key's rows up to the current row.

    ``bucket_col`` is a coarser version of the first of ``order_cols``, such as the hour of a timestamp. The
    ordering must have no ties; aggregating tied rows beforehand also collapses duplicates. Rows with a null
    key or bucket are dropped.
    """
    direction = F.desc if descending else F.asc
    partition_cols = [*keys, bucket_col]
    bucketed = df.filter(
        reduce(operator.and_, map(F.isnotnull, partition_cols))
    ).repartition(*partition_cols)

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(direction(bucket_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {
        f"carried_{name}": total.aggregate(name).over(preceding_buckets)
        for name, total in totals.items()
    }
    prefix_totals = (
        bucketed.groupBy(*partition_cols)
        .agg(
            *(
                total.aggregate(total.value).alias(name)
                for name, total in totals.items()
            )
        )
        .select(
            *partition_cols, *(value.alias(name) for name, value in prefix_cols.items())
        )
        .dropna(how="all", subset=list(prefix_cols))
    )

    frame_end = Window.currentRow if include_current else -1
    bucket_window = Window.partitionBy(*partition_cols).orderBy(
        *map(direction, order_cols)
    )
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, frame_end)
    results = [
        total.combine(
            F.col(f"carried_{name}"), total.aggregate(total.value).over(running_window)
        ).alias(name)
        for name, total in totals.items()
    ]
    return bucketed.join(prefix_totals, partition_cols, "left").select(
        *df.columns, *results
    )
