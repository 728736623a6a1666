"""Utilities for detecting hot keys and salting skewed joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.columns import ColumnOrName
from appvitals.sizing import estimate_task_count

Join = Callable[[DataFrame], DataFrame]

# Minimum row count for a hot key. A single task easily handles anything smaller.
HOT_ROWS = 20_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SALT_BUCKETS = 512
# A sort-merge join streams sorted rows, so its tasks can be large. Fewer tasks mean fewer partial sums to shuffle.
_JOIN_TASK_BYTES = 64 << 20


def find_hot_keys(rows: DataFrame, key: str, row_count: int | None = None) -> list:
    """Return the keys frequent enough to need salting. Pass ``row_count``, if known, to skip scanning small tables."""
    if row_count is not None and row_count < HOT_ROWS:
        return []
    return find_hot_keys_from_counts(
        rows.filter(F.isnotnull(key)).groupBy(key).count(), key, "count"
    )


def find_hot_keys_from_counts(key_counts: DataFrame, key: str, count_col: str) -> list:
    """Like :func:`find_hot_keys`, but use precomputed row counts per key."""
    hot_key_counts = key_counts.select(key, count_col).filter(
        F.col(count_col) >= HOT_ROWS
    )
    return [
        row[key]
        for row in hot_key_counts.orderBy(F.desc(count_col)).take(_MAX_HOT_KEYS)
    ]


def find_hot_dates(log: DataFrame, min_share: float = 0.1) -> list[date | None]:
    """Return the dates, including null, with at least ``min_share`` of the log's rows and ``HOT_ROWS`` rows."""
    counts = dict(log.groupBy("event_date").count().collect())
    threshold = max(HOT_ROWS, min_share * sum(counts.values()))
    return [day for day, count in counts.items() if count >= threshold]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Sequence,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup``, salting the hot keys.

    Rows with a hot key are assigned to salt buckets by the hash of ``spread_by``. Only the lookup rows for
    those keys are replicated per bucket. ``hot`` affects partitioning but never the result.
    """
    if not hot:
        return rows.join(lookup, key, how)
    salted = rows.withColumn("lane", salt_column(key, hot, spread_by))
    return salted.join(_replicate_per_salt(lookup, key, hot), [key, "lane"], how).drop(
        "lane"
    )


@contextmanager
def repeated_spread_join(
    rows: DataFrame, key: str, hot: Sequence, spread_by: str
) -> Iterator[Join]:
    """Yield a function that runs an inner :func:`salted_join` against a given lookup table, for use in loops.

    ``rows`` is shuffled and sorted once and cached until the context exits, so each join shuffles only its lookup.
    """
    join_keys = [key, "lane"]
    salted = rows.withColumn("lane", salt_column(key, hot, spread_by)).repartition(
        estimate_task_count(rows, _JOIN_TASK_BYTES), *join_keys
    )
    cached = salted.sortWithinPartitions(*join_keys).persist()
    try:
        # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
        cached.count()
        yield lambda lookup: cached.join(
            _replicate_per_salt(lookup, key, hot).hint("merge"), join_keys
        ).drop("lane")
    finally:
        cached.unpersist()


def salt_column(key: str, hot: Sequence, spread_by: ColumnOrName) -> Column:
    """Return the salt for each row, which is 0 unless its key is hot."""
    return F.pmod(F.hash(spread_by), _salt_bucket_count(key, hot))


def _replicate_per_salt(lookup: DataFrame, key: str, hot: Sequence) -> DataFrame:
    return lookup.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), _salt_bucket_count(key, hot) - 1))
    )


def _salt_bucket_count(key: str, hot: Sequence) -> Column:
    is_hot = F.col(key).isin(list(hot))
    return F.when(
        is_hot | F.isnull(key) if None in hot else is_hot, _SALT_BUCKETS
    ).otherwise(1)
