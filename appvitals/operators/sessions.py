"""Gap-based sessionization of events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.aggregates import sum_columns
from appvitals.functions.times import shift_time, time_bucket

SESSION_GAP = timedelta(minutes=30)


def sessionize(
    events: DataFrame,
    key: str,
    counters: Sequence[Column],
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return one row per session with ``start_time``, ``end_time`` and the additive, named ``counters``.

    A session ends when the key's next event is more than ``gap`` later. Events in the same time bucket of that
    width always share a session, so each bucket is pre-aggregated before the shuffle. The window then sees
    at most one row per key and bucket, even for a hot key with a third of all events.
    """
    return merge_sessions(build_partial_sessions(events, key, counters, gap), key, gap)


def build_partial_sessions(
    events: DataFrame,
    key: str,
    counters: Sequence[Column],
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Aggregate events into partial sessions: ``start_time``, ``end_time`` and counters per key and time bucket."""
    buckets = events.groupBy(key, time_bucket("time", gap).alias("slot"))
    return buckets.agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), *counters
    ).drop("slot")


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap`` apart."""
    counter_names = [
        name
        for name in partial_sessions.columns
        if name not in (key, "start_time", "end_time")
    ]
    window = Window.partitionBy(key).orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("start_time") > shift_time(prev_max_end, gap)
        )
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *sum_columns(*counter_names)
        )
        .drop("session")
    )
