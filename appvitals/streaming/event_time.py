"""Event-time helpers for late data, watermarks and deduplication."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.times import format_interval, shift_time, to_instant

# The precision of Spark's watermarks. Adding this to a watermark delay makes its bound exclusive.
WATERMARK_STEP = timedelta(milliseconds=1)

_DEDUP_SALT_BUCKETS = 64


def is_on_time(lateness: timedelta) -> Column:
    """Return whether a row arrived between its event time and ``lateness`` after it; never null.

    Which rows a watermark drops depends on batch boundaries. This predicate depends only on the row
    itself, and no row that satisfies it is behind a watermark with the same delay.
    """
    return F.coalesce(
        F.col("loaded_at").between(F.col("time"), shift_time("time", lateness)),
        F.lit(False),
    )


def with_event_time(stream: DataFrame, delay: timedelta) -> DataFrame:
    """Add ``event_time``, the time-zone-aware form of ``time``, and watermark it with the given ``delay``."""
    return stream.withColumn("event_time", to_instant("time")).withWatermark(
        "event_time", format_interval(delay)
    )


def deduplicate_events(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns`` and ``event_time``, emitting each key as soon as it first arrives.

    Streaming deduplication has no map-side combine, so a burst of redeliveries would be skewed onto
    one task. A first stage salts the rows and keeps at most one duplicate per salt bucket.
    """
    key_columns = ["event_time", *columns]
    salted = stream.select(
        *key_columns, F.floor(F.rand(seed=0) * _DEDUP_SALT_BUCKETS).alias("lane")
    )
    return salted.dropDuplicates().drop("lane").dropDuplicates()
