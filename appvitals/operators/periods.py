"""Filters that restrict a log or daily table to a run's time range."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.clock import DAY, QUARTER_HOUR, bucket_start, midnight
from appvitals.functions.times import time_literal


def filter_times(log: DataFrame, start: datetime | None, end: datetime) -> DataFrame:
    """Keep rows from ``start`` (inclusive, if given) to ``end`` (exclusive).

    Filtering on ``event_date`` as well as ``time`` enables partition pruning on logs partitioned by date.
    Large logs should be stored that way: Parquet statistics cannot skip rows on a timestamp without a time zone.
    """
    last_day = (end - timedelta(microseconds=1)).date()
    in_range = (F.col("time") < time_literal(end)) & (F.col("event_date") <= last_day)
    if start is not None:
        in_range &= (F.col("time") >= time_literal(start)) & (
            F.col("event_date") >= start.date()
        )
    return log.filter(in_range)


def filter_dates(log: DataFrame, start_date: date | None, end_date: date) -> DataFrame:
    """Keep rows from ``start_date`` (if given) through ``end_date``, both inclusive."""
    return filter_times(
        log, midnight(start_date) if start_date else None, midnight(end_date) + DAY
    )


def filter_listed_dates(log: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Keep rows on any of the given ``dates``, which must not be empty."""
    return filter_dates(log, min(dates), max(dates)).filter(
        F.col("event_date").isin(list(dates))
    )


def filter_history(log: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows from all complete days before ``as_of``."""
    return filter_times(log, None, midnight(as_of))


def filter_trailing_days(log: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Keep rows from the last ``days`` complete days."""
    return filter_times(log, midnight(as_of) - days * DAY, midnight(as_of))


def filter_yesterday(log: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows from the last complete day."""
    return filter_trailing_days(log, as_of, 1)


def filter_closed_buckets(
    log: DataFrame, as_of: datetime, width: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Keep rows from the start of yesterday up to, but excluding, the current incomplete bucket."""
    return filter_times(log, midnight(as_of) - DAY, bucket_start(as_of, width))


def find_latest_date(log: DataFrame, as_of: datetime, days: int) -> date | None:
    """Return the latest date with data in the last ``days`` complete days.

    This is almost always yesterday, so check for a single row there before scanning the other days.
    """
    if filter_yesterday(log, as_of).limit(1).count():
        return as_of.date() - DAY
    return filter_trailing_days(log, as_of, days).agg(F.max("event_date")).first()[0]


def distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct dates, oldest first. The result size is bounded by the date range, not the row count."""
    rows = (
        df.filter(F.isnotnull("event_date")).select("event_date").distinct().collect()
    )
    return sorted(row.event_date for row in rows)
