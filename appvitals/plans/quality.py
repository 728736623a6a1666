"""Data profiling, quality checks and deduplication for the event logs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.clock import DAY, QUARTER_HOUR
from appvitals.functions.aggregates import max_if, min_if, sum_if, sum_columns
from appvitals.functions.events import (
    ADS,
    ANDROID,
    IOS,
    LIKE,
    ORGANIC,
    VIEW,
    is_message,
)
from appvitals.functions.times import seconds_between, shift_time, time_literal
from appvitals.schemas import ATTRIBUTES


def log_quality_audit(activity: DataFrame) -> DataFrame:
    """Count nulls, invalid codes, late or future-dated rows and duplicates per service and load date."""
    loaded_at = F.col("loaded_at")
    load_keys = ["service", F.to_date(loaded_at).alias("load_date")]
    events = activity.groupBy(
        *load_keys, "time", "user_id", "post_id", "receiver_id", "action", *ATTRIBUTES
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(loaded_at > shift_time("time", QUARTER_HOUR)).alias("late_rows"),
        F.count_if(F.col("time") > loaded_at).alias("future_rows"),
    )
    violations = {
        "no_time": F.isnull("time"),
        "no_user": F.isnull("user_id"),
        "no_target": F.isnull(_target_id()),
        "odd_action": ~is_message() & _is_null_or_not_in("action", VIEW, LIKE),
        "odd_os": _is_null_or_not_in("os", IOS, ANDROID),
        "odd_source": _is_null_or_not_in("source", ADS, ORGANIC),
    }
    return events.groupBy("service", "load_date").agg(
        *sum_columns("row_count"),
        *(
            sum_if(condition, "row_count").alias(name)
            for name, condition in violations.items()
        ),
        *sum_columns("late_rows", "future_rows"),
        F.sum(F.col("row_count") - 1).alias("repeated_rows"),
    )


def time_extent(
    activity: DataFrame, as_of: datetime, max_delay: timedelta = 365 * DAY
) -> DataFrame:
    """Return each log's event-time range and freshness at ``as_of``.

    A large ``idle_seconds`` means that ingestion has stalled. ``first_time`` and ``last_time`` exclude the
    ``wrong_clock_rows``, whose event time is after their load time or more than ``max_delay`` before it.
    """
    now = time_literal(as_of)
    has_valid_time = F.col("loaded_at").between(
        F.col("time"), shift_time("time", max_delay)
    )
    loaded_rows = activity.filter(F.col("loaded_at") <= now)
    extent = loaded_rows.groupBy("service").agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_valid_time).alias("wrong_clock_rows"),
        min_if(has_valid_time, "time").alias("first_time"),
        max_if(has_valid_time, "time").alias("last_time"),
        F.max("loaded_at").alias("last_arrival"),
    )
    return extent.withColumn("idle_seconds", seconds_between("last_arrival", now))


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``loaded_at`` and counting occurrences in ``copies``."""
    key_columns = [name for name in log.columns if name != "loaded_at"]
    return log.groupBy(*key_columns).agg(
        F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    )


def activity_inventory(activity: DataFrame) -> DataFrame:
    """Return row counts, distinct ID counts and the event-time range per date and service."""
    target_count = F.count_distinct(_target_id())
    return activity.groupBy("event_date", "service").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.when(is_message(), 0).otherwise(target_count).alias("posts"),
        F.when(is_message(), target_count).otherwise(0).alias("receivers"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def _target_id() -> Column:
    """Return the post ID of a feed event or the receiver ID of a message."""
    return F.coalesce("post_id", "receiver_id")


def _is_null_or_not_in(column: str, *allowed_values: str) -> Column:
    return F.isnull(column) | ~F.col(column).isin(*allowed_values)
