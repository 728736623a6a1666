"""Derive user profiles from event attributes, as the logs have no user table.

A user's attributes are those of their latest event. Timestamp ties are broken by the greatest attribute
tuple, so the result does not depend on row order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.aggregates import sum_columns
from appvitals.functions.events import is_message
from appvitals.operators.activity import filter_valid_events
from appvitals.schemas import ATTRIBUTES


def partial_profiles(activity: DataFrame) -> DataFrame:
    """Pre-aggregate events to one row per user and attribute combination for :func:`merge_profiles`."""
    return (
        filter_valid_events(activity)
        .groupBy("user_id", *ATTRIBUTES)
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_if(~is_message()).alias("feed_rows"),
            F.count_if(is_message()).alias("messages_sent"),
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profile rows into one row per user. The merge is associative, so it can run incrementally."""
    merged = profiles.groupBy("user_id").agg(
        F.max(F.struct("last_time", *ATTRIBUTES)).alias("latest"),
        F.min("first_time").alias("first_time"),
        *sum_columns("feed_rows", "messages_sent"),
    )
    attribute_columns = [f"latest.{name}" for name in ATTRIBUTES]
    return merged.select(
        "user_id",
        *attribute_columns,
        "first_time",
        "latest.last_time",
        "feed_rows",
        "messages_sent",
    )


def merge_first_seen(first_seen_rows: DataFrame) -> DataFrame:
    """Return the earliest date per user and source, with the loads that inserted the key and set that date."""
    merged = first_seen_rows.groupBy("user_id", "source").agg(
        F.min(F.struct("first_date", "updated_in")).alias("earliest"),
        F.min("inserted_in").alias("inserted_in"),
    )
    return merged.select(
        "user_id", "source", "earliest.first_date", "inserted_in", "earliest.updated_in"
    )


def user_attribute_history(activity: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's attributes as of the end of each active day."""
    last_seen = (
        filter_valid_events(activity)
        .groupBy("user_id", "event_date", *ATTRIBUTES)
        .agg(F.max("time").alias("time"))
    )
    latest = F.max(F.struct("time", F.struct(*ATTRIBUTES).alias("state")))
    daily_states = last_seen.groupBy("user_id", "event_date").agg(
        latest["state"].alias("state")
    )

    user_window = Window.partitionBy("user_id")
    date_window = user_window.orderBy("event_date")
    changes = daily_states.withColumns(
        {
            "changed": ~F.col("state").eqNullSafe(F.lag("state").over(date_window)),
            "days_before": F.row_number().over(date_window) - 1,
            "all_days": F.count("*").over(user_window),
        }
    ).filter("changed")
    days_before_next_change = F.coalesce(
        F.lead("days_before").over(date_window), "all_days"
    )
    return changes.select(
        "user_id",
        F.row_number().over(date_window).alias("version"),
        "state.*",
        F.col("event_date").alias("valid_from"),
        F.lead("event_date").over(date_window).alias("valid_to"),
        (days_before_next_change - F.col("days_before")).alias("active_days"),
    )
