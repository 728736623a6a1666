"""Contact graph and reply time metrics from the message log.

Both directions between two users are stored in one row, keyed by the ``low`` and ``high`` user ids. This
avoids a self-join when checking whether a contact is mutual or a message was answered.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.clock import DAY, HOUR
from appvitals.functions.aggregates import (
    histogram_quantile,
    min_if,
    sum_if,
    sum_columns,
)
from appvitals.functions.numbers import ratio
from appvitals.functions.times import seconds_between, time_bucket
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.running import running_min, running_sum, add_running_totals
from appvitals.workspace import checkpointed

_PAIR_KEY = ("low", "high")
_WAIT_BUCKET_SECONDS = 10


def contact_edges(messages: DataFrame) -> DataFrame:
    """Build the daily directed contact graph, flagging first contacts and edges reciprocated on the same date."""
    pair_window = Window.partitionBy(*_PAIR_KEY)
    daily_counts = _count_messages_per_pair(
        filter_valid_events(messages, "receiver_id"), "event_date"
    ).withColumns(
        {
            f"first_{direction}": min_if(F.col(direction) > 0, "event_date").over(
                pair_window
            )
            for direction in ("up", "down")
        }
    )
    directed_edges = F.stack(
        F.lit(2), "low", "high", "up", "first_up", "high", "low", "down", "first_down"
    )
    is_mutual = (F.least("up", "down") > 0) | (F.col("low") == F.col("high"))
    return (
        daily_counts.select(
            "*", directed_edges.alias("sender_id", "receiver_id", "messages", "since")
        )
        .filter(F.col("messages") > 0)
        .withColumns(
            {"is_new": F.col("event_date") == F.col("since"), "is_mutual": is_mutual}
        )
        .select(
            "event_date", "sender_id", "receiver_id", "messages", "is_new", "is_mutual"
        )
    )


def contact_degrees(messages: DataFrame) -> DataFrame:
    """Compute lifetime message and contact counts for every sender and receiver."""
    both_directions = F.stack(
        F.lit(2), "low", "high", "up", "down", "high", "low", "down", "up"
    )
    user_contacts = _count_messages_per_pair(messages).select(
        both_directions.alias(
            "user_id", "contact_id", "messages_sent", "messages_received"
        )
    )
    has_contact = F.isnotnull("contact_id")
    has_sent = has_contact & (F.col("messages_sent") > 0)
    has_received = has_contact & (F.col("messages_received") > 0)
    return (
        user_contacts.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *sum_columns("messages_sent", "messages_received"),
            F.count_if(has_sent).alias("users_sent"),
            F.count_if(has_received).alias("users_received"),
            F.count_if(has_sent & has_received).alias("mutual_contacts"),
        )
    )


def message_reply_times(messages: DataFrame, max_wait: timedelta = DAY) -> DataFrame:
    """Compute the daily rate of replies within ``max_wait`` and their exact median wait, excluding self-messages."""
    non_self_messages = filter_valid_events(messages, "receiver_id").filter(
        F.col("user_id") != F.col("receiver_id")
    )
    histogram = checkpointed(_reply_time_histogram(non_self_messages, max_wait))
    daily_totals = histogram.groupBy("event_date").agg(
        *sum_columns("messages"),
        sum_if(F.isnotnull("wait"), "messages").alias("answered"),
    )
    bucketed = histogram.withColumn(
        "band", F.floor(F.col("wait") / _WAIT_BUCKET_SECONDS)
    )
    cumulative = add_running_totals(
        bucketed, ["event_date"], "band", ["wait"], {"reached": running_sum("messages")}
    )
    return (
        daily_totals.join(cumulative.drop("messages"), "event_date", "left")
        .groupBy("event_date", "messages", "answered")
        .agg(
            ratio("answered", "messages").alias("answer_rate"),
            histogram_quantile("wait", "reached", "answered", 0.5).alias(
                "median_seconds"
            ),
        )
    )


def _reply_time_histogram(messages: DataFrame, max_wait: timedelta) -> DataFrame:
    """Count ``messages`` per date and ``wait`` in seconds, which is null if there is no reply within ``max_wait``."""
    next_times = {
        f"next_{direction}": running_min(F.when(F.col(direction) > 0, F.col("time")))
        for direction in ("up", "down")
    }
    pair_counts = _count_messages_per_pair(messages, "time").withColumn(
        "hour", time_bucket("time", HOUR)
    )
    with_next_times = add_running_totals(
        pair_counts,
        _PAIR_KEY,
        "hour",
        ["time"],
        next_times,
        descending=True,
        include_current=False,
    )
    both_directions = F.stack(F.lit(2), "up", "next_down", "down", "next_up")
    wait_seconds = seconds_between("time", "reply_time")
    return (
        with_next_times.select("time", both_directions.alias("messages", "reply_time"))
        .filter(F.col("messages") > 0)
        .groupBy(
            F.to_date("time").alias("event_date"),
            F.when(wait_seconds <= max_wait.total_seconds(), wait_seconds).alias(
                "wait"
            ),
        )
        .agg(*sum_columns("messages"))
    )


def _count_messages_per_pair(messages: DataFrame, *keys: str) -> DataFrame:
    """Count messages per user pair and ``keys`` in each direction: ``up`` (low to high) and ``down`` (high to low).

    Self-messages and messages with a null sender or receiver count as ``up``.
    """
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    is_down = F.coalesce(sender > receiver, F.lit(False))
    low = F.when(is_down, receiver).otherwise(sender)
    high = F.when(is_down, sender).otherwise(receiver)
    return messages.groupBy(low.alias("low"), high.alias("high"), *keys).agg(
        F.count_if(~is_down).alias("up"), F.count_if(is_down).alias("down")
    )
