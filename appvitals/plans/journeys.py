"""User journey analyses: sessions, the activation funnel and like attribution."""

from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.clock import HOUR, WEEK
from appvitals.functions.aggregates import max_if, min_if
from appvitals.functions.events import (
    activity_counts,
    is_like,
    is_message,
    is_view,
    is_view_or_like,
)
from appvitals.functions.times import seconds_between, shift_time, time_bucket
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.bloom import bloom_filter_rows
from appvitals.operators.running import running_max, running_sum, add_running_totals
from appvitals.operators.sessions import SESSION_GAP, sessionize
from appvitals.workspace import materialized


def user_sessions(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events across both services."""
    return sessionize(
        filter_valid_events(activity),
        "user_id",
        [F.count("*").alias("row_count"), *activity_counts()],
        gap,
    )


def activation_funnel(
    activity: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Count each date's new users who view, then like, then send a message within ``conversion_window``.

    The first and last like and message per user and date resolve most cases. Individual events are only needed
    for dates where the likes span the first view or the messages span the deadline.
    """
    events = filter_valid_events(activity)
    time = F.col("time")
    first_view = F.col("first_view")
    deadline = F.col("deadline")
    journey_keys = ("user_id", "cohort_date", "first_view", "deadline")
    user_day_keys = ["user_id", "event_date"]
    user_days = materialized(_daily_activity_until_deadline(events, conversion_window))
    boundary_cols = [
        (f"{bound}_{step}", F.lit(step == "message"))
        for step in ("like", "message")
        for bound in ("min", "max")
    ]
    boundary_events = user_days.select(
        *journey_keys,
        F.stack(F.lit(4), *chain(*boundary_cols)).alias("time", "is_message"),
    )

    ambiguous_days = user_days.filter(
        ((F.col("min_like") < first_view) & (first_view < F.col("max_like")))
        | ((F.col("min_message") < deadline) & (deadline <= F.col("max_message")))
    )
    ambiguous_day_events = (
        bloom_filter_rows(
            events.filter(is_like() | is_message()), ambiguous_days, user_day_keys
        )
        .select(*user_day_keys, time, is_message().alias("is_message"))
        .join(ambiguous_days, user_day_keys)
        .select(*boundary_events.columns)
    )

    before_deadline = time < deadline
    is_message_step = F.col("is_message")
    progress = (
        boundary_events.union(ambiguous_day_events)
        .groupBy(*journey_keys)
        .agg(
            min_if(
                before_deadline & ~is_message_step & (time >= first_view), time
            ).alias("first_like"),
            max_if(before_deadline & is_message_step, time).alias("last_message"),
        )
    )
    return progress.groupBy("cohort_date").agg(
        F.count("*").alias("users"),
        F.count_if(first_view < deadline).alias("viewed"),
        F.count("first_like").alias("liked"),
        F.count_if(F.col("last_message") >= F.col("first_like")).alias("messaged"),
    )


def _daily_activity_until_deadline(
    events: DataFrame, conversion_window: timedelta
) -> DataFrame:
    """Aggregate events to one row per user and active date, up to the user's conversion deadline."""
    step_conditions = {"like": is_like(), "message": is_message()}
    user_window = Window.partitionBy("user_id")
    user_days = events.groupBy("user_id", "event_date").agg(
        F.min("time").alias("min_time"),
        min_if(is_view(), "time").alias("min_view"),
        *(
            min_if(is_step, "time").alias(f"min_{step}")
            for step, is_step in step_conditions.items()
        ),
        *(
            max_if(is_step, "time").alias(f"max_{step}")
            for step, is_step in step_conditions.items()
        ),
    )
    journey_cols = {
        "cohort_date": F.min("event_date").over(user_window),
        "first_view": F.min("min_view").over(user_window),
        "deadline": shift_time(F.min("min_time").over(user_window), conversion_window),
    }
    return user_days.withColumns(journey_cols).filter(
        F.col("min_time") < F.col("deadline")
    )


def like_attribution(feed: DataFrame) -> DataFrame:
    """Attribute each like to the same user's latest view of the post at or before the like, if any.

    This as-of join uses running aggregates per user and post, which avoids pairing each like with every view.
    """
    distinct_events = (
        filter_valid_events(feed, "post_id")
        .filter(is_view_or_like())
        .select("user_id", "post_id", "time", is_like().alias("is_like"))
        .distinct()
        .withColumn("hour", time_bucket("time", HOUR))
    )
    is_like_event = F.col("is_like")
    running_view_aggs = {
        "view_time": running_max(F.when(~is_like_event, F.col("time"))),
        "prior_views": running_sum((~is_like_event).cast("long")),
    }
    with_prior_views = add_running_totals(
        distinct_events,
        ["user_id", "post_id"],
        "hour",
        ["time", "is_like"],
        running_view_aggs,
    )
    return with_prior_views.filter(is_like_event).select(
        "user_id",
        "post_id",
        F.col("time").alias("like_time"),
        "view_time",
        seconds_between("view_time", "time").alias("delay_seconds"),
        "prior_views",
    )
