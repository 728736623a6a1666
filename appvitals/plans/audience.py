"""Audience metrics: exact active user counts by segment and period, retention and user flow.

Unless noted otherwise, ``events`` are rows of the combined logs with a non-null user and time. Every plan
first reduces them to one row per user and day, so highly active accounts do not cause skew.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.aggregates import sum_if
from appvitals.functions.events import activity_counts, has_user
from appvitals.functions.numbers import ratio
from appvitals.operators.activity import first_seen
from appvitals.operators.segments import users_per_cell
from appvitals.schemas import DIMENSIONS

# Window length in days for each rolling active user metric.
ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

_MEASURES = ("views", "likes", "messages")


def audience_cube(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate daily users and activity for every subset of the dimensions, identified by ``grouped_by``."""

    def build_cell_key(subset: Sequence[str]) -> Column:
        values = [
            F.when(F.lit(name in subset), F.col(name)).alias(name)
            for name in dimensions
        ]
        return F.struct(F.lit(",".join(subset) or "all").alias("grouped_by"), *values)

    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    user_activity = events.groupBy("event_date", "user_id", *dimensions).agg(
        *activity_counts()
    )
    return users_per_cell(
        user_activity,
        "event_date",
        [build_cell_key(subset) for subset in subsets],
        _MEASURES,
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute DAU, rolling 7-day WAU, rolling 30-day MAU and stickiness (DAU / MAU).

    Each active day covers a span of dates up to the user's next active day. Counting active days by date and
    span length gives a small table, and only that table is exploded over the following dates.
    """
    max_window_days = max(ROLLING_WINDOWS.values())
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    span_counts = (
        events.select("user_id", "event_date")
        .distinct()
        .withColumn(
            "span",
            F.least(
                F.date_diff(next_active_date, "event_date"), F.lit(max_window_days)
            ),
        )
        .groupBy("event_date", "span")
        .count()
    )
    idle_days = F.col("idle_days")
    active_users = (
        span_counts.withColumn(
            "idle_days", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("event_date", idle_days).alias("event_date"))
        .agg(
            *(
                sum_if(idle_days < days, "count").alias(name)
                for name, days in ROLLING_WINDOWS.items()
            )
        )
    )
    return active_users.filter(F.col("dau") > 0).withColumn(
        "stickiness", ratio("dau", "mau")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention per first-seen date and source. Activity under any source counts as retained."""
    cohort_keys = ("cohort_date", "source")
    user_cohorts = first_seen(events).withColumnRenamed("first_date", "cohort_date")
    active_counts = (
        events.select("user_id", "event_date")
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(F.col("event_date") >= F.col("cohort_date"))
        .groupBy(
            *cohort_keys, F.date_diff("event_date", "cohort_date").alias("day_number")
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every cohort member is active on day 0, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy(*cohort_keys))
    return active_counts.select(
        *cohort_keys,
        "day_number",
        cohort_size.alias("cohort_size"),
        "active_users",
        ratio("active_users", cohort_size).alias("retention"),
    )


def weekly_user_flow(events: DataFrame, as_of: datetime) -> DataFrame:
    """Count new, retained, returned and churned users for each week that started before the ``as_of`` date."""
    week = F.col("week_start")
    last_active_week = F.col("previous")
    previous_week = F.date_sub(week, 7)
    weekly_counts = (
        events.select("user_id", F.trunc("event_date", "week").alias("week_start"))
        .distinct()
        .withColumn(
            "previous", F.lag(week).over(Window.partitionBy("user_id").orderBy(week))
        )
        .groupBy(week)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(last_active_week.isNull()).alias("new_users"),
            F.count_if(last_active_week == previous_week).alias("retained_users"),
            F.count_if(last_active_week < previous_week).alias("returned_users"),
        )
    )
    is_current_week = F.col("offset") == 0
    flow = (
        weekly_counts.withColumn("offset", F.explode(F.lit([0, 7])))
        .groupBy(F.date_add(week, "offset").alias("week_start"))
        .agg(
            *(
                sum_if(is_current_week, name).alias(name)
                for name in weekly_counts.columns[1:]
            ),
            (
                sum_if(~is_current_week, "active_users")
                - sum_if(is_current_week, "retained_users")
            ).alias("gone_users"),
        )
    )
    return flow.filter(week < as_of.date())


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users of one or both services, plus the receive-only users that the dimension report omits.

    Expects unfiltered log rows, because a message with a null sender still counts for its receiver.
    """
    message_roles = F.stack(
        F.lit(2), "user_id", F.lit("sender"), "receiver_id", F.lit("receiver")
    )
    roles = feed.select(
        "event_date", "user_id", F.lit("reader").alias("role")
    ).unionByName(messages.select("event_date", message_roles.alias("user_id", "role")))
    role = F.col("role")
    users = roles.groupBy("event_date", "user_id").agg(
        F.bool_or(has_user() & (role == "reader")).alias("reads"),
        F.bool_or(has_user() & (role == "sender")).alias("sends"),
        F.count_if(has_user() & (role == "receiver")).alias("received"),
    )
    is_reader = F.col("reads")
    is_sender = F.col("sends")
    return users.groupBy("event_date").agg(
        F.count_if(is_reader & ~is_sender).alias("feed_only"),
        F.count_if(is_sender & ~is_reader).alias("messenger_only"),
        F.count_if(is_reader & is_sender).alias("both_services"),
        F.count_if(~is_sender & (F.col("received") > 0)).alias("receive_only"),
        sum_if(~is_sender, "received").alias("unreported_messages"),
    )


def local_period_kpis(events: DataFrame, time_zone: str) -> DataFrame:
    """Compute active users, activity and CTR per calendar day, week and month in the given time zone."""
    local_date = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "time"))
    user_days = events.groupBy(local_date.alias("day"), "user_id").agg(
        *activity_counts()
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    totals = users_per_cell(user_days, None, periods, _MEASURES)
    return totals.withColumnRenamed("users", "active_users").withColumn(
        "ctr", ratio("likes", "views")
    )
