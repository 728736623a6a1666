"""Engagement metrics and daily CTR analysis.

``events`` are log rows with a non-null user and time.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.clock import DAY, QUARTER_HOUR, bucket_start
from appvitals.functions.aggregates import histogram_quantile, sum_if, sum_columns
from appvitals.functions.events import (
    activity_counts,
    feed_counts,
    is_message,
    is_view,
    is_view_or_like,
)
from appvitals.functions.numbers import Z_95, ratio
from appvitals.functions.times import (
    shift_time,
    start_of_day,
    time_bucket,
    time_literal,
)
from appvitals.operators.periods import filter_times
from appvitals.operators.segments import SEGMENT, stack_segments
from appvitals.operators.series import period_over_period
from appvitals.schemas import DIMENSIONS

QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def intraday_pace(feed_events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute cumulative feed users and views since midnight per closed 15-minute bucket, compared week over week."""
    cutoff = bucket_start(as_of)
    closed_events = filter_times(feed_events, None, cutoff).withColumn(
        "t_15m", time_bucket("time")
    )
    first_visits = closed_events.groupBy("event_date", "user_id").agg(
        F.min("t_15m").alias("t_15m"), F.lit(1).alias("users")
    )
    views = closed_events.filter(is_view()).select(
        "event_date", "t_15m", F.lit(1).alias("views")
    )
    increments = (
        first_visits.unionByName(views, allowMissingColumns=True)
        .groupBy("event_date", "t_15m")
        .agg(*sum_columns("users", "views"))
    )

    # Forward-fill totals into empty buckets, and zero-fill the buckets before the day's first event.
    day_window = Window.partitionBy("event_date").orderBy("t_15m")
    day_start = start_of_day("event_date")
    fill_start = F.when(F.row_number().over(day_window) == 1, day_start).otherwise(
        F.col("t_15m")
    )
    fill_end = F.least(
        F.lead("t_15m").over(day_window),
        shift_time(day_start, DAY),
        time_literal(cutoff),
    )
    running_totals = increments.select(
        F.col("t_15m").alias("busy_at"),
        F.sequence(
            fill_start, shift_time(fill_end, -QUARTER_HOUR), F.lit(QUARTER_HOUR)
        ).alias("stands_for"),
        *(F.sum(name).over(day_window).alias(name) for name in ("users", "views")),
    )
    has_started = F.col("t_15m") >= F.col("busy_at")
    pace = running_totals.withColumn("t_15m", F.explode("stands_for")).select(
        "t_15m",
        *(
            F.when(has_started, F.col(name)).otherwise(0).alias(f"{name}_so_far")
            for name in ("users", "views")
        ),
    )
    return period_over_period(
        pace,
        {"users_so_far": "users", "views_so_far": "views"},
        {"week": 7},
        time="t_15m",
    )


def ctr_change_breakdown(
    feed_events: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Decompose the day-over-day CTR change into mix and rate effects per segment.

    ``mix_effect`` comes from the change in the segment's share of views, and ``rate_effect`` from the change in
    its own CTR. Within a date and dimension, ``total_effect`` sums to the change in overall CTR.
    """
    totals = (
        feed_events.filter(is_view_or_like())
        .groupBy("event_date", *dimensions)
        .agg(*feed_counts())
    )
    is_current_day = F.col("offset") == 0
    segments = (
        stack_segments(totals, dimensions)
        .withColumn("offset", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("event_date", "offset").alias("event_date"), *SEGMENT)
        .agg(
            sum_if(is_current_day, "views").alias("views"),
            sum_if(is_current_day, "likes").alias("likes"),
            sum_if(~is_current_day, "views").alias("views_before"),
            sum_if(~is_current_day, "likes").alias("likes_before"),
        )
    )
    dimension_window = Window.partitionBy("event_date", "dimension")
    with_totals = segments.withColumns(
        {
            "all_views": F.sum("views").over(dimension_window),
            "all_views_before": F.sum("views_before").over(dimension_window),
        }
    ).filter(F.least("all_views", "all_views_before") > 0)

    total_effect = ratio("likes", "all_views") - ratio(
        "likes_before", "all_views_before"
    )
    share_change = ratio("views", "all_views") - ratio(
        "views_before", "all_views_before"
    )
    mix_effect = F.coalesce(
        share_change * ratio("likes_before", "views_before"), F.lit(0.0)
    )
    return with_totals.select(
        "event_date",
        *SEGMENT,
        total_effect.alias("total_effect"),
        mix_effect.alias("mix_effect"),
        (total_effect - mix_effect).alias("rate_effect"),
    )


def ctr_confidence_interval(feed_events: DataFrame, z_score: float = Z_95) -> DataFrame:
    """Compute daily CTR with a delta-method confidence interval, treating users rather than events as independent."""
    per_user = (
        feed_events.filter(is_view_or_like())
        .groupBy("event_date", "user_id")
        .agg(*feed_counts())
    )
    views = F.col("views").cast("double")
    likes = F.col("likes").cast("double")
    daily_stats = per_user.groupBy("event_date").agg(
        F.count("*").alias("users"),
        ratio(F.sum("likes"), F.sum("views")).alias("ctr"),
        F.sum("views").alias("all_views"),
        F.sum(likes * likes).alias("likes_squared"),
        F.sum(likes * views).alias("likes_by_views"),
        F.sum(views * views).alias("views_squared"),
    )
    ctr, users = F.col("ctr"), F.col("users")
    # Sum of (likes - ctr * views)^2, expanded so it can be computed in a single pass over the users.
    residual_sum_squares = (
        F.col("likes_squared")
        - 2 * ctr * F.col("likes_by_views")
        + ctr * ctr * F.col("views_squared")
    )
    std_error = F.sqrt(
        F.greatest(residual_sum_squares, F.lit(0.0)) * ratio(users, users - 1)
    ) / F.col("all_views")
    return daily_stats.filter(F.col("all_views") > 0).select(
        "event_date",
        users,
        ctr,
        std_error.alias("std_error"),
        (ctr - z_score * std_error).alias("ctr_low"),
        (ctr + z_score * std_error).alias("ctr_high"),
    )


def engagement_distribution(events: DataFrame) -> DataFrame:
    """Compute the daily mean, exact quantiles and maximum of views, likes and messages per user.

    Quantiles are computed from a histogram of the counts. N events produce at most about sqrt(2N) distinct
    counts, so the daily histogram stays small regardless of the number of users.
    """
    per_user = events.groupBy("event_date", "service", "user_id").agg(
        *activity_counts()
    )
    service_measures = F.when(
        is_message(), F.create_map(F.lit("messages"), "messages")
    ).otherwise(F.create_map(F.lit("views"), "views", F.lit("likes"), "likes"))
    keys = ("event_date", "measure")
    histogram = (
        per_user.select(
            "event_date", F.explode(service_measures).alias("measure", "value")
        )
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("users"))
    )
    measure_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("users").over(measure_window.orderBy("value")),
            "size": F.sum("users").over(measure_window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        *sum_columns("users"),
        ratio(F.sum(F.col("value") * F.col("users")), F.sum("users")).alias(
            "mean_value"
        ),
        *(
            histogram_quantile("value", "reached", "size", p).alias(name)
            for name, p in QUANTILES.items()
        ),
        F.max("value").alias("max_value"),
    )
