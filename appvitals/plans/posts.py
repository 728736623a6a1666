"""Per-post performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.clock import DAY, HOUR
from appvitals.functions.aggregates import max_if, min_if, sum_if
from appvitals.functions.events import feed_counts, is_view, is_view_or_like
from appvitals.functions.numbers import ratio
from appvitals.functions.times import shift_time, time_bucket
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.bloom import bloom_filter_rows
from appvitals.operators.ranking import top_per_group
from appvitals.workspace import materialized, materialize_with_aggregates

# Broadcast the top posts table if it has at most this many rows (about 50 MB).
_BROADCAST_ROWS = 1_000_000
_TOTAL_COLUMNS = ("views", "likes", "viewers")


def top_posts_daily(feed: DataFrame, size: int = 10) -> DataFrame:
    """Return the most viewed posts per date, with likes, distinct viewers and share of the day's views.

    Posts are first ranked on plain counts. The result, ``size`` rows per date, is broadcast unless it is too
    large, so only the viewers of the top posts are shuffled.
    """
    events = filter_valid_events(feed, "post_id").filter(is_view_or_like())
    post_counts = events.groupBy("event_date", "post_id").agg(*feed_counts())
    ranked = top_per_group(
        post_counts, ["event_date"], [F.desc("views"), F.desc("likes"), "post_id"], size
    )
    top_posts, (top_post_count,) = materialize_with_aggregates(ranked, F.count("*"))
    is_top_post = F.isnotnull("place")
    return (
        events.filter(is_view())
        .join(
            F.broadcast(top_posts) if top_post_count <= _BROADCAST_ROWS else top_posts,
            ["event_date", "post_id"],
            "left",
        )
        .groupBy(
            "event_date",
            "place",
            F.when(is_top_post, F.col("post_id")).alias("post_id"),
        )
        .agg(
            F.count("*").alias("views"),
            F.max("likes").alias("likes"),
            F.count_distinct(F.when(is_top_post, F.col("user_id"))).alias("viewers"),
        )
        .withColumn(
            "view_share",
            ratio("views", F.sum("views").over(Window.partitionBy("event_date"))),
        )
        .filter(is_top_post)
    )


def post_lifecycle(feed: DataFrame) -> DataFrame:
    """Compute each viewed post's reach, CTR, first-day views and the time it reached half of its total views.

    Hourly counts narrow each of the last two metrics down to a single hour. Only the views in those hours are
    sorted by exact time, which avoids sorting all views of a popular post.
    """
    events = (
        filter_valid_events(feed, "post_id")
        .filter(is_view_or_like())
        .withColumn("hour", time_bucket("time", HOUR))
    )
    milestone_hours = materialized(_post_milestone_hours(events))

    post_hour_window = Window.partitionBy("post_id", "hour").orderBy("time")
    time = F.col("time")
    cumulative_views = F.col("reached")
    return (
        bloom_filter_rows(
            events.filter(is_view()), milestone_hours, ["post_id", "hour"]
        )
        .groupBy("post_id", "hour", time)
        .count()
        .join(milestone_hours, ["post_id", "hour"])
        .withColumn(
            "reached", F.col("views_before") + F.sum("count").over(post_hour_window)
        )
        .groupBy(
            "post_id",
            *_TOTAL_COLUMNS,
            ratio("likes", "views").alias("ctr"),
            "first_view",
            "last_view",
        )
        .agg(
            min_if(2 * cumulative_views >= F.col("views"), time).alias("half_time"),
            max_if(time < shift_time("first_view", DAY), cumulative_views).alias(
                "first_day_views"
            ),
        )
    )


def _post_milestone_hours(events: DataFrame) -> DataFrame:
    """Return each post's totals for the hour it reaches half of its views and the last active hour of its first day.

    Grouping sets count per user and per hour in one pass. The per-user rows are then aggregated into a single
    row per post, which has a null hour.
    """
    keys = ("post_id", "user_id", "hour")
    is_user_level = F.isnull("hour")
    counts = events.groupingSets(
        [["post_id", "user_id"], ["post_id", "hour"]], *keys
    ).agg(
        *feed_counts(),
        min_if(is_view(), "time").alias("earliest"),
        max_if(is_view(), "time").alias("latest"),
    )
    post_window = Window.partitionBy("post_id")
    ordered_post_window = post_window.orderBy("hour")
    hourly_stats = (
        counts.filter(is_user_level | (F.col("views") > 0))
        .groupBy("post_id", "hour")
        .agg(
            sum_if(~is_user_level, "views").alias("own_views"),
            sum_if(is_user_level, "likes").alias("own_likes"),
            F.count_if(is_user_level & (F.col("views") > 0)).alias("own_viewers"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        .withColumns(
            {
                **{
                    name: F.sum(f"own_{name}").over(post_window)
                    for name in _TOTAL_COLUMNS
                },
                "views_before": F.sum("own_views").over(ordered_post_window)
                - F.col("own_views"),
                "next_view": F.lead("earliest").over(ordered_post_window),
                "first_view": F.min("earliest").over(post_window),
                "last_view": F.max("latest").over(post_window),
            }
        )
    )
    first_day_end = shift_time("first_view", DAY)
    reaches_half = (F.ceil(F.col("views") / 2) - F.col("views_before")).between(
        1, F.col("own_views")
    )
    ends_first_day = (F.col("earliest") < first_day_end) & (
        F.coalesce("next_view", first_day_end) >= first_day_end
    )
    return hourly_stats.filter(reaches_half | ends_first_day).select(
        "post_id", "hour", "views_before", *_TOTAL_COLUMNS, "first_view", "last_view"
    )
