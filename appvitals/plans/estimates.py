"""Bounded-memory approximations of metrics that would need a large shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.aggregates import max_if, sum_columns
from appvitals.functions.events import has_user, is_like, is_view, is_view_or_like
from appvitals.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    estimate_from_ranks,
    register_and_rank,
)
from appvitals.functions.times import seconds_between
from appvitals.operators.segments import SEGMENT, stack_segments
from appvitals.plans.audience import ROLLING_WINDOWS
from appvitals.schemas import DIMENSIONS

DELAY_QUANTILES = {"q50": 0.5, "q95": 0.95, "q99": 0.99}

# The relative rank error of the delay quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000
# With this many counters, the error in an id's estimated row count is at most 3.5 / 8192 of all rows.
_TRACKED_IDS = 8192
# Partial sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_post_reach(feed: DataFrame) -> DataFrame:
    """Compute exact views and approximate distinct viewers and likers per post.

    A task processes too many posts to keep a sketch object for each, so the HyperLogLog registers are stored as
    plain rows, which a regular hash aggregation can combine and spill to disk.
    """
    register, rank = register_and_rank("user_id")
    registers = (
        feed.filter(has_user() & F.isnotnull("post_id") & is_view_or_like())
        .select("post_id", "action", register.alias("register"), rank.alias("rank"))
        .groupBy("post_id", "register")
        .agg(
            F.count_if(is_view()).alias("views"),
            max_if(is_view(), "rank").alias("viewers"),
            max_if(is_like(), "rank").alias("likers"),
        )
    )
    estimates = [
        estimate_from_ranks(name).alias(name) for name in ("viewers", "likers")
    ]
    return registers.groupBy("post_id").agg(*sum_columns("views"), *estimates)


def audience_sketches(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active users per date and segment."""
    segments = stack_segments(events, dimensions).groupBy("event_date", *SEGMENT)
    return segments.agg(distinct_sketch("user_id").alias("sketch"))


def rolling_audience_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, rolling 7-day WAU and rolling 30-day MAU per segment by merging its daily sketches."""
    segment_window = Window.partitionBy(*SEGMENT).orderBy(F.unix_date("event_date"))
    frames = {
        name: segment_window.rangeBetween(1 - days, 0)
        for name, days in ROLLING_WINDOWS.items()
    }
    merged = sketches.withColumns(
        {name: F.hll_union_agg("sketch").over(frame) for name, frame in frames.items()}
    )
    return merged.select(
        "event_date",
        *SEGMENT,
        *(distinct_estimate(name).alias(name) for name in ROLLING_WINDOWS),
    )


def approx_load_delay_quantiles(activity: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in seconds from event time to load time, per service and load date."""
    delay = seconds_between("time", "loaded_at")
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        activity.filter(F.isnotnull("time"))
        .groupBy("service", F.to_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def approx_heavy_hitters(
    feed: DataFrame, messages: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the users, posts, senders and receivers that account for at least ``min_share`` of their log's rows.

    There are no false negatives. Ids less than 0.1 percentage points below ``min_share`` may also be returned.
    """
    threshold = min_share - 3.5 / _TRACKED_IDS
    if threshold < 3.5 / _TRACKED_IDS:
        raise ValueError("the share is too small for the sketch to tell")
    feed_roles = F.stack(
        F.lit(2), F.lit("feed_user"), "user_id", F.lit("post"), "post_id"
    )
    message_roles = F.stack(
        F.lit(2), F.lit("sender"), "user_id", F.lit("receiver"), "receiver_id"
    )
    ids = feed.select(feed_roles.alias("role", "id")).unionByName(
        messages.select(message_roles.alias("role", "id"))
    )

    max_items_tracked = F.lit(_TRACKED_IDS)
    sketches = (
        ids.filter(F.isnotnull("id"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("role", "merge_group")
        .agg(
            F.count("*").alias("total_rows"),
            F.call_function("approx_top_k_accumulate", "id", max_items_tracked).alias(
                "sketch"
            ),
        )
        .groupBy("role")
        .agg(
            *sum_columns("total_rows"),
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    most_frequent = F.call_function(
        "approx_top_k_estimate", "sketch", max_items_tracked
    )
    items = sketches.select(
        "role", F.inline(most_frequent).alias("item_id", "row_estimate"), "total_rows"
    )
    return items.filter(F.col("row_estimate") >= F.col("total_rows") * threshold)
