"""The nine intraday metrics, computed per 15-minute bucket.

All are derived from one table of counts per service and bucket. A bucket with no log rows has no data point.
Events with a null user produce a data point but are excluded from the counts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.clock import QUARTER_HOUR, bucket_start
from appvitals.functions.events import (
    FEED,
    MESSAGE,
    activity_counts,
    feed_counts,
    has_user,
)
from appvitals.functions.numbers import ratio, round_metric
from appvitals.functions.times import (
    format_time,
    shift_time,
    steps_between,
    time_bucket,
    time_literal,
)
from appvitals.operators.periods import filter_closed_buckets, filter_times

COUNT_COLUMNS = ("users", "views", "likes", "messages")


def feed_metrics() -> dict[str, Column]:
    """Return the six feed metrics as expressions over the ``users``, ``views`` and ``likes`` counts."""
    return {
        "feed_dau": F.col("users"),
        "feed_views": F.col("views"),
        "feed_likes": F.col("likes"),
        "feed_ctr": round_metric(ratio("likes", "views"), 4),
        "feed_lpu": round_metric(ratio("likes", "users"), 2),
        "feed_vpu": round_metric(ratio("views", "users"), 2),
    }


def messenger_metrics() -> dict[str, Column]:
    """Return the three messenger metrics as expressions over the ``users`` and ``messages`` counts."""
    return {
        "mssg_dau": F.col("users"),
        "mssg_messages": F.col("messages"),
        "mssg_mpu": round_metric(ratio("messages", "users"), 2),
    }


def feed_intraday(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Compute feed metrics for each closed 15-minute bucket since the start of yesterday, oldest first."""
    return _aggregate_intraday(feed, as_of, feed_counts(has_user()), feed_metrics())


def messenger_intraday(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Compute messenger metrics for each closed 15-minute bucket since the start of yesterday, oldest first."""
    return _aggregate_intraday(
        messages, as_of, [F.count("user_id").alias("messages")], messenger_metrics()
    )


def bucket_counts(activity: DataFrame) -> DataFrame:
    """Compute exact ``users``, ``views``, ``likes`` and ``messages`` counts per service and 15-minute bucket."""
    return activity.groupBy("service", time_bucket("time").alias("t_15m")).agg(
        F.count_distinct("user_id").alias("users"), *activity_counts(has_user())
    )


def unpivot_metrics(
    counts: DataFrame, id_cols: Sequence[str] = ("t_15m",)
) -> DataFrame:
    """Unpivot each row of counts into one ``(metric, value)`` row per metric of its service."""

    def to_metric_map(metrics: dict[str, Column]) -> Column:
        values = F.array(*(value.cast("double") for value in metrics.values()))
        return F.map_from_arrays(F.lit(list(metrics)), values)

    service = F.col("service")
    service_metrics = F.when(service == FEED, to_metric_map(feed_metrics())).when(
        service == MESSAGE, to_metric_map(messenger_metrics())
    )
    return counts.select(
        "service", *id_cols, F.explode(service_metrics).alias("metric", "value")
    )


def metric_series(activity: DataFrame) -> DataFrame:
    """Compute the time series of all nine metrics from the given rows of the combined logs."""
    return unpivot_metrics(bucket_counts(activity))


def outage_gaps(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Find runs of closed 15-minute buckets with no events for a service, which the anomaly detector never sees."""
    cutoff = bucket_start(as_of)
    active_buckets = (
        filter_times(activity, None, cutoff)
        .groupBy("service", time_bucket("time").alias("t_15m"))
        .count()
    )
    next_active_bucket = F.lead("t_15m").over(
        Window.partitionBy("service").orderBy("t_15m")
    )
    gaps = active_buckets.withColumns(
        {
            "gap_start": shift_time("t_15m", QUARTER_HOUR),
            "gap_end": F.coalesce(next_active_bucket, time_literal(cutoff)),
        }
    )
    return gaps.filter(F.col("gap_end") > F.col("gap_start")).select(
        "service",
        "gap_start",
        "gap_end",
        steps_between("gap_start", "gap_end", QUARTER_HOUR).alias("quarter_hours"),
        F.col("count").alias("rows_before"),
        (F.col("gap_end") == time_literal(cutoff)).alias("ongoing"),
    )


def _aggregate_intraday(
    log: DataFrame,
    as_of: datetime,
    count_exprs: Sequence[Column],
    metrics: dict[str, Column],
) -> DataFrame:
    buckets = filter_closed_buckets(log, as_of).groupBy(
        time_bucket("time").alias("t_15m")
    )
    return (
        buckets.agg(F.count_distinct("user_id").alias("users"), *count_exprs)
        .select(
            "t_15m",
            F.to_date("t_15m").alias("t_date"),
            format_time("t_15m", "clock").alias("t_hm"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        .orderBy("t_15m")
    )
