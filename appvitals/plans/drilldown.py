"""Alert drilldown: the segments that deviated most from their baseline in an alert's 15-minute bucket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.events import is_message, is_view, is_view_or_like
from appvitals.functions.times import time_bucket
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.detector import BASELINE_POINTS
from appvitals.operators.ranking import top_per_group
from appvitals.operators.segments import SEGMENT, stack_segments
from appvitals.plans.anomalies import anomaly_backtest
from appvitals.plans.intraday import metric_series
from appvitals.schemas import ATTRIBUTES
from appvitals.sizing import materialize_with_task_limit


def alert_drilldown(
    activity: DataFrame, top_n: int = 3, baseline_points: int = BASELINE_POINTS
) -> DataFrame:
    """Return the ``top_n`` values that deviate most from their baseline, per alert bucket, measure and dimension.

    The baseline (``usual``) is the mean count over the preceding ``baseline_points``, so values that dropped to
    zero are ranked too. The dimensions are the user attributes, ``user`` and ``target`` (the post or receiver).
    """
    measure = (
        F.when(is_message(), "messages").when(is_view(), "views").otherwise("likes")
    )
    events = (
        filter_valid_events(activity)
        .filter(is_message() | is_view_or_like())
        .select(
            "service",
            time_bucket("time").alias("compared"),
            measure.alias("measure"),
            *ATTRIBUTES,
            F.col("user_id").alias("user"),
            F.coalesce("post_id", "receiver_id").alias("target"),
        )
    )
    # Materialize the buckets so Spark knows the table is small and drops other buckets' events in the scan stage.
    comparison_events = events.join(
        materialize_with_task_limit(_comparison_buckets(activity, baseline_points)),
        ["service", "compared"],
    )
    is_alert_bucket = F.col("compared") == F.col("t_15m")
    counts = (
        stack_segments(comparison_events, [*ATTRIBUTES, "user", "target"])
        .groupBy("t_15m", "measure", *SEGMENT)
        .agg(
            F.count_if(is_alert_bucket).alias("actual"),
            F.count_if(~is_alert_bucket).alias("before"),
        )
    )
    scaled_excess = baseline_points * F.col("actual") - F.col("before")
    order_by = [F.abs(scaled_excess).desc(), "dimension_value"]
    top_deviations = top_per_group(
        counts.filter(scaled_excess != 0),
        ["t_15m", "measure", "dimension"],
        order_by,
        top_n,
    ).select(
        "t_15m",
        "measure",
        "dimension",
        "place",
        "dimension_value",
        "actual",
        (F.col("before") / baseline_points).alias("usual"),
        (scaled_excess / baseline_points).alias("excess"),
    )
    return materialize_with_task_limit(top_deviations)


def _comparison_buckets(activity: DataFrame, baseline_points: int) -> DataFrame:
    """Pair each service's alert buckets with themselves and the preceding ``baseline_points`` as ``compared``."""
    backtest_results = anomaly_backtest(metric_series(activity), n=baseline_points)
    buckets = backtest_results.groupBy("service", "t_15m").agg(
        F.bool_or("is_alert").alias("is_alert")
    )
    recent_buckets = F.collect_list("t_15m").over(
        Window.partitionBy("service").orderBy("t_15m").rowsBetween(-baseline_points, 0)
    )
    alerts = buckets.withColumn("recent", recent_buckets).filter("is_alert")
    return alerts.select("service", "t_15m", F.explode("recent").alias("compared"))
