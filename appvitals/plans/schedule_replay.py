"""Point-in-time replay of the 15-minute anomaly check, using only the rows loaded before each run.

To avoid scanning the logs once per run, they are aggregated once into count deltas per run and 15-minute
bucket. All later steps work on a table whose size depends on the time range, not on the event volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.clock import QUARTER_HOUR, bucket_start
from appvitals.functions.aggregates import sum_columns
from appvitals.functions.events import activity_counts, has_user
from appvitals.functions.times import (
    next_boundary,
    shift_time,
    start_of_day,
    time_bucket,
    time_literal,
)
from appvitals.operators import detector
from appvitals.operators.detector import BAND_WIDTH, BASELINE_POINTS
from appvitals.operators.periods import filter_times
from appvitals.plans.intraday import COUNT_COLUMNS, unpivot_metrics

_BUCKET_KEY = ("service", "t_15m")


def anomaly_schedule_replay(
    activity: DataFrame,
    as_of: datetime,
    band_width: float = BAND_WIDTH,
    baseline_points: int = BASELINE_POINTS,
) -> DataFrame:
    """Return one row per run up to ``as_of`` and alerting metric, with the value and bounds at that run."""
    last_run = bucket_start(as_of)
    snapshots = _counts_per_run(
        _count_deltas_per_run(activity, last_run),
        last_run,
        detector.points_needed(baseline_points) + 1,
    )
    series_window = detector.series_window(["run_time", "metric"])
    scored_points = detector.judge_points(
        unpivot_metrics(snapshots, ["run_time", "t_15m"]),
        series_window,
        band_width,
        baseline_points,
    )
    alerts = detector.latest_point(scored_points, series_window).filter("is_alert")
    return alerts.select("run_time", "metric", "t_15m", "value", "lower", "upper")


def _last_run_for_bucket(last_run: datetime) -> Column:
    """Return the last run that reads a bucket: the final run of the next day, capped at ``last_run``."""
    end_of_next_day = start_of_day(F.date_add(F.to_date("t_15m"), 2))
    return F.least(shift_time(end_of_next_day, -QUARTER_HOUR), time_literal(last_run))


def _count_deltas_per_run(activity: DataFrame, last_run: datetime) -> DataFrame:
    """Compute count deltas per bucket and ``first_run``. A user is counted when their first row arrives."""
    bucketed_events = (
        filter_times(activity, None, last_run)
        .withColumn("t_15m", time_bucket("time"))
        .withColumn("arrived_by", next_boundary("loaded_at"))
    )
    event_deltas = bucketed_events.groupBy(*_BUCKET_KEY, "arrived_by").agg(
        *activity_counts(has_user())
    )
    user_deltas = (
        bucketed_events.filter(has_user())
        .groupBy(*_BUCKET_KEY, "user_id")
        .agg(F.min("arrived_by").alias("arrived_by"), F.lit(1).alias("users"))
    )
    first_visible_run = F.greatest(shift_time("t_15m", QUARTER_HOUR), "arrived_by")
    return (
        event_deltas.unionByName(user_deltas, allowMissingColumns=True)
        .groupBy(*_BUCKET_KEY, first_visible_run.alias("first_run"))
        .agg(*sum_columns(*COUNT_COLUMNS))
        .filter(F.col("first_run") <= _last_run_for_bucket(last_run))
    )


def _counts_per_run(deltas: DataFrame, last_run: datetime, lookback: int) -> DataFrame:
    """Return the counts as of each ``run_time`` for at least its last ``lookback`` buckets.

    A bucket is excluded from further runs once ``lookback`` later buckets have appeared, because it can
    no longer affect the detection result.
    """
    revision_window = Window.partitionBy(*_BUCKET_KEY).orderBy("first_run")
    versions = deltas.repartition("service").select(
        *_BUCKET_KEY,
        "first_run",
        F.min("first_run").over(revision_window).alias("appeared_at"),
        F.lead("first_run").over(revision_window).alias("revised_at"),
        F.dense_rank()
        .over(Window.partitionBy("service").orderBy("t_15m"))
        .alias("position"),
        *(F.sum(name).over(revision_window).alias(name) for name in COUNT_COLUMNS),
    )
    successor_window = (
        Window.partitionBy("service").orderBy("position").rangeBetween(1, lookback)
    )
    has_enough_successors = (
        F.max("position").over(successor_window) == F.col("position") + lookback
    )
    expires_at = F.least(
        "revised_at",
        F.when(has_enough_successors, F.max("appeared_at").over(successor_window)),
    )
    final_run = F.least(
        shift_time(expires_at, -QUARTER_HOUR), _last_run_for_bucket(last_run)
    )
    return (
        versions.withColumn("final_run", final_run)
        .filter(F.col("first_run") <= F.col("final_run"))
        .withColumn(
            "run_time",
            F.explode(F.sequence("first_run", "final_run", F.lit(QUARTER_HOUR))),
        )
    )
