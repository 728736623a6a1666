"""Predict which recently active users will churn in the next week."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.clock import DAY, WEEK
from appvitals.functions.aggregates import max_if, min_if, sum_if
from appvitals.functions.events import is_message
from appvitals.models.logistic import fit_logistic_regression
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.periods import filter_dates
from appvitals.workspace import materialized

HORIZON_DAYS = 7
RECENT_DAYS = 14

_FEATURE_COLUMNS = (
    "idle_days",
    "days_last_week",
    "active_days",
    "regularity",
    "known_for",
    "recent_events",
    "message_rate",
)


def churn_prediction(
    activity: DataFrame, cutoff: date, training_weeks: int = 4
) -> DataFrame:
    """Predict the probability of no activity in the week from ``cutoff``, for users active in the two weeks before.

    The model is trained on snapshots at earlier weekly cutoffs, whose labels were known by ``cutoff``. ``churned``
    is the observed outcome, included for evaluation; it is never used as a feature.

    ``training_weeks`` limits the training set to the users at that many earlier cutoffs. Tenure and behavioural
    features are computed from the user's full history before each cutoff.
    """
    cutoffs = [cutoff - weeks_back * WEEK for weeks_back in range(training_weeks + 1)]
    snapshots = materialized(_build_feature_snapshots(activity, cutoffs))
    is_training = F.col("cutoff") < cutoff
    probability = fit_logistic_regression(
        snapshots.filter(is_training),
        [F.log1p(name) for name in _FEATURE_COLUMNS],
        "churned",
    )
    return snapshots.filter(~is_training).select(
        "user_id", "active_days", "churned", probability.alias("churn_probability")
    )


def _build_feature_snapshots(activity: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build point-in-time features and the churn label for each recently active user at each cutoff."""
    events = filter_dates(
        filter_valid_events(activity), None, max(cutoffs) + (HORIZON_DAYS - 1) * DAY
    )
    user_days = events.groupBy("user_id", "event_date").agg(
        F.count("*").alias("events"), F.count_if(is_message()).alias("messages")
    )
    days_ago = F.date_diff("cutoff", "event_date")
    is_before_cutoff = days_ago >= 1
    is_recent = days_ago.between(1, RECENT_DAYS)
    # Lifetime totals grow from one cutoff to the next, so normalize them by tenure in weeks.
    tenure_weeks = max_if(is_before_cutoff, days_ago) / 7 + 1
    return (
        user_days.repartition("user_id")
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(days_ago > -HORIZON_DAYS)
        .groupBy("user_id", "cutoff")
        .agg(
            min_if(is_before_cutoff, days_ago).alias("idle_days"),
            F.count_if(days_ago.between(1, 7)).alias("days_last_week"),
            F.count_if(is_recent).alias("active_days"),
            (F.count_if(is_before_cutoff) / tenure_weeks).alias("regularity"),
            max_if(is_before_cutoff, days_ago).alias("known_for"),
            sum_if(is_recent, "events").alias("recent_events"),
            (sum_if(is_before_cutoff, "messages") / tenure_weeks).alias("message_rate"),
            F.bool_and(is_before_cutoff).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
