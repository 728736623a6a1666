"""Predict the probability that a user likes a post they view."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.clock import WEEK
from appvitals.functions.aggregates import min_if
from appvitals.functions.events import is_like, is_view, is_view_or_like
from appvitals.models.logistic import fit_logistic_regression
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.skew import find_hot_keys, salted_join
from appvitals.workspace import materialized, materialize_with_aggregates

# Number of pseudo-impressions used to smooth user and post like rates towards the global rate.
_PRIOR_IMPRESSIONS = 20


def like_prediction(
    feed: DataFrame, cutoff: date, training_weeks: int = 3
) -> DataFrame:
    """Predict the like probability for each user-post pair first viewed in the week starting at ``cutoff``.

    The features are the user's and the post's like rates as of the start of the week. The model is trained
    on the preceding weeks, each with point-in-time rates as of its own start. ``liked`` is the observed
    outcome and is never used as a feature.

    ``training_weeks`` limits the labelled training examples to that many weeks of impressions. The rates
    always cover the full history.
    """
    week_starts = [
        cutoff - weeks_ago * WEEK for weeks_ago in range(training_weeks, -1, -1)
    ]
    view_date = F.to_date("view_time")
    in_period = (view_date >= week_starts[0]) & (view_date < cutoff + WEEK)
    impressions, (impression_count, like_count, recent_count) = (
        materialize_with_aggregates(
            _build_impressions(feed),
            *_impression_counts_before(cutoff),
            F.count_if(in_period)
        )
    )
    global_rate = (like_count + 1) / (impression_count + 2)

    week_index = F.floor(F.date_diff(view_date, F.lit(week_starts[0])) / 7)
    weekly_lifts = F.array(
        *(
            _log_odds_lift(*_impression_counts_before(start), global_rate)
            for start in week_starts
        )
    )
    features = recent = impressions.filter(in_period)
    for lift_col, key, salt_col in (
        ("user_lift", "user_id", "post_id"),
        ("post_lift", "post_id", "user_id"),
    ):
        lifts = (
            impressions.filter(view_date < cutoff)
            .groupBy(key)
            .agg(weekly_lifts.alias(lift_col))
        )
        features = salted_join(
            features,
            lifts,
            key,
            find_hot_keys(recent, key, recent_count),
            spread_by=salt_col,
            how="left",
        )
        features = features.withColumn(
            lift_col, F.coalesce(F.col(lift_col)[week_index], F.lit(0.0))
        )
    features = materialized(features)

    liked_before_cutoff = F.coalesce(F.col("liked_on") < cutoff, F.lit(False))
    examples = features.filter(view_date < cutoff).withColumn(
        "liked", liked_before_cutoff
    )
    probability = fit_logistic_regression(
        examples, [F.col("user_lift"), F.col("post_lift")], "liked"
    )
    return features.filter(view_date >= cutoff).select(
        "user_id",
        "post_id",
        "view_time",
        F.isnotnull("liked_on").alias("liked"),
        probability.alias("like_probability"),
    )


def _build_impressions(feed: DataFrame) -> DataFrame:
    """Return the first view time and first like date for each viewed user-post pair."""
    return (
        filter_valid_events(feed, "post_id")
        .filter(is_view_or_like())
        .groupBy("user_id", "post_id")
        .agg(
            min_if(is_view(), "time").alias("view_time"),
            min_if(is_like(), "event_date").alias("liked_on"),
        )
        .filter(F.isnotnull("view_time"))
    )


def _impression_counts_before(day: date) -> tuple[Column, Column]:
    """Count total and liked impressions as of the start of ``day``."""
    viewed_before = F.to_date("view_time") < day
    return F.count_if(viewed_before), F.count_if(
        viewed_before & (F.col("liked_on") < day)
    )


def _log_odds_lift(impressions: Column, likes: Column, global_rate: float) -> Column:
    odds = (likes + _PRIOR_IMPRESSIONS * global_rate) / (
        impressions - likes + _PRIOR_IMPRESSIONS * (1 - global_rate)
    )
    return F.log(odds * ((1 - global_rate) / global_rate))
