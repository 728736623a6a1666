"""Queries for user engagement and post performance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.operators.activity import filter_valid_events
from appvitals.operators.periods import filter_history
from appvitals.plans import engagement, journeys, posts
from appvitals.queries.dataset import RUN_TIME, Dataset


def intraday_pace(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compare each day's cumulative feed users and views per 15-minute bucket with a week earlier."""
    return engagement.intraday_pace(
        filter_valid_events(Dataset(spark, data_dir).feed()), as_of
    )


def ctr_change_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Decompose each day's CTR change into mix and rate effects by segment."""
    return engagement.ctr_change_breakdown(
        filter_valid_events(filter_history(Dataset(spark, data_dir).feed(), as_of))
    )


def ctr_confidence_interval(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return daily CTR with its 95% confidence interval."""
    return engagement.ctr_confidence_interval(
        filter_valid_events(filter_history(Dataset(spark, data_dir).feed(), as_of))
    )


def engagement_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the daily distribution of views, likes and messages per user."""
    return engagement.engagement_distribution(
        Dataset(spark, data_dir).user_history(as_of)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    return journeys.user_sessions(Dataset(spark, data_dir).activity())


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users who view, then like, then send a message within a week."""
    return journeys.activation_funnel(Dataset(spark, data_dir).activity())


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to the view that led to it, if any."""
    return journeys.like_attribution(Dataset(spark, data_dir).feed())


def top_posts_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the ten most viewed posts for each complete day."""
    return posts.top_posts_daily(filter_history(Dataset(spark, data_dir).feed(), as_of))


def post_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's reach, CTR and how quickly it accumulated views."""
    return posts.post_lifecycle(Dataset(spark, data_dir).feed())
