"""Queries for active users, audience segments and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.operators import activity
from appvitals.operators.periods import filter_history
from appvitals.plans import audience, trends
from appvitals.queries.dataset import RUN_TIME, Dataset


def first_seen(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each user's first-seen date per acquisition source, the basis of the new-user counts."""
    return activity.first_seen(Dataset(spark, data_dir).user_history(as_of))


def segment_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return DAU per gender, age, OS and source segment, with period-over-period changes."""
    return trends.segment_trend(Dataset(spark, data_dir).user_history(as_of))


def audience_cube(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return exact DAU and activity for every combination of gender, age and OS, with all subtotals."""
    return audience.audience_cube(Dataset(spark, data_dir).user_history(as_of))


def rolling_active_users(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts and stickiness."""
    return audience.rolling_active_users(Dataset(spark, data_dir).user_history(as_of))


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return daily retention for each cohort of new users, by first-seen date and source."""
    return audience.cohort_retention(Dataset(spark, data_dir).user_history(as_of))


def weekly_user_flow(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return audience.weekly_user_flow(
        Dataset(spark, data_dir).user_history(as_of), as_of
    )


def service_overlap(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both, plus receive-only users."""
    dataset = Dataset(spark, data_dir)
    return audience.service_overlap(
        filter_history(dataset.feed(), as_of), filter_history(dataset.messages(), as_of)
    )


def local_period_kpis(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Aggregate app metrics by day, week and month in the given time zone."""
    return audience.local_period_kpis(
        activity.filter_valid_events(Dataset(spark, data_dir).activity()), zone
    )
