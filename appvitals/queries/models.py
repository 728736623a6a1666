"""Queries for the ML models. Those with a ``cutoff`` train on earlier data and predict the following week."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.clock import WEEK
from appvitals.models import (
    campaign,
    churn,
    forecast,
    likes,
    outliers,
    recommendations,
    segments,
)
from appvitals.queries.dataset import RUN_TIME, Dataset

# Hold out the last complete week by default, so that predictions can be evaluated against actuals.
CUTOFF = RUN_TIME.date() - WEEK
CAMPAIGN_START = date(2024, 3, 4)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each recently active user's probability of churning in the following week."""
    return churn.churn_prediction(Dataset(spark, data_dir).activity(), cutoff)


def like_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a like for each post newly shown to a user."""
    return likes.like_prediction(Dataset(spark, data_dir).feed(), cutoff)


def post_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten posts for each user with at least one like."""
    return recommendations.post_recommendations(Dataset(spark, data_dir).feed(), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four behavioural segments."""
    return segments.user_segments(Dataset(spark, data_dir).activity())


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return hourly forecasts and actuals of views, likes and messages for one week."""
    return forecast.traffic_forecast(Dataset(spark, data_dir).activity(), cutoff)


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from the nine metrics of each 15-minute bucket."""
    return outliers.learned_anomaly_scores(Dataset(spark, data_dir).activity())


def campaign_effect(
    spark: SparkSession,
    data_dir: str,
    start: date = CAMPAIGN_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Estimate an ad campaign's lift in active users and views for each complete day since its start."""
    return campaign.campaign_effect(Dataset(spark, data_dir).activity(), start, as_of)
