"""Queries for approximate counts and quantiles based on sketches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.clock import DAY
from appvitals.jobs.sketches import store_audience_sketches
from appvitals.plans import estimates
from appvitals.queries.dataset import RUN_TIME, Dataset
from appvitals.workspace import create_scratch_folder


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Estimate daily, 7-day and 30-day active users per segment from stored daily sketches."""
    log_paths = Dataset(spark, data_dir).log_locations
    sketches_path = create_scratch_folder(spark, "sketches")
    sketches = store_audience_sketches(
        spark, **log_paths, sketches=sketches_path, last_date=as_of.date() - DAY
    )
    return estimates.rolling_audience_estimates(sketches)


def approx_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who viewed and liked each post."""
    return estimates.approx_post_reach(Dataset(spark, data_dir).feed())


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles per log and day."""
    return estimates.approx_load_delay_quantiles(Dataset(spark, data_dir).activity())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and posts that make up at least 0.5% of a log's rows."""
    dataset = Dataset(spark, data_dir)
    return estimates.approx_heavy_hitters(dataset.feed(), dataset.messages())
