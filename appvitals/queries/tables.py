"""Queries for ingesting, validating and maintaining the logs and their derived tables."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.jobs import ingest
from appvitals.jobs.logs import build_activity_log, compact_feed_log
from appvitals.jobs.users import upsert_first_seen, upsert_user_profiles
from appvitals.plans import profiles, quality
from appvitals.queries.dataset import RUN_TIME, Dataset
from appvitals.sizing import materialize_with_task_limit
from appvitals.sources.loads import split_into_loads
from appvitals.workspace import create_scratch_folder

# Default arrival-time boundaries for splitting the logs into incremental loads.
LOAD_BOUNDARIES = (datetime(2024, 3, 1), datetime(2024, 3, 31))


def ingest_feed_export(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Ingest ``feed_export`` and return every line with its status and parsed values."""
    return _ingest(
        ingest.ingest_feed_export, Dataset(spark, data_dir), "feed_export", as_of
    )


def ingest_message_export(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Ingest ``message_export`` and return every line with its status and parsed values."""
    return _ingest(
        ingest.ingest_message_export, Dataset(spark, data_dir), "message_export", as_of
    )


def activity_log_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity table from both logs and return summary statistics per date and service."""
    log_paths = Dataset(spark, data_dir).log_locations
    return quality.activity_inventory(
        build_activity_log(
            spark, **log_paths, activity=create_scratch_folder(spark, "activity")
        )
    )


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid codes, late rows and duplicates in each day's load."""
    return materialize_with_task_limit(
        quality.log_quality_audit(Dataset(spark, data_dir).activity())
    )


def time_extent(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each log's event-time range and the time from its last load to ``as_of``."""
    return quality.time_extent(Dataset(spark, data_dir).activity(), as_of)


def feed_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed log and return the deduplicated events."""
    feed_path = Dataset(spark, data_dir).feed_location
    return compact_feed_log(
        spark, feed=feed_path, compacted=create_scratch_folder(spark, "compacted")
    ).drop("event_date")


def first_seen_upsert(
    spark: SparkSession, data_dir: str, boundaries: Sequence[datetime] = LOAD_BOUNDARIES
) -> DataFrame:
    """Incrementally upsert each user's first-seen date per source and return the final table."""
    return _merge_loads(upsert_first_seen, Dataset(spark, data_dir), boundaries)


def user_profile_upsert(
    spark: SparkSession, data_dir: str, boundaries: Sequence[datetime] = LOAD_BOUNDARIES
) -> DataFrame:
    """Incrementally upsert each user's latest attributes and lifetime counts and return the final table."""
    return _merge_loads(upsert_user_profiles, Dataset(spark, data_dir), boundaries)


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's gender, age, OS and source."""
    return profiles.user_attribute_history(Dataset(spark, data_dir).activity())


def _ingest(
    job: Callable[..., DataFrame], dataset: Dataset, table: str, as_of: datetime
) -> DataFrame:
    scratch_dir = create_scratch_folder(dataset.spark, "ingest")
    return job(
        dataset.spark,
        export=dataset.location(table),
        log=f"{scratch_dir}/log",
        quarantine=f"{scratch_dir}/quarantine",
        as_of=as_of,
    )


def _merge_loads(
    job: Callable[..., DataFrame], dataset: Dataset, boundaries: Sequence[datetime]
) -> DataFrame:
    table_path = create_scratch_folder(dataset.spark, "users")
    loads = zip(
        split_into_loads(dataset.feed(), boundaries),
        split_into_loads(dataset.messages(), boundaries),
    )
    for load_id, (feed, messages) in enumerate(loads, start=1):
        merged = job(
            dataset.spark, feed=feed, messages=messages, table=table_path, load=load_id
        )
    return merged
