"""Union and filter the feed and message logs, and compute first-seen dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.events import FEED, MESSAGE, has_user


def union_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, tagging each row with its ``service`` and filling missing columns with null."""
    return feed.withColumn("service", F.lit(FEED)).unionByName(
        messages.withColumn("service", F.lit(MESSAGE)), allowMissingColumns=True
    )


def filter_valid_events(log: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows that have a user, a timestamp, and a non-null value in each of ``required_cols``."""
    is_valid = has_user() & F.isnotnull("time")
    for name in required_cols:
        is_valid &= F.isnotnull(name)
    return log.filter(is_valid)


def first_seen(
    log: DataFrame, keys: Sequence[str] = ("user_id", "source")
) -> DataFrame:
    """Return each user's earliest event date per acquisition source as ``first_date``.

    A user who appears under a second source counts as new again, and null is treated as a distinct source.
    The input must cover the full history.
    """
    return (
        filter_valid_events(log)
        .groupBy(*keys)
        .agg(F.min("event_date").alias("first_date"))
    )
