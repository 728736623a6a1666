"""Queries that replay the stored logs through a streaming job and return the output it wrote."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from appvitals.queries.dataset import Dataset
from appvitals.streaming import buckets, daily, feed, messages
from appvitals.streaming.replay import replay
from appvitals.workspace import create_scratch_folder

_BOTH_LOGS = ("feed", "messages")


def stream_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine metrics for every closed 15-minute bucket."""
    return _replay_job(
        buckets.stream_bucket_metrics, Dataset(spark, data_dir), _BOTH_LOGS, ["points"]
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised as each 15-minute bucket closed."""
    return _replay_job(
        buckets.stream_anomaly_alerts,
        Dataset(spark, data_dir),
        _BOTH_LOGS,
        ["alerts", "outbox"],
    )


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension report for every date, updated with all late-arriving rows."""
    return _replay_job(
        daily.stream_daily_report, Dataset(spark, data_dir), _BOTH_LOGS, ["report"]
    )


def stream_app_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact DAU, in total and by OS."""
    return _replay_job(
        daily.stream_app_dau, Dataset(spark, data_dir), _BOTH_LOGS, ["counts"]
    )


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new-user counts, in total and by source."""
    return _replay_job(
        daily.stream_new_users, Dataset(spark, data_dir), _BOTH_LOGS, ["counts"]
    )


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages that have a valid event time."""
    return _replay_job(
        messages.stream_message_dedup,
        Dataset(spark, data_dir),
        ["messages"],
        ["unique", "quarantine"],
    )


def stream_like_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each like to the views of the same post in the preceding ten minutes."""
    return _replay_job(
        feed.stream_like_matching, Dataset(spark, data_dir), ["feed"], ["matches"]
    )


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed posts in the trailing hour for each closed 15-minute bucket."""
    return _replay_job(
        feed.stream_trending_posts, Dataset(spark, data_dir), ["feed"], ["trending"]
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed feed sessions."""
    return _replay_job(
        feed.stream_feed_sessions, Dataset(spark, data_dir), ["feed"], ["sessions"]
    )


def _replay_job(
    job: Callable[..., DataFrame],
    dataset: Dataset,
    inputs: Sequence[str],
    outputs: Sequence[str],
) -> DataFrame:
    scratch_dir = create_scratch_folder(dataset.spark, "stream")
    readers = {"feed": dataset.feed, "messages": dataset.messages}
    configured_job = partial(job, **{name: f"{scratch_dir}/{name}" for name in outputs})
    return replay(
        dataset.spark, configured_job, {name: readers[name]() for name in inputs}
    )
