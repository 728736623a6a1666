"""Queries for the morning digests and their underlying daily metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.jobs.digests import (
    catch_up_feed_digests,
    run_app_digest,
    run_feed_digest,
)
from appvitals.jobs.users import read_first_seen
from appvitals.operators.periods import filter_history
from appvitals.plans import overview, trends
from appvitals.queries.dataset import RUN_TIME, Dataset
from appvitals.schemas import OUTBOX
from appvitals.sinks.outbox import copy_outbox
from appvitals.sources.tables import read_chart_panels, read_table
from appvitals.workspace import create_scratch_folder


def feed_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the feed digest job and return yesterday's metrics with the digest text."""
    feed_path = Dataset(spark, data_dir).feed_location
    scratch_dir = create_scratch_folder(spark, "feed-digest")
    return run_feed_digest(
        spark,
        feed=feed_path,
        outbox=f"{scratch_dir}/outbox",
        charts=f"{scratch_dir}/charts",
        as_of=as_of,
    )


def app_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the app-wide digest job and return the sixteen digest lines."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "app-digest")
    return run_app_digest(
        spark,
        **dataset.log_locations,
        outbox=f"{scratch_dir}/outbox",
        charts=f"{scratch_dir}/charts",
        as_of=as_of,
    )


def feed_digest_catch_up(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Backfill missing feed digests into a copy of ``outbox_history`` and return them."""
    dataset = Dataset(spark, data_dir)
    outbox_path = create_scratch_folder(spark, "outbox")
    copy_outbox(
        read_table(spark, dataset.location("outbox_history"), OUTBOX), outbox_path
    )
    return catch_up_feed_digests(
        spark, feed=dataset.feed_location, outbox=outbox_path, as_of=as_of
    )


def feed_kpis_yesterday(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return yesterday's feed users, views, likes and CTR without sending a digest."""
    return trends.feed_kpis_week(Dataset(spark, data_dir).feed(), as_of, days=1)


def feed_kpis_week(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return feed users, views, likes and CTR for the last seven days, newest first."""
    return trends.feed_kpis_week(Dataset(spark, data_dir).feed(), as_of)


def app_dau_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return 31 days of app DAU, in total and by OS, with period-over-period changes."""
    dataset = Dataset(spark, data_dir)
    return trends.app_dau_trend(dataset.feed(), dataset.messages(), as_of)


def new_users_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    first_seen: str | None = None,
) -> DataFrame:
    """Return 31 days of new-user counts, in total and by source, with period-over-period changes."""
    dataset = Dataset(spark, data_dir)
    return trends.new_users_trend(
        dataset.feed(),
        dataset.messages(),
        as_of,
        first_dates=read_first_seen(spark, first_seen),
    )


def feed_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return 31 days of the seven feed metrics, with period-over-period changes."""
    return trends.feed_trend(Dataset(spark, data_dir).feed(), as_of)


def messenger_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return 31 days of the three messenger metrics, with period-over-period changes."""
    return trends.messenger_trend(Dataset(spark, data_dir).messages(), as_of)


def period_over_period(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the full history of all sixteen daily metrics in long format, with three period-over-period changes."""
    dataset = Dataset(spark, data_dir)
    return trends.metric_history(
        filter_history(dataset.feed(), as_of), filter_history(dataset.messages(), as_of)
    )


def app_week_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    first_seen: str | None = None,
) -> DataFrame:
    """Return all daily metrics in wide format for the last eight dates."""
    dataset = Dataset(spark, data_dir)
    return overview.app_week_overview(
        dataset.feed(), dataset.messages(), as_of, read_first_seen(spark, first_seen)
    )


def chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    first_seen: str | None = None,
) -> DataFrame:
    """Return the data points of every series listed in ``chart_panels``."""
    dataset = Dataset(spark, data_dir)
    panels = read_chart_panels(spark, dataset.location("chart_panels"))
    return overview.chart_series(
        dataset.feed(),
        dataset.messages(),
        panels,
        as_of,
        read_first_seen(spark, first_seen),
    )
