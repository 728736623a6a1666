"""Queries for the dimension report and its underlying user-day fact tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.clock import DAY
from appvitals.jobs.reports import (
    backfill_dimension_report,
    repair_report,
    run_dimension_report,
)
from appvitals.operators.periods import filter_history
from appvitals.plans import dimension_report, user_days
from appvitals.queries.dataset import RUN_TIME, Dataset
from appvitals.schemas import ATTRIBUTES, DIMENSIONS, REPORT
from appvitals.sinks.report import copy_report
from appvitals.sizing import materialize_with_task_limit
from appvitals.sources.tables import read_table
from appvitals.workspace import create_scratch_folder


def daily_dimension_report(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly report job and return yesterday's activity by gender, age and OS."""
    log_paths = Dataset(spark, data_dir).log_locations
    return run_dimension_report(
        spark, **log_paths, report=create_scratch_folder(spark, "report"), as_of=as_of
    )


def dimension_report_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Backfill all complete days of the logs into a copy of ``report_history`` and return the result."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "backfill")
    copy_report(
        read_table(spark, dataset.location("report_history"), REPORT),
        f"{scratch_dir}/report",
    )
    return backfill_dimension_report(
        spark,
        **dataset.log_locations,
        report=f"{scratch_dir}/report",
        progress=f"{scratch_dir}/progress",
        last_date=as_of.date() - DAY,
    )


def dimension_slices(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    dimensions: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Aggregate the report measures by ``dimensions`` for all complete days, including source by default."""
    dataset = Dataset(spark, data_dir)
    return dimension_report.dimension_report(
        filter_history(dataset.feed(), as_of),
        filter_history(dataset.messages(), as_of),
        dimensions,
    )


def report_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile ``report_history`` against the logs to find the dates that need a backfill or repair."""
    stored_report = read_table(
        spark, Dataset(spark, data_dir).location("report_history"), REPORT
    )
    return dimension_report.reconciled_dates(
        stored_report, dimension_slices(spark, data_dir, as_of, DIMENSIONS)
    )


def report_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``report_history`` to one row per key, with each key's copy and version counts."""
    history_path = Dataset(spark, data_dir).location("report_history")
    return repair_report(
        spark, report=history_path, repaired=create_scratch_folder(spark, "repaired")
    )


def late_event_restatement(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the report rows changed by late events arriving after midnight, with the deltas."""
    dataset = Dataset(spark, data_dir)
    restated = dimension_report.late_event_restatement(
        filter_history(dataset.feed(), as_of), filter_history(dataset.messages(), as_of)
    )
    return materialize_with_task_limit(restated)


def feed_user_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Count views and likes per complete day, user and attribute combination."""
    return user_days.feed_user_daily(
        filter_history(Dataset(spark, data_dir).feed(), as_of)
    )


def message_user_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Count each sender's outbound and inbound messages and contacts per complete day."""
    return user_days.message_user_daily(
        filter_history(Dataset(spark, data_dir).messages(), as_of)
    )


def user_daily_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Combine feed and messenger counts for each active user and complete day."""
    dataset = Dataset(spark, data_dir)
    return user_days.user_daily_activity(
        filter_history(dataset.feed(), as_of), filter_history(dataset.messages(), as_of)
    )
