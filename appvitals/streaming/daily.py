"""Daily tables maintained incrementally from the feed and message logs, including arbitrarily late rows.

Each batch is converted to count deltas, which are added to the previous batch's snapshot of the totals. The totals
have one row per date and segment, so the cost of a batch does not grow with the number of earlier batches, and
reprocessing a batch is idempotent.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.functions.aggregates import sum_columns
from appvitals.operators.activity import union_activity
from appvitals.schemas import APP_DAU, FEED_MEASURES, NEW_USERS, REPORT, REPORT_MEASURES
from appvitals.sinks.report import create_report_table
from appvitals.sinks.snapshots import SnapshotTable
from appvitals.sinks.table import Table
from appvitals.sources.logs import BATCH_BYTES, stream_feed, stream_messages
from appvitals.streaming.changes import (
    active_user_changes,
    new_user_changes,
    report_changes,
    report_updates,
)
from appvitals.streaming.runner import run_streams
from appvitals.workspace import materialized, release


def stream_daily_report(
    spark: SparkSession,
    *,
    feed: str,
    messages: str,
    report: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the dimension report, overwriting the date partitions that each batch affects."""
    table = create_report_table(spark, report)
    totals = SnapshotTable(spark, f"{checkpoint}/totals", REPORT)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = materialized(_sum_measures(batch, FEED_MEASURES))
        totals.write(
            batch_id,
            _sum_measures(
                report_changes(updates).union(totals.read(before=batch_id)),
                REPORT_MEASURES,
            ),
        )
        table.replace_partitions(
            totals.read().join(updates.select("event_date").distinct(), "event_date")
        )
        release(updates)

    stream = report_updates(
        stream_feed(spark, feed, batch_bytes),
        stream_messages(spark, messages, batch_bytes),
    )
    run_streams(
        spark,
        {
            "activity": stream.writeStream.outputMode("update").foreachBatch(
                process_batch
            )
        },
        checkpoint,
        every,
    )
    return table.read()


def stream_app_dau(
    spark: SparkSession,
    *,
    feed: str,
    messages: str,
    counts: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of exact daily active user counts, in total and by OS."""
    table = Table(
        spark, counts, APP_DAU, partition_by=["event_date"], small_partitions=True
    ).create()
    totals = SnapshotTable(spark, f"{checkpoint}/totals", APP_DAU)
    measures = APP_DAU.names[1:]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = materialized(_sum_measures(batch, measures))
        totals.write(
            batch_id,
            _sum_measures(deltas.union(totals.read(before=batch_id)), measures),
        )
        table.replace_partitions(totals.read().join(deltas, "event_date", "left_semi"))
        release(deltas)

    stream = active_user_changes(
        _read_activity_stream(spark, feed, messages, batch_bytes)
    )
    run_streams(
        spark,
        {"activity": stream.writeStream.foreachBatch(process_batch)},
        checkpoint,
        every,
    )
    return table.read()


def stream_new_users(
    spark: SparkSession,
    *,
    feed: str,
    messages: str,
    counts: str,
    checkpoint: str,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of new users by date and source, moving users to an earlier date when older rows arrive."""
    table = SnapshotTable(spark, counts, NEW_USERS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals = _sum_measures(
            batch.union(table.read(before=batch_id)), NEW_USERS.names[1:]
        )
        table.write(batch_id, totals.filter(F.col("new_users") > 0))

    stream = new_user_changes(_read_activity_stream(spark, feed, messages, batch_bytes))
    run_streams(
        spark,
        {
            "activity": stream.writeStream.outputMode("update").foreachBatch(
                process_batch
            )
        },
        checkpoint,
        every,
    )
    return table.read()


def _read_activity_stream(
    spark: SparkSession, feed: str, messages: str, batch_bytes: int
) -> DataFrame:
    return union_activity(
        stream_feed(spark, feed, batch_bytes),
        stream_messages(spark, messages, batch_bytes),
    )


def _sum_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.groupBy(*(name for name in df.columns if name not in measures)).agg(
        *sum_columns(*measures)
    )
