"""Streaming 15-minute metrics and anomaly detection.

Each log runs as a separate query so that its windows close on its own watermark: an idle message stream
must not delay feed alerts.
"""

from datetime import timedelta
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.clock import HOUR, QUARTER_HOUR
from appvitals.functions.aggregates import sum_columns
from appvitals.functions.events import FEED, MESSAGE, activity_counts, has_user
from appvitals.functions.times import from_instant, format_interval
from appvitals.operators.detector import BAND_WIDTH, BASELINE_POINTS, points_needed
from appvitals.plans.anomalies import alert_notices, anomaly_backtest, word_alerts
from appvitals.plans.intraday import unpivot_metrics
from appvitals.schemas import ALERTS
from appvitals.sinks.outbox import ALERT, DEFAULT_CHANNEL, write_outbox
from appvitals.sinks.snapshots import SnapshotTable
from appvitals.sinks.table import Table
from appvitals.sources.logs import BATCH_BYTES, stream_feed, stream_messages
from appvitals.sources.tables import read_metric_registry
from appvitals.streaming.event_time import is_on_time, with_event_time
from appvitals.streaming.runner import (
    append_to_folder,
    read_committed_output,
    run_streams,
)
from appvitals.workspace import checkpointed


def closed_bucket_counts(
    log: DataFrame, service: str, lateness: timedelta = HOUR
) -> DataFrame:
    """Aggregate a log stream into 15-minute windows, each emitted once when the watermark passes its end.

    Streaming does not support distinct counts, so events are first reduced to one row per window and user.
    """
    events_df = with_event_time(log.filter(is_on_time(lateness)), lateness).withColumn(
        "service", F.lit(service)
    )
    if service == MESSAGE:
        events_df = events_df.withColumn("action", F.lit(None).cast("string"))
    bucket_window = F.window("event_time", format_interval(QUARTER_HOUR))
    count_columns = ("views", "likes", "messages")
    return (
        events_df.groupBy(bucket_window, "user_id")
        .agg(*activity_counts(has_user()))
        .groupBy("window")
        .agg(F.count("user_id").alias("users"), *sum_columns(*count_columns))
        .select(
            F.lit(service).alias("service"),
            from_instant("window.start").alias("t_15m"),
            "users",
            *count_columns,
        )
    )


def stream_bucket_metrics(
    spark: SparkSession,
    *,
    feed: str,
    messages: str,
    points: str,
    checkpoint: str,
    lateness: timedelta = HOUR,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Append the nine metrics for each 15-minute window to a table when the window closes.

    Each log writes to its own folder under ``points``.
    """
    streams = {
        service: unpivot_metrics(counts_df).select("metric", "t_15m", "value")
        for service, counts_df in _counts_by_service(
            spark, feed, messages, lateness, batch_bytes
        ).items()
    }
    folders = {service: f"{points}/{service}" for service in streams}
    run_streams(
        spark,
        {name: append_to_folder(streams[name], folders[name]) for name in streams},
        checkpoint,
        every,
    )
    return DataFrame.union(
        *(read_committed_output(streams[name], folders[name]) for name in streams)
    )


def stream_anomaly_alerts(
    spark: SparkSession,
    *,
    feed: str,
    messages: str,
    alerts: str,
    outbox: str,
    checkpoint: str,
    channel: str = DEFAULT_CHANNEL,
    registry: str | None = None,
    band_width: float = BAND_WIDTH,
    baseline_points: int = BASELINE_POINTS,
    lateness: timedelta = HOUR,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Check each 15-minute window for anomalies when it closes, write alerts to a table and send each one once.

    Each log's most recent windows are persisted between micro-batches in a snapshot table under ``checkpoint``.
    """
    alerts_table = Table(
        spark, alerts, ALERTS, partition_by=["service", "batch_id"]
    ).create()
    registry_df = read_metric_registry(spark, registry)
    outbox_lock, state_tables = Lock(), {}

    def process_batch(service: str, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        state = state_tables.setdefault(
            service,
            SnapshotTable(spark, f"{checkpoint}/{service}-recent", batch_df.schema),
        )
        history_df = (
            state.read(before=batch_id)
            .orderBy(F.desc("t_15m"))
            .limit(points_needed(baseline_points))
        )
        state.write(batch_id, batch_df.unionByName(history_df))

        scored_df = anomaly_backtest(
            unpivot_metrics(state.read(), ["batch_id", "t_15m"]),
            band_width,
            baseline_points,
        )
        alerts_df = checkpointed(
            word_alerts(
                scored_df.filter((F.col("batch_id") == batch_id) & F.col("is_alert")),
                registry_df,
            )
        )
        if not alerts_df.isEmpty():
            alerts_table.replace_partitions(
                alerts_df.withColumns(
                    {"service": F.lit(service), "batch_id": F.lit(batch_id)}
                )
            )
            with outbox_lock:
                write_outbox(alert_notices(alerts_df), outbox, channel, ALERT)

    writers = {
        service: counts_df.writeStream.foreachBatch(partial(process_batch, service))
        for service, counts_df in _counts_by_service(
            spark, feed, messages, lateness, batch_bytes
        ).items()
    }
    run_streams(spark, writers, checkpoint, every)
    return alerts_table.read().drop("service", "batch_id")


def _counts_by_service(
    spark: SparkSession, feed: str, messages: str, lateness: timedelta, batch_bytes: int
) -> dict[str, DataFrame]:
    logs = {
        FEED: stream_feed(spark, feed, batch_bytes),
        MESSAGE: stream_messages(spark, messages, batch_bytes),
    }
    return {
        service: closed_bucket_counts(log, service, lateness)
        for service, log in logs.items()
    }
