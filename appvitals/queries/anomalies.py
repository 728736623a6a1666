"""Queries for 15-minute metrics and anomaly detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.jobs.alerts import backfill_alerts, run_anomaly_check
from appvitals.plans import anomalies, drilldown, intraday, schedule_replay
from appvitals.queries.dataset import RUN_TIME, Dataset
from appvitals.schemas import OUTBOX
from appvitals.sinks.outbox import NOTICE_KEY, copy_outbox
from appvitals.sources.tables import read_metric_registry, read_table
from appvitals.workspace import create_scratch_folder


def feed_intraday(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return six feed metrics per closed 15-minute bucket since the start of yesterday."""
    return intraday.feed_intraday(Dataset(spark, data_dir).feed(), as_of)


def messenger_intraday(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return three messenger metrics per closed 15-minute bucket since the start of yesterday."""
    return intraday.messenger_intraday(Dataset(spark, data_dir).messages(), as_of)


def anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the 15-minute anomaly check on the metrics in ``metric_registry`` and return its alerts."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "alerts")
    return run_anomaly_check(
        spark,
        **dataset.log_locations,
        registry=dataset.location("metric_registry"),
        outbox=f"{scratch_dir}/outbox",
        charts=f"{scratch_dir}/charts",
        as_of=as_of,
    )


def anomaly_bands(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the registered metrics with their quartiles and centred band since the start of yesterday."""
    dataset = Dataset(spark, data_dir)
    registry = read_metric_registry(spark, dataset.location("metric_registry"))
    return anomalies.anomaly_bands(
        anomalies.recent_series(dataset.feed(), dataset.messages(), as_of), registry
    )


def latest_point(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the latest value, bounds and alert flag for every metric, including those not alerting."""
    dataset = Dataset(spark, data_dir)
    scored_points = anomalies.latest_verdicts(
        anomalies.recent_series(dataset.feed(), dataset.messages(), as_of)
    )
    return scored_points.select("metric", *anomalies.ALERT_COLUMNS, "is_alert")


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the detector on every historical 15-minute bucket for all nine metrics."""
    scored_points = anomalies.anomaly_backtest(_load_metric_series(spark, data_dir))
    return scored_points.select(
        "metric", "t_15m", "value", "lower", "upper", "is_alert"
    )


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all historical alerts into incidents."""
    return anomalies.anomaly_incidents(
        anomalies.anomaly_backtest(_load_metric_series(spark, data_dir))
    )


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments, accounts and posts whose activity changed most for each historical alert."""
    return drilldown.alert_drilldown(Dataset(spark, data_dir).activity())


def anomaly_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that different band widths and baseline lengths would have raised."""
    return anomalies.anomaly_parameter_sweep(_load_metric_series(spark, data_dir))


def seasonal_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-minute buckets that deviate from the same time of day on the previous five days."""
    return anomalies.seasonal_anomaly_alerts(_load_metric_series(spark, data_dir))


def segment_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed anomalies within individual gender, age and OS segments."""
    return anomalies.segment_anomaly_alerts(Dataset(spark, data_dir).feed())


def sender_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an account sent far more messages than usual."""
    return anomalies.sender_burst_alerts(Dataset(spark, data_dir).messages())


def anomaly_schedule_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Replay every past anomaly check on only the rows loaded by its run time and return the alerts."""
    return schedule_replay.anomaly_schedule_replay(
        Dataset(spark, data_dir).activity(), as_of
    )


def outage_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the intervals in which a log has no events."""
    return intraday.outage_gaps(Dataset(spark, data_dir).activity(), as_of)


def alert_outbox_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts into a copy of ``outbox_history`` and return row counts per key, flagging new keys."""
    dataset = Dataset(spark, data_dir)
    outbox_path = create_scratch_folder(spark, "outbox")
    history = read_table(spark, dataset.location("outbox_history"), OUTBOX)
    copy_outbox(history, outbox_path)
    merged = backfill_alerts(spark, **dataset.log_locations, outbox=outbox_path)
    existing_keys = history.groupBy(*NOTICE_KEY).agg(F.lit(False).alias("added"))
    notice_counts = merged.groupBy(*NOTICE_KEY).agg(F.count("*").alias("copies"))
    return notice_counts.join(existing_keys, list(NOTICE_KEY), "left").fillna(
        {"added": True}
    )


def _load_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.metric_series(Dataset(spark, data_dir).activity())
