"""Readers for Parquet paths, catalog tables and the two configuration tables with built-in defaults."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appvitals.schemas import CHART_PANELS, METRIC_REGISTRY, conform_to_schema
from appvitals.storage import parse_catalog_name

# The 15-minute metrics monitored by default, mapped to their alert labels.
DEFAULT_METRICS = {
    "feed_dau": "Feed: active users",
    "feed_views": "Feed: views",
    "feed_likes": "Feed: likes",
    "feed_ctr": "Feed: likes per view",
    "feed_lpu": "Feed: likes per user",
    "feed_vpu": "Feed: views per user",
    "mssg_dau": "Messenger: active senders",
    "mssg_messages": "Messenger: messages",
    "mssg_mpu": "Messenger: messages per sender",
}

# The default digest charts. Each chart maps to its panels, and each panel lists the daily metrics it plots.
DEFAULT_CHARTS = {
    "feed_week": [["dau"], ["views"], ["likes"], ["ctr"]],
    "app": [
        ["events_app"],
        ["dau_total", "dau_ios", "dau_drd"],
        ["new_users", "new_users_ads", "new_users_org"],
    ],
    "feed": [
        ["dau_feed"],
        ["ctr_feed"],
        ["lpu_feed"],
        ["likes_feed", "views_feed"],
        ["events_feed"],
        ["posts_feed"],
    ],
    "messenger": [["dau_mssg"], ["num_mssg"], ["mpu_mssg"]],
}


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or folder, or a catalog table if the location is ``table:<name>``."""
    table_name = parse_catalog_name(location)
    return spark.table(table_name) if table_name else spark.read.parquet(location)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table and validate it against ``schema``."""
    return conform_to_schema(read_location(spark, location), schema, location)


def read_metric_registry(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read the metrics to monitor from ``location``, or use ``DEFAULT_METRICS`` if none is given."""
    if location:
        return read_table(spark, location, METRIC_REGISTRY)
    return _constant_table(spark, DEFAULT_METRICS.items(), METRIC_REGISTRY)


def read_chart_panels(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read the series to plot from ``location``, or use ``DEFAULT_CHARTS`` if none is given."""
    if location:
        return read_table(spark, location, CHART_PANELS)
    series = [
        (chart, position, metric)
        for chart, panels in DEFAULT_CHARTS.items()
        for position, panel in enumerate(panels, start=1)
        for metric in panel
    ]
    return _constant_table(spark, series, CHART_PANELS)


def _constant_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return spark.tvf.inline(F.array(*structs)).toDF(*schema.names)
