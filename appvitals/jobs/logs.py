"""Jobs that rewrite the logs into sorted, date-partitioned tables. A rerun overwrites the partitions it writes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from appvitals.operators.activity import union_activity
from appvitals.operators.skew import find_hot_dates, salt_column
from appvitals.plans.quality import deduplicate_log
from appvitals.schemas import EVENT_DATE, FEED_LOG, MESSAGE_LOG, conform_to_schema
from appvitals.sinks.table import Table
from appvitals.sizing import limit_task_size
from appvitals.sources.logs import scan_feed, scan_messages

ACTIVITY_SCHEMA = StructType(
    [
        StructField("service", StringType(), nullable=False),
        *FEED_LOG,
        MESSAGE_LOG["receiver_id"],
        EVENT_DATE,
    ]
)
COMPACTED_FEED_SCHEMA = StructType(
    [*FEED_LOG, StructField("copies", LongType(), nullable=False), EVENT_DATE]
)

# Target shuffle bytes per output file of the compacted log. A lower value would split each date into small files.
_FILE_SHUFFLE_BYTES = 64 << 20


def build_activity_log(
    spark: SparkSession, *, feed: str, messages: str, activity: str
) -> DataFrame:
    """Union the feed and message logs, unchanged, into one date-partitioned table and return it.

    Rows with a null timestamp are kept in the null date partition.
    """
    feed_log = conform_to_schema(
        scan_feed(spark, feed), StructType([*FEED_LOG, EVENT_DATE]), feed
    )
    message_log = conform_to_schema(
        scan_messages(spark, messages), StructType([*MESSAGE_LOG, EVENT_DATE]), messages
    )
    activity_df = union_activity(feed_log, message_log)
    # Include the input partition id in the salt, since nothing else distinguishes exact duplicates.
    spread_by = F.struct(*ACTIVITY_SCHEMA.names, F.spark_partition_id())
    table = _create_log_table(
        activity_df, activity, ACTIVITY_SCHEMA, spread_by, sort_by=["service", "time"]
    )
    table.replace_partitions(activity_df)
    return table.read()


def compact_feed_log(spark: SparkSession, *, feed: str, compacted: str) -> DataFrame:
    """Deduplicate redelivered events in the feed log, write the result to a new location and return it."""
    if compacted.rstrip("/") == feed.rstrip("/"):
        raise ValueError("the compacted log needs a location of its own")
    log = scan_feed(spark, feed)
    table = _create_log_table(
        log,
        compacted,
        COMPACTED_FEED_SCHEMA,
        F.struct(*COMPACTED_FEED_SCHEMA.names),
        sort_by=["time"],
    )
    with limit_task_size(log, _FILE_SHUFFLE_BYTES):
        table.replace_partitions(deduplicate_log(log))
    return table.read()


def _create_log_table(
    log: DataFrame,
    location: str,
    schema: StructType,
    spread_by: Column,
    sort_by: list[str],
) -> Table:
    salt = salt_column("event_date", find_hot_dates(log), spread_by)
    return Table(
        log.sparkSession,
        location,
        schema,
        partition_by=["event_date"],
        sort_by=sort_by,
        salt=salt,
    ).create()
