"""Job that stores daily HyperLogLog sketches for estimating distinct users over any date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from appvitals.operators.activity import union_activity, filter_valid_events
from appvitals.operators.periods import filter_dates
from appvitals.operators.segments import SEGMENT
from appvitals.plans.estimates import audience_sketches
from appvitals.schemas import REPORT, REPORT_KEY
from appvitals.session import session_settings
from appvitals.sinks.table import Table
from appvitals.sources.logs import scan_feed, scan_messages

SKETCH_SCHEMA = StructType(
    [
        *(REPORT[name] for name in REPORT_KEY),
        StructField("sketch", BinaryType(), nullable=False),
    ]
)

# By default a task falls back to sort-based aggregation above 128 groups. 4096 sketches take at most 64 MB.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def store_audience_sketches(
    spark: SparkSession,
    *,
    feed: str,
    messages: str,
    sketches: str,
    last_date: date,
    first_date: date | None = None
) -> DataFrame:
    """Write an HLL sketch of active users per date and segment for a date range.

    Returns all stored sketches, including those outside the range.
    """
    events = filter_valid_events(
        union_activity(scan_feed(spark, feed), scan_messages(spark, messages))
    )
    table = Table(
        spark,
        sketches,
        SKETCH_SCHEMA,
        partition_by=["event_date"],
        sort_by=SEGMENT,
        small_partitions=True,
    )
    with session_settings(spark, _SKETCH_AGG_CONF):
        table.create().replace_partitions(
            audience_sketches(filter_dates(events, first_date, last_date))
        )
    return table.read()
