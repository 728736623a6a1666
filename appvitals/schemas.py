"""Schema definitions for input and output tables, and schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from appvitals.functions.times import from_instant

ATTRIBUTES = ("gender", "age", "os", "source")
DIMENSIONS = ("gender", "age", "os")
FEED_MEASURES = ("views", "likes")
MESSAGE_MEASURES = (
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
REPORT_KEY = ("event_date", "dimension", "dimension_value")
REPORT_MEASURES = FEED_MEASURES + MESSAGE_MEASURES

# Legacy spelling of the receiver column in older message logs and exports.
MISSPELLED_RECEIVER_COLUMN = "reciever_id"

LOADED_AT = StructField("loaded_at", TimestampNTZType())
EVENT_DATE = StructField("event_date", DateType())

_BASE_FIELDS = [
    StructField("time", TimestampNTZType()),
    StructField("user_id", LongType()),
]
_ATTRIBUTE_FIELDS = [
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
]

FEED_EVENT = StructType(
    [
        *_BASE_FIELDS,
        StructField("post_id", LongType()),
        StructField("action", StringType()),
        *_ATTRIBUTE_FIELDS,
    ]
)
MESSAGE_EVENT = StructType(
    [*_BASE_FIELDS, StructField("receiver_id", LongType()), *_ATTRIBUTE_FIELDS]
)

FEED_LOG = StructType([*FEED_EVENT, LOADED_AT])
MESSAGE_LOG = StructType([*MESSAGE_EVENT, LOADED_AT])

EXPORT_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("raw_line", StringType()),
    ]
)

REPORT = StructType(
    [
        StructField("event_date", DateType(), nullable=False),
        StructField("dimension", StringType(), nullable=False),
        StructField("dimension_value", StringType(), nullable=False),
        *(
            StructField(measure, LongType(), nullable=False)
            for measure in REPORT_MEASURES
        ),
    ]
)

OUTBOX = StructType(
    [
        StructField("channel", StringType(), nullable=False),
        StructField("kind", StringType(), nullable=False),
        StructField("period_start", TimestampNTZType(), nullable=False),
        StructField("item_key", StringType(), nullable=False),
        StructField("text", StringType()),
    ]
)

DELIVERY_LEDGER = StructType(
    [*OUTBOX[:4], StructField("recorded_at", TimestampNTZType(), nullable=False)]
)

METRIC_REGISTRY = StructType(
    [
        StructField("metric", StringType(), nullable=False),
        StructField("metric_label", StringType(), nullable=False),
    ]
)

CHART_PANELS = StructType(
    [
        StructField("chart", StringType(), nullable=False),
        StructField("panel", IntegerType(), nullable=False),
        StructField("metric", StringType(), nullable=False),
    ]
)

CHART_POINTS = StructType(
    [
        *CHART_PANELS,
        StructField("period_start", TimestampNTZType(), nullable=False),
        StructField("point_time", TimestampNTZType(), nullable=False),
        StructField("value", DoubleType()),
    ]
)

FIRST_SEEN = StructType(
    [
        StructField("user_id", LongType()),
        StructField("source", StringType()),
        StructField("first_date", DateType()),
        StructField("inserted_in", IntegerType()),
        StructField("updated_in", IntegerType()),
    ]
)

USER_PROFILES = StructType(
    [
        StructField("user_id", LongType()),
        *_ATTRIBUTE_FIELDS,
        StructField("first_time", TimestampNTZType()),
        StructField("last_time", TimestampNTZType()),
        StructField("feed_rows", LongType()),
        StructField("messages_sent", LongType()),
    ]
)

APP_DAU = StructType(
    [
        EVENT_DATE,
        *(
            StructField(name, LongType())
            for name in ("dau_total", "dau_ios", "dau_drd")
        ),
    ]
)

NEW_USERS = StructType(
    [
        EVENT_DATE,
        *(
            StructField(name, LongType())
            for name in ("new_users", "new_users_ads", "new_users_org")
        ),
    ]
)

ALERTS = StructType(
    [
        StructField("metric", StringType()),
        StructField("t_15m", TimestampNTZType()),
        *(
            StructField(name, DoubleType())
            for name in ("value", "previous_value", "deviation", "lower", "upper")
        ),
        StructField("service", StringType()),
        StructField("batch_id", LongType()),
    ]
)

LIKE_MATCHES = StructType(
    [
        StructField("user_id", LongType()),
        StructField("post_id", LongType()),
        StructField("view_time", TimestampNTZType()),
        StructField("like_time", TimestampNTZType()),
        EVENT_DATE,
        StructField("batch_id", LongType()),
    ]
)

FEED_SESSIONS = StructType(
    [
        StructField("user_id", LongType()),
        *(StructField(name, TimestampNTZType()) for name in ("start_time", "end_time")),
        *(StructField(name, LongType()) for name in ("row_count", *FEED_MEASURES)),
    ]
)

TRENDING_POSTS = StructType(
    [
        StructField("window_end", TimestampNTZType()),
        StructField("place", IntegerType()),
        StructField("post_id", LongType()),
        StructField("views", LongType()),
        StructField("batch_id", LongType()),
    ]
)


class SchemaError(ValueError):
    """Raised when a table is missing a required column or a column has an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns in ``schema``, raising a ``SchemaError`` that names ``table_name`` on a mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in actual_types]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(actual_types)}"
        )
    return df.select(
        *(_cast_field(field, actual_types[field.name], table_name) for field in schema)
    )


def _cast_field(
    field: StructField, actual_type: DataType, table_name: str
) -> Column | str:
    expected_type = field.dataType
    if actual_type == expected_type:
        return field.name
    if isinstance(actual_type, TimestampType) and isinstance(
        expected_type, TimestampNTZType
    ):
        return from_instant(field.name).alias(field.name)
    if isinstance(actual_type, NullType) or (
        isinstance(actual_type, IntegralType)
        and isinstance(expected_type, IntegralType)
    ):
        return F.col(field.name).cast(expected_type)
    raise SchemaError(
        f"column {field.name} of {table_name} is {actual_type.simpleString()}, expected {expected_type.simpleString()}"
    )
