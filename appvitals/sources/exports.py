"""Parsers for text exports of the logs: tab-separated feed lines and JSON message lines.

Parsing never fails and never drops a line. Each line gets the first status that applies:

``bad_shape``   not eight tab-separated fields, or not a single JSON object
``header``      the header row of a feed export
``bad_time``    no valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``
``bad_number``  an id, gender or age that is not a plain integer or overflows its column type
``ok``          everything else; typed columns are populated only for these lines
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from appvitals.schemas import (
    EXPORT_LINES,
    FEED_EVENT,
    MESSAGE_EVENT,
    MISSPELLED_RECEIVER_COLUMN,
)

STATUS_OK = "ok"

_NULL_MARKER = "\\N"
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_JSON_OBJECT_PATTERN = r"\A[ \t\r\n]*\{"
_CORRUPT_RECORD_COLUMN = "_unparsed_line"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_feed_export(lines: DataFrame) -> DataFrame:
    """Parse export lines, adding ``status`` and the feed columns. Fields are not quoted, escaped or trimmed."""
    parts = F.col("parts")
    raw_fields = [
        F.nullif(F.get(parts, index), F.lit(_NULL_MARKER)).alias(name)
        for index, name in enumerate(FEED_EVENT.names)
    ]
    is_malformed = parts.isNull() | (F.array_size(parts) != len(FEED_EVENT))
    error_status = F.when(is_malformed, "bad_shape").when(parts[0] == "time", "header")
    split_df = lines.withColumn("parts", F.split("raw_line", "\t"))
    return _cast_and_validate_lines(
        split_df.withColumns({"texts": F.struct(*raw_fields), "fault": error_status}),
        FEED_EVENT,
    )


def parse_message_export(lines: DataFrame) -> DataFrame:
    """Parse export lines, adding ``status`` and the message columns.

    Numbers may be quoted, missing fields become null, unknown fields are ignored, and both spellings of
    the receiver field are accepted.
    """
    field_names = [
        *MESSAGE_EVENT.names,
        MISSPELLED_RECEIVER_COLUMN,
        _CORRUPT_RECORD_COLUMN,
    ]
    schema = StructType([StructField(name, StringType()) for name in field_names])
    parsed = F.col("parsed")
    raw_fields = parsed.withField(
        "receiver_id",
        F.coalesce(parsed["receiver_id"], parsed[MISSPELLED_RECEIVER_COLUMN]),
    )
    is_malformed = (
        parsed.isNull()
        | parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
        | ~F.col("raw_line").rlike(_JSON_OBJECT_PATTERN)
    )
    parsed_df = lines.withColumn(
        "parsed", F.from_json("raw_line", schema, _STRICT_JSON_OPTIONS)
    )
    return _cast_and_validate_lines(
        parsed_df.withColumns(
            {"texts": raw_fields, "fault": F.when(is_malformed, "bad_shape")}
        ),
        MESSAGE_EVENT,
    )


def _cast_and_validate_lines(lines: DataFrame, event_schema: StructType) -> DataFrame:
    """Cast the ``texts`` struct to ``event_schema`` and derive ``status`` from ``fault`` and any cast failures."""
    raw_fields = F.col("texts")
    typed_fields = F.col("values")
    cast_expr = F.struct(
        *(
            _parse_field(raw_fields[field.name], field).alias(field.name)
            for field in event_schema
        )
    )
    cast_failures = [
        raw_fields[name].isNotNull() & typed_fields[name].isNull()
        for name in event_schema.names
    ]
    status = F.coalesce(
        "fault",
        F.when(typed_fields["time"].isNull(), "bad_time").when(
            reduce(operator.or_, cast_failures), "bad_number"
        ),
        F.lit(STATUS_OK),
    )
    is_valid = F.col("status") == STATUS_OK
    return (
        lines.withColumn("values", cast_expr)
        .withColumn("status", status)
        .select(
            *EXPORT_LINES.names,
            "status",
            *(
                F.when(is_valid, typed_fields[name]).alias(name)
                for name in event_schema.names
            ),
        )
    )


def _parse_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return F.when(
            raw_value.rlike(_TIME_PATTERN), raw_value.try_cast(field.dataType)
        )
    if isinstance(field.dataType, IntegralType):
        return F.when(
            raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(field.dataType)
        )
    return raw_value
