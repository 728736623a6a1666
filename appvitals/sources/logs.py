"""Batch and streaming readers for the feed and message logs.

Plans expect the schema these readers return: the declared event columns, ``loaded_at`` if the source
records ingestion times, and ``event_date``. A source partitioned by ``event_date`` keeps that column,
so date filters can prune partitions; otherwise it is derived from ``time``.
"""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from appvitals.clock import MICROSECOND
from appvitals.functions.times import time_literal
from appvitals.schemas import (
    EVENT_DATE,
    FEED_EVENT,
    FEED_LOG,
    LOADED_AT,
    MESSAGE_EVENT,
    MESSAGE_LOG,
    MISSPELLED_RECEIVER_COLUMN,
    SchemaError,
    conform_to_schema,
)
from appvitals.sources.tables import read_location
from appvitals.storage import parse_catalog_name, list_folder

# Streams process a backlog in micro-batches of about this many bytes, so watermarks can evict state between batches.
BATCH_BYTES = 4 << 30

# Spark reads a column missing from a file as null. Streams use these defaults to distinguish that from a real null.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "string": "'(column absent from the file)'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1600-02-29 00:00:00.000017'",
}


def scan_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read the feed log, with one row per view or like."""
    return conform_feed(read_location(spark, location))


def scan_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the message log, with one row per message."""
    return conform_messages(read_location(spark, location))


def scan_arrivals(
    spark: SparkSession, location: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read unvalidated log rows with ``loaded_at`` in ``[start, end)``. Either bound may be None.

    If a bound is given, the log must be partitioned by ``load_date``, the date of ``loaded_at``. Rows can arrive any
    number of days late, so with any other layout finding one load would require a full scan.
    """
    if not (start or end):
        return read_location(spark, location)
    start = start or datetime.min
    end = end or datetime.max
    first_date = start.date()
    last_date = (end - MICROSECOND).date()
    if parse_catalog_name(location):
        df = read_location(spark, location).filter(
            F.col("load_date").between(str(first_date), str(last_date))
        )
    else:
        partitions = [
            name
            for name in list_folder(spark, location)
            if name.startswith("load_date=")
        ]
        if not partitions:
            raise SchemaError(
                f"{location} is not stored by load_date; give the load's own location and no bounds"
            )
        # If no partition matches, read the latest one for its schema; the time filter then drops its rows.
        selected = [
            name
            for name in partitions
            if f"load_date={first_date}" <= name <= f"load_date={last_date}"
        ] or partitions[-1:]
        df = spark.read.parquet(
            *(f"{location}/{name}" for name in selected), recursiveFileLookup=True
        )
    return df.filter(
        (F.col("loaded_at") >= time_literal(start))
        & (F.col("loaded_at") < time_literal(end))
    )


def stream_feed(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the feed log from Parquet files found recursively under ``folder``, oldest first."""
    raw_df = _read_file_stream(spark, folder, FEED_LOG, batch_bytes)
    return conform_feed(
        raw_df.select(*(_require_column(field, field.name) for field in FEED_LOG))
    )


def stream_messages(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the message log from Parquet files found recursively under ``folder``, oldest first."""
    read_schema = StructType(
        [*MESSAGE_LOG, StructField(MISSPELLED_RECEIVER_COLUMN, LongType())]
    )
    raw_df = _read_file_stream(spark, folder, read_schema, batch_bytes)
    aliases = {"receiver_id": [MISSPELLED_RECEIVER_COLUMN]}
    return conform_messages(
        raw_df.select(
            *(
                _require_column(field, field.name, *aliases.get(field.name, []))
                for field in MESSAGE_LOG
            )
        )
    )


def conform_feed(df: DataFrame) -> DataFrame:
    """Validate and cast a batch or streaming DataFrame to the feed schema."""
    return _conform_log(df, FEED_EVENT, "the feed log")


def conform_messages(df: DataFrame) -> DataFrame:
    """Validate and cast a DataFrame to the message schema, accepting both spellings of the receiver column."""
    receiver_columns = [
        name
        for name in ("receiver_id", MISSPELLED_RECEIVER_COLUMN)
        if name in df.columns
    ]
    if receiver_columns:
        df = df.withColumn("receiver_id", F.coalesce(*receiver_columns))
    return _conform_log(df, MESSAGE_EVENT, "the message log")


def _conform_log(df: DataFrame, event_schema: StructType, table_name: str) -> DataFrame:
    optional_fields = [
        field for field in (LOADED_AT, EVENT_DATE) if field.name in df.columns
    ]
    log_df = conform_to_schema(
        df, StructType([*event_schema, *optional_fields]), table_name
    )
    return (
        log_df
        if EVENT_DATE in optional_fields
        else log_df.withColumn("event_date", F.to_date("time"))
    )


def _read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    fields_with_defaults = [
        StructField(
            field.name,
            field.dataType,
            metadata={
                "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[
                    field.dataType.simpleString()
                ]
            },
        )
        for field in schema
    ]
    reader = spark.readStream.schema(StructType(fields_with_defaults)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def _require_column(field: StructField, *candidate_names: str) -> Column:
    """Coalesce the candidate columns. If a file has none of them, the micro-batch fails and commits nothing."""
    sentinel = F.expr(_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()])
    is_missing = reduce(
        operator.and_, (F.col(name) == sentinel for name in candidate_names)
    )
    error_message = F.concat(
        "_metadata.file_path", F.lit(f" lacks the column {field.name}")
    )
    value = F.coalesce(*(F.nullif(name, sentinel) for name in candidate_names))
    return (
        F.when(is_missing, F.raise_error(error_message))
        .otherwise(value)
        .alias(field.name)
    )
