"""Jobs that ingest text exports into typed log tables.

An export is a table of ``line_id``, ``file_name`` and ``raw_line``. Each line is written to either the log or the
quarantine table. Both store the file name and line id, which identify lines that were already loaded. Ingestion is
therefore idempotent: a rerun adds no duplicates and completes a partial load.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from appvitals.clock import resolve_run_time
from appvitals.functions.times import time_literal
from appvitals.operators.periods import distinct_dates
from appvitals.schemas import (
    EVENT_DATE,
    EXPORT_LINES,
    FEED_EVENT,
    LOADED_AT,
    MESSAGE_EVENT,
)
from appvitals.sinks.table import Table, filter_new_rows
from appvitals.sources.exports import STATUS_OK, parse_feed_export, parse_message_export
from appvitals.sources.tables import read_table
from appvitals.workspace import materialized

QUARANTINE_SCHEMA = StructType(
    [*EXPORT_LINES, StructField("status", StringType(), nullable=False)]
)

_LINE_KEY = ("file_name", "line_id")


def ingest_feed_export(
    spark: SparkSession,
    *,
    export: str,
    log: str,
    quarantine: str,
    as_of: datetime | None = None
) -> DataFrame:
    """Ingest tab-separated feed lines into a date-partitioned log, quarantining invalid lines.

    Returns the status and parsed values of every line in the log and quarantine tables.
    """
    lines = parse_feed_export(read_table(spark, export, EXPORT_LINES))
    return _ingest_lines(lines, FEED_EVENT, log, quarantine, resolve_run_time(as_of))


def ingest_message_export(
    spark: SparkSession,
    *,
    export: str,
    log: str,
    quarantine: str,
    as_of: datetime | None = None
) -> DataFrame:
    """Ingest JSON message lines into a date-partitioned log, quarantining invalid lines.

    Returns the status and parsed values of every line in the log and quarantine tables.
    """
    lines = parse_message_export(read_table(spark, export, EXPORT_LINES))
    return _ingest_lines(lines, MESSAGE_EVENT, log, quarantine, resolve_run_time(as_of))


def _ingest_lines(
    lines: DataFrame,
    event_schema: StructType,
    log: str,
    quarantine: str,
    as_of: datetime,
) -> DataFrame:
    spark = lines.sparkSession
    log_schema = StructType(
        [
            *event_schema,
            LOADED_AT,
            *(EXPORT_LINES[name] for name in _LINE_KEY),
            EVENT_DATE,
        ]
    )
    log_table = Table(
        spark, log, log_schema, partition_by=["event_date"], sort_by=["time"]
    ).create()
    quarantine_table = Table(spark, quarantine, QUARANTINE_SCHEMA).create()

    parsed_df = materialized(
        lines.withColumn(
            "raw_line", F.when(F.col("status") != STATUS_OK, F.col("raw_line"))
        )
    )
    valid_df = parsed_df.filter(F.col("status") == STATUS_OK).withColumns(
        {"loaded_at": time_literal(as_of), "event_date": F.to_date("time")}
    )
    log_table.append(
        filter_new_rows(
            log_table.read_dates(distinct_dates(valid_df)), valid_df, _LINE_KEY
        )
    )
    quarantine_table.append(
        filter_new_rows(
            quarantine_table.read(),
            parsed_df.filter(F.col("status") != STATUS_OK),
            _LINE_KEY,
        )
    )

    ingested_df = log_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return ingested_df.fillna({"status": STATUS_OK}).select(
        "line_id", "status", *event_schema.names
    )
