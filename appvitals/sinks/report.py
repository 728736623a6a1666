"""Sink for the daily dimension report."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from appvitals.schemas import REPORT
from appvitals.sinks.table import Table, filter_new_rows


def create_report_table(spark: SparkSession, location: str) -> Table:
    """Get or create the report table: partitioned by date, sorted by dimension and value, and non-nullable."""
    return Table(
        spark,
        location,
        REPORT,
        partition_by=["event_date"],
        sort_by=["dimension", "dimension_value"],
        small_partitions=True,
    ).create()


def write_report(
    df: DataFrame, location: str, mode: Literal["replace", "append"] = "replace"
) -> Table:
    """Write report rows. The default mode overwrites their date partitions, so reruns are idempotent."""
    table = create_report_table(df.sparkSession, location)
    {"replace": table.replace_partitions, "append": table.append}[mode](df)
    return table


def copy_report(source_df: DataFrame, location: str) -> None:
    """Copy rows from another report, including duplicates, skipping dates that already exist in the target."""
    table = create_report_table(source_df.sparkSession, location)
    table.replace_partitions(filter_new_rows(table.read(), source_df, ["event_date"]))
