"""Tests for the ingestion and table maintenance jobs."""

from datetime import date
from functools import partial

import pytest

from appvitals.jobs.ingest import ingest_feed_export, ingest_message_export
from appvitals.jobs.logs import build_activity_log, compact_feed_log
from appvitals.jobs.sketches import store_audience_sketches
from appvitals.plans.estimates import rolling_audience_estimates
from appvitals.queries.dataset import Dataset
from appvitals.queries.definitions import sql_definition
from appvitals.schemas import SchemaError
from appvitals.sinks.table import Table
from appvitals.sources.logs import scan_feed, scan_messages
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.failures import stopped_after


@pytest.mark.parametrize(
    ("job", "export", "scan"),
    [
        (ingest_feed_export, "feed_export", scan_feed),
        (ingest_message_export, "message_export", scan_messages),
    ],
)
def test_ingest_rerun_recovers_from_failure_without_duplicates(
    spark, awkward_dir, tmp_path, job, export, scan
):
    export_path = Dataset(spark, awkward_dir).location(export)
    log_path = str(tmp_path / "log")
    quarantine_path = str(tmp_path / "quarantine")
    run_ingest = partial(
        job, spark, export=export_path, log=log_path, quarantine=quarantine_path
    )
    with stopped_after(Table, "append"):
        run_ingest()
    run_ingest()
    lines_df = run_ingest()

    assert_same_rows(lines_df, run_sql(awkward_dir, sql_definition(job.__name__)))
    assert scan(spark, log_path).count() == lines_df.filter("status = 'ok'").count()
    columns = ["line_id", "file_name", "raw_line", "status"]
    rejected_df = spark.read.parquet(export_path).join(
        lines_df.filter("status != 'ok'"), "line_id"
    )
    assert collect_sorted(
        spark.read.parquet(quarantine_path), *columns
    ) == collect_sorted(rejected_df, *columns)


def test_activity_table_build_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    for _ in range(2):
        activity_df = build_activity_log(
            spark, **dataset.log_locations, activity=str(tmp_path)
        )
    assert_same_rows(activity_df, dataset.activity().select(*activity_df.columns))
    assert (tmp_path / "event_date=2024-03-31").is_dir()


def test_activity_table_build_fails_on_missing_column(spark, worked_dir, tmp_path):
    feed_path = Dataset(spark, worked_dir).feed_location
    with pytest.raises(SchemaError, match="receiver_id"):
        build_activity_log(
            spark, feed=feed_path, messages=feed_path, activity=str(tmp_path)
        )


def test_compaction_is_idempotent_and_never_overwrites_its_source(
    spark, awkward_dir, tmp_path
):
    feed_path = Dataset(spark, awkward_dir).feed_location
    for _ in range(2):
        compacted_df = compact_feed_log(spark, feed=feed_path, compacted=str(tmp_path))
    assert_same_rows(
        compacted_df.drop("event_date"),
        run_sql(awkward_dir, sql_definition("feed_log_compaction")),
    )
    with pytest.raises(ValueError, match="location of its own"):
        compact_feed_log(spark, feed=str(tmp_path), compacted=f"{tmp_path}/")


def test_sketches_from_separate_runs_can_be_merged(spark, worked_dir, tmp_path):
    store_sketches = partial(
        store_audience_sketches,
        spark,
        **Dataset(spark, worked_dir).log_locations,
        sketches=str(tmp_path),
    )
    store_sketches(last_date=date(2024, 1, 30))
    sketches_df = store_sketches(
        first_date=date(2024, 1, 30), last_date=date(2024, 1, 31)
    )
    android_df = rolling_audience_estimates(sketches_df).filter(
        "dimension_value = 'Android'"
    )
    assert collect_sorted(android_df, "event_date", "dau", "wau", "mau") == [
        (date(2024, 1, 24), 1, 1, 1),
        (date(2024, 1, 30), 1, 2, 2),
        (date(2024, 1, 31), 2, 2, 2),
    ]
