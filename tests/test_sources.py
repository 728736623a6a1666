"""Tests for reading event logs and parsing exports."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from appvitals.schemas import FEED_LOG, SchemaError
from appvitals.sources.exports import parse_feed_export, parse_message_export
from appvitals.sources.logs import conform_feed, conform_messages, scan_feed
from tests.comparing import collect_sorted
from tests.datasets import make_export_rows, feed_row, message_row, make_raw_df


@pytest.fixture
def raw_feed(spark):
    return make_raw_df(spark, "feed_actions", [feed_row("2024-03-31 23:30")])


def test_schema_error_reports_missing_column(raw_feed):
    with pytest.raises(SchemaError, match="feed log lacks the column.* post_id"):
        conform_feed(raw_feed.drop("post_id"))


def test_rejects_incompatible_column_type(raw_feed):
    with pytest.raises(SchemaError, match="user_id .* is string, expected bigint"):
        conform_feed(raw_feed.withColumn("user_id", F.lit("1")))


def test_upcasts_ids_and_normalizes_timestamps_to_utc(raw_feed):
    tz_aware_time = F.lit(datetime(2024, 3, 31, 23, 30, tzinfo=UTC))
    feed_df = conform_feed(
        raw_feed.withColumns(
            {"time": tz_aware_time, "user_id": F.lit(1), "extra": F.lit(0)}
        )
    )
    assert feed_df.drop("event_date").dtypes == [
        (field.name, field.dataType.simpleString()) for field in FEED_LOG
    ]
    assert collect_sorted(feed_df, "time", "event_date") == [
        (datetime(2024, 3, 31, 23, 30), date(2024, 3, 31))
    ]


def test_loaded_at_column_is_optional(raw_feed):
    assert "loaded_at" not in conform_feed(raw_feed.drop("loaded_at")).columns


def test_reads_log_from_catalog(spark, raw_feed):
    raw_feed.createOrReplaceTempView("catalogued_feed")
    assert scan_feed(spark, "table:catalogued_feed").count() == 1


@pytest.mark.parametrize("spelling", ["reciever_id", "receiver_id"])
def test_accepts_both_spellings_of_receiver_id(spark, spelling):
    raw_df = make_raw_df(
        spark, "message_actions", [message_row("2024-03-31", receiver=9)]
    )
    assert collect_sorted(
        conform_messages(raw_df.withColumnRenamed("reciever_id", spelling)),
        "receiver_id",
    ) == [(9,)]


def parse_lines(spark, parser, lines) -> list:
    return (
        parser(make_raw_df(spark, "feed_export", make_export_rows(lines)))
        .orderBy("line_id")
        .collect()
    )


def test_feed_parser_assigns_first_matching_status(spark):
    # Both the valid and the malformed lines are synthetic test data.
    lines = {
        "2024-03-01 10:00:00\t1\t\\N\t\t-1\t255\t iOS\t\\N": "ok",
        None: "bad_shape",
        "time\tuser_id": "bad_shape",
        "time\tuser_id\tpost_id\taction\tgender\tage\tos\tsource": "header",
        "2024-02-30 10:00:00\tx\t1\tview\t1\t25\tiOS\tads": "bad_time",
        "\\N\t1\t1\tview\t1\t25\tiOS\tads": "bad_time",
        "2024-03-01 10:00:00\t1\t1\tview\t1\t\tiOS\tads": "bad_number",
        "2024-03-01 10:00:00\t1\t1\tview\t1\t2147483648\tiOS\tads": "bad_number",
    }
    valid, *invalid_rows = rows = parse_lines(spark, parse_feed_export, lines)
    assert [row.status for row in rows] == list(lines.values())
    assert (valid.post_id, valid.action, valid.gender, valid.os, valid.source) == (
        None,
        "",
        -1,
        " iOS",
        None,
    )
    assert {(row.time, row.user_id, row.os) for row in invalid_rows} == {
        (None, None, None)
    }


def test_message_parser_assigns_first_matching_status(spark):
    # Both the valid and the malformed lines are synthetic test data.
    lines = {
        '{"time":"2024-03-01 10:00:00","receiver_id":null,"reciever_id":"5","os":"i\\u041eS","more":[1]}': "ok",
        '{"time":"2024-03-01 10:00:00","receiver_id":6,"reciever_id":"x","AGE":"x"}': "ok",
        '{"time":"2024-03-01 10:00:00","user_id":1': "bad_shape",
        "[]": "bad_shape",
        "{}": "bad_time",
        '{"time":"2024-03-01 10:00:00","age":27.0}': "bad_number",
    }
    rows = parse_lines(spark, parse_message_export, lines)
    assert [row.status for row in rows] == list(lines.values())
    assert [(row.receiver_id, row.os) for row in rows[:2]] == [
        (5, "i\u041eS"),
        (6, None),
    ]
