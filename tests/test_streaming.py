"""Tests for the streaming jobs under restarts, failures and late-arriving data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from appvitals import sizing
from appvitals.queries.dataset import Dataset
from appvitals.queries.definitions import sql_definition
from appvitals.sinks.table import Table
from appvitals.sources.logs import stream_feed
from appvitals.streaming import changes
from appvitals.streaming.buckets import stream_anomaly_alerts, stream_bucket_metrics
from appvitals.streaming.daily import (
    stream_app_dau,
    stream_daily_report,
    stream_new_users,
)
from appvitals.streaming.feed import (
    stream_feed_sessions,
    stream_like_matching,
    stream_trending_posts,
)
from appvitals.streaming.messages import stream_message_dedup
from appvitals.streaming.replay import replay
from appvitals.streaming.runner import run_streams
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.datasets import to_datetime, deliver, feed_row, message_row, write_dataset
from tests.failures import stopped_after


class Inboxes:
    """Input, output and checkpoint directories for a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.deliver()

    def deliver(self, feed=(), messages=()) -> None:
        deliver(self.folder / "feed", "feed_actions", feed)
        deliver(self.folder / "messages", "message_actions", messages)

    def job(self, function, *dir_names: str):
        return partial(
            function,
            self.spark,
            **{name: str(self.folder / name) for name in (*dir_names, "checkpoint")},
        )


@pytest.fixture
def inboxes(spark, tmp_path) -> Inboxes:
    return Inboxes(spark, tmp_path)


def today_at(time_of_day: str):
    return to_datetime(f"2024-03-31 {time_of_day}")


def test_bucket_is_emitted_once_when_its_source_watermark_passes(inboxes):
    run = inboxes.job(stream_bucket_metrics, "feed", "messages", "points")
    inboxes.deliver(
        [feed_row(today_at("02:00")), feed_row(today_at("03:14:59"))],
        [message_row(today_at("02:00"))],
    )
    assert run().isEmpty()

    on_time_row = feed_row(today_at("02:14:59"), user=2, loaded_at=today_at("03:14:59"))
    late_row = feed_row(today_at("02:14:58"), user=3, loaded_at=today_at("03:14:59"))
    inboxes.deliver([on_time_row, late_row, feed_row(today_at("03:15"))])
    run()
    points = collect_sorted(run())
    assert len(points) == 6
    assert ("feed_dau", today_at("02:00"), 2.0) in points


def test_late_row_rewrites_only_its_date_partition(inboxes, tmp_path):
    run = inboxes.job(stream_daily_report, "feed", "messages", "report")
    feed_rows = [feed_row("2024-03-29 10:00"), feed_row("2024-03-30 10:00")]
    initial_messages = [message_row("2024-03-30 10:00")]
    late_messages = [
        message_row("2024-03-30 11:00", loaded_at="2024-04-20"),
        message_row("2024-03-30 12:00", 2, 1),
    ]
    inboxes.deliver(feed_rows, initial_messages)
    run()
    unaffected_partition = tmp_path / "report" / "event_date=2024-03-29"
    original_files = set(unaffected_partition.iterdir())

    inboxes.deliver(messages=late_messages)
    with stopped_after(Table, "replace_partitions"):
        run()
    full_dataset = write_dataset(
        tmp_path / "all",
        feed_actions=feed_rows,
        message_actions=initial_messages + late_messages,
    )
    assert_same_rows(
        run(), run_sql(full_dataset, sql_definition("stream_daily_report"))
    )
    assert set(unaffected_partition.iterdir()) == original_files


def test_dau_deduplicates_users_across_batches_logs_and_retries(inboxes):
    run = inboxes.job(stream_app_dau, "feed", "messages", "counts")
    inboxes.deliver([feed_row(today_at("10:00"))])
    assert collect_sorted(run()) == [(date(2024, 3, 31), 1, 1, 0)]

    inboxes.deliver(
        [feed_row(today_at("11:00"), user=2, os=None)],
        [message_row(today_at("11:00"), os="Android")],
    )
    with stopped_after(Table, "replace_partitions"):
        run()
    assert collect_sorted(run()) == [(date(2024, 3, 31), 2, 1, 1)]


def test_new_users_sharing_a_state_key_are_updated_independently(
    spark, inboxes, monkeypatch
):
    monkeypatch.setattr(changes, "_USER_SHARDS", 2)
    run = inboxes.job(stream_new_users, "feed", "messages", "counts")
    user_ids = [*range(18), 2**63 - 2, 2**63 - 1]
    inboxes.deliver([feed_row(today_at("10:00"), user_id) for user_id in user_ids])
    assert collect_sorted(run()) == [(date(2024, 3, 31), 20, 20, 0)]

    late_row = partial(feed_row, loaded_at=today_at("12:00"))
    inboxes.deliver(
        [
            late_row("2024-03-02", user_ids[-1]),
            late_row("2024-03-01", user_ids[-1]),
            late_row("2024-03-01", 0, source=None),
        ]
    )
    assert collect_sorted(run()) == [
        (date(2024, 3, 1), 2, 1, 0),
        (date(2024, 3, 31), 19, 19, 0),
    ]
    assert (
        spark.read.format("statestore")
        .load(str(inboxes.folder / "checkpoint" / "activity"))
        .count()
        == 2
    )


def test_deduplicates_redelivered_messages_and_quarantines_invalid_timestamps(
    spark, inboxes
):
    run = inboxes.job(stream_message_dedup, "messages", "unique", "quarantine")
    sent_at = "2024-03-30 10:00"
    next_day = today_at("10:00")
    inboxes.deliver(
        messages=[message_row(sent_at, age=None)] * 3 + [message_row(next_day)]
    )
    run()

    invalid_times = [None, to_datetime("2024-03-30 09:59:59"), today_at("10:00:01")]
    boundary_rows = [
        message_row(sent_at, age=None, loaded_at=next_day),
        message_row(sent_at, user=5, loaded_at=next_day),
    ]
    inboxes.deliver(
        messages=boundary_rows
        + [message_row(time, loaded_at=next_day) for time in invalid_times]
    )
    assert collect_sorted(run(), "time", "user_id") == [
        (to_datetime(sent_at), 1),
        (to_datetime(sent_at), 5),
        (next_day, 1),
    ]
    assert collect_sorted(
        spark.read.parquet(str(inboxes.folder / "quarantine")), "time"
    ) == [(time,) for time in invalid_times]


def test_like_matches_late_arriving_views(inboxes):
    run = inboxes.job(stream_like_matching, "feed", "matches")
    like = feed_row(today_at("10:10"), action="like")
    inboxes.deliver([like, like])
    assert run().isEmpty()

    view_times = ["09:59:59", "10:00", "10:00", "10:10", "10:10:01"]
    inboxes.deliver(
        [
            like,
            *(
                feed_row(today_at(time), loaded_at=today_at("10:30"))
                for time in view_times
            ),
        ]
    )
    assert collect_sorted(run(), "view_time") == [
        (today_at("10:00"),),
        (today_at("10:10"),),
    ]


def test_out_of_order_row_merges_two_sessions(inboxes):
    run = inboxes.job(stream_feed_sessions, "feed", "sessions")
    inboxes.deliver([feed_row(today_at("10:00")), feed_row(today_at("11:00"))])
    run()
    out_of_order_row = feed_row(
        today_at("10:30"), action="like", loaded_at=today_at("11:05")
    )
    inboxes.deliver([out_of_order_row, feed_row(today_at("12:30"), user=2)])
    assert run().isEmpty()

    inboxes.deliver([feed_row(today_at("12:30:01"), user=2)])
    assert collect_sorted(run()) == [(1, today_at("10:00"), today_at("11:00"), 3, 2, 1)]


def test_trending_window_write_is_idempotent_on_batch_retry(inboxes):
    run = inboxes.job(stream_trending_posts, "feed", "trending")
    inboxes.deliver(
        [
            *(feed_row(today_at("10:00"), post=post_id) for post_id in (3, 2, 2, 1)),
            feed_row(today_at("11:15")),
        ]
    )
    with stopped_after(Table, "replace_partitions", call=2):
        run(size=2)
    assert collect_sorted(run(size=2)) == [
        (today_at("10:15"), 1, 2, 2),
        (today_at("10:15"), 2, 1, 1),
    ]


def test_trending_backlog_is_split_into_batches_by_task_size(inboxes, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    for post_id in (2, 1, 2):
        inboxes.deliver([feed_row(today_at("10:00"), post=post_id)])
    run = inboxes.job(stream_trending_posts, "feed", "trending")
    assert run().isEmpty()
    assert (inboxes.folder / "checkpoint" / "trending" / "commits" / "3").exists()
    inboxes.deliver([feed_row(today_at("11:15"))])
    assert collect_sorted(run()) == [
        (today_at("10:15"), 1, 2, 2),
        (today_at("10:15"), 2, 1, 1),
    ]


def test_query_failure_stops_concurrent_queries(spark, inboxes):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("simulated stop")

    feed_df = stream_feed(spark, str(inboxes.folder / "feed"))
    writers = {
        "healthy": feed_df.writeStream.format("noop"),
        "failing": feed_df.writeStream.foreachBatch(fail_batch),
    }
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        run_streams(
            spark,
            writers,
            str(inboxes.folder / "checkpoint"),
            every=timedelta(seconds=1),
        )
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("job", "outputs", "log", "column"),
    [
        (stream_app_dau, ["feed", "messages", "counts"], "feed", "user_id"),
        (stream_feed_sessions, ["feed", "sessions"], "feed", "loaded_at"),
        (
            stream_message_dedup,
            ["messages", "unique", "quarantine"],
            "messages",
            "receiver_id",
        ),
    ],
)
def test_stream_fails_on_file_with_missing_column(
    spark, inboxes, worked_dir, job, outputs, log, column
):
    getattr(Dataset(spark, worked_dir), log)().drop(column).write.parquet(
        str(inboxes.folder / log / "broken")
    )
    with pytest.raises(
        StreamingQueryException, match=f"broken/.* lacks the column {column}"
    ):
        inboxes.job(job, *outputs)()


# Maps each job to its input logs and output tables.
BACKLOG_JOBS = {
    stream_daily_report: (["feed", "messages"], ["report"]),
    stream_anomaly_alerts: (["feed", "messages"], ["alerts", "outbox"]),
    stream_app_dau: (["feed", "messages"], ["counts"]),
    stream_new_users: (["feed", "messages"], ["counts"]),
    stream_bucket_metrics: (["feed", "messages"], ["points"]),
    stream_message_dedup: (["messages"], ["unique", "quarantine"]),
    stream_like_matching: (["feed"], ["matches"]),
    stream_trending_posts: (["feed"], ["trending"]),
    stream_feed_sessions: (["feed"], ["sessions"]),
}


@pytest.fixture(scope="module")
def backlog_runs(spark, awkward_dir, tmp_path_factory):
    """Run all jobs concurrently in separate Spark sessions on a single load of twenty files, one file per batch."""

    def run_job(job, output_dir):
        session, (logs, outputs) = spark.newSession(), BACKLOG_JOBS[job]
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 20
        )
        session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)

        def run_in_small_batches(session, **inputs):
            session.conf.set("spark.sql.adaptive.enabled", "false")
            session.conf.set("spark.sql.shuffle.partitions", 2)
            return (
                job(
                    session,
                    **inputs,
                    **{name: str(output_dir / name) for name in outputs},
                    batch_bytes=1,
                ),
                inputs,
            )

        log_dfs = {
            name: getattr(Dataset(session, awkward_dir), name)() for name in logs
        }
        result_df, inputs = replay(session, run_in_small_batches, log_dfs, loads=1)
        return result_df.toArrow(), Path(urlparse(inputs["checkpoint"]).path)

    with ThreadPoolExecutor(len(BACKLOG_JOBS)) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("backlog"))
            for job in BACKLOG_JOBS
        }


@pytest.mark.parametrize("job", BACKLOG_JOBS)
def test_twenty_batch_backlog_matches_sql_without_accumulating_snapshots(
    backlog_runs, awkward_dir, job
):
    result, checkpoint_dir = backlog_runs[job].result()
    assert_same_rows(result, run_sql(awkward_dir, sql_definition(job.__name__)))
    assert list(checkpoint_dir.glob("*/commits/19"))
    assert all(
        len(list(subdir.glob("load-*"))) <= 2 for subdir in checkpoint_dir.iterdir()
    )
