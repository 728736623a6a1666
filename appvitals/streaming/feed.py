"""Streaming feed analytics: trending posts, sessionization, and matching likes to views."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appvitals.clock import EPOCH, HOUR, QUARTER_HOUR
from appvitals.functions.columns import ColumnOrName
from appvitals.functions.events import feed_counts, is_like, is_view, is_view_or_like
from appvitals.functions.times import (
    epoch_micros,
    from_instant,
    format_interval,
    to_micros,
    shift_time,
    time_literal,
)
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.ranking import top_per_group
from appvitals.operators.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from appvitals.schemas import FEED_SESSIONS, LIKE_MATCHES, TRENDING_POSTS
from appvitals.sinks.snapshots import SnapshotTable
from appvitals.sinks.table import Table
from appvitals.sizing import max_batch_bytes
from appvitals.sources.logs import BATCH_BYTES, stream_feed
from appvitals.streaming.event_time import is_on_time, with_event_time
from appvitals.streaming.runner import run_streams
from appvitals.workspace import materialize_with_aggregates, release

LIKE_WINDOW = timedelta(minutes=10)

_SLOTS_PER_WINDOW = 8


def stream_trending_posts(
    spark: SparkSession,
    *,
    feed: str,
    trending: str,
    checkpoint: str,
    size: int = 5,
    lateness: timedelta = HOUR,
    batch_bytes: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Write the most viewed posts of each one-hour window, sliding every 15 minutes.

    All counts for a window are emitted in the same batch, so each batch can be ranked independently. Counts are
    aggregated in memory on a fixed number of state partitions, so the default batch size scales with that number.
    """
    batch_bytes = max_batch_bytes(spark) if batch_bytes is None else batch_bytes
    table = Table(
        spark,
        trending,
        TRENDING_POSTS,
        partition_by=["batch_id"],
        sort_by=["window_end", "place"],
    ).create()
    views = filter_valid_events(
        stream_feed(spark, feed, batch_bytes), "post_id"
    ).filter(is_view() & is_on_time(lateness))
    counts = (
        with_event_time(views, lateness)
        .groupBy(
            F.window(
                "event_time", format_interval(HOUR), format_interval(QUARTER_HOUR)
            ),
            "post_id",
        )
        .agg(F.count("*").alias("views"))
        .select(from_instant("window.end").alias("window_end"), "post_id", "views")
    )

    def process_batch(closed_windows: DataFrame, batch_id: int) -> None:
        top_posts = top_per_group(
            closed_windows, ["window_end"], [F.desc("views"), "post_id"], size
        )
        table.replace_partitions(top_posts.withColumn("batch_id", F.lit(batch_id)))

    run_streams(
        spark,
        {"trending": counts.writeStream.foreachBatch(process_batch)},
        checkpoint,
        every,
    )
    return table.read().drop("batch_id")


def stream_feed_sessions(
    spark: SparkSession,
    *,
    feed: str,
    sessions: str,
    checkpoint: str,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = HOUR,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Append each feed session to a table once no row within the allowed lateness can extend it.

    Watermarks are truncated to milliseconds, so open sessions are kept in a table and closed on exact timestamps.
    """
    schema = StructType(
        [*FEED_SESSIONS, LIKE_MATCHES["event_date"], LIKE_MATCHES["batch_id"]]
    )
    table = Table(
        spark, sessions, schema, partition_by=["event_date", "batch_id"]
    ).create()
    open_sessions = SnapshotTable(spark, f"{checkpoint}/open", FEED_SESSIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = build_partial_sessions(
            batch, "user_id", [F.count("*").alias("row_count"), *feed_counts()], gap
        )
        merged = merge_sessions(
            partial_sessions.unionByName(open_sessions.read(before=batch_id)),
            "user_id",
            gap,
        )
        all_sessions, (max_end_time,) = materialize_with_aggregates(
            merged, F.max("end_time")
        )
        is_closed = shift_time("end_time", gap + lateness) < time_literal(
            max_end_time or EPOCH
        )
        table.replace_partitions(
            _add_partition_columns(
                all_sessions.filter(is_closed), "start_time", batch_id
            )
        )
        open_sessions.write(batch_id, all_sessions.filter(~is_closed))
        release(all_sessions)

    events = filter_valid_events(stream_feed(spark, feed, batch_bytes)).filter(
        is_on_time(lateness)
    )
    projected = events.select("user_id", "time", "action")
    run_streams(
        spark,
        {"sessions": projected.writeStream.foreachBatch(process_batch)},
        checkpoint,
        every,
    )
    return table.read().select(*FEED_SESSIONS.names)


def stream_like_matching(
    spark: SparkSession,
    *,
    feed: str,
    matches: str,
    checkpoint: str,
    within: timedelta = LIKE_WINDOW,
    lateness: timedelta = HOUR,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Append each pair of a view and a like at most ``within`` after it, regardless of arrival order.

    Deduplicated events from the last ``lateness + within`` are retained between batches in a snapshot table. Only
    pairs with at least one event new to the batch are written, so earlier matches are never read back.
    """
    table = Table(
        spark, matches, LIKE_MATCHES, partition_by=["event_date", "batch_id"]
    ).create()
    event_key = ("user_id", "post_id", "time", "action")
    on_time_events = filter_valid_events(
        stream_feed(spark, feed, batch_bytes), "post_id"
    ).filter(is_on_time(lateness))
    events = on_time_events.filter(is_view_or_like()).select(
        *event_key, F.lit(True).alias("is_new")
    )
    recent_events = SnapshotTable(spark, f"{checkpoint}/recent", events.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous = recent_events.read(before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        if max_time := previous.agg(F.max("time")).first()[0]:
            previous = previous.filter(
                shift_time("time", lateness + within) >= time_literal(max_time)
            )
        recent_events.write(
            batch_id,
            batch.unionByName(previous)
            .groupBy(*event_key)
            .agg(F.bool_and("is_new").alias("is_new")),
        )
        table.replace_partitions(
            _add_partition_columns(
                _join_likes_to_views(recent_events.read(), within),
                "like_time",
                batch_id,
            )
        )

    run_streams(
        spark,
        {"matches": events.writeStream.foreachBatch(process_batch)},
        checkpoint,
        every,
    )
    return table.read().drop("event_date", "batch_id")


def _join_likes_to_views(events: DataFrame, within: timedelta) -> DataFrame:
    """Range-join likes to views. A short time slot in the join key spreads out even a single hot user-post pair."""

    def time_slot(time_col: ColumnOrName) -> Column:
        return F.floor(
            epoch_micros(time_col) / max(1, to_micros(within) // _SLOTS_PER_WINDOW)
        )

    def select_action(name: str, condition: Column) -> DataFrame:
        return (
            events.filter(condition)
            .drop("action")
            .withColumnsRenamed({"time": f"{name}_time", "is_new": f"new_{name}"})
        )

    window_start = shift_time("like_time", -within)
    views = select_action("view", is_view()).withColumn("slot", time_slot("view_time"))
    likes = select_action("like", is_like()).withColumn(
        "slot", F.explode(F.sequence(time_slot(window_start), time_slot("like_time")))
    )
    pairs = views.join(likes, ["user_id", "post_id", "slot"]).filter(
        F.col("new_view") | F.col("new_like")
    )
    return pairs.filter(F.col("view_time").between(window_start, F.col("like_time")))


def _add_partition_columns(df: DataFrame, time_col: str, batch_id: int) -> DataFrame:
    """Add the partition columns. A retried batch overwrites its own partitions, so writes are idempotent."""
    return df.withColumns(
        {"event_date": F.to_date(time_col), "batch_id": F.lit(batch_id)}
    )
