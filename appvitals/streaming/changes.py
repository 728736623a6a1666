"""Streams of deltas to the daily counts, for jobs that must count a row no matter how late it arrives.

Previously seen values are held in keyed state, so a batch looks up only its own keys and never scans earlier ones.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from appvitals.functions.aggregates import sum_if
from appvitals.functions.events import (
    ADS,
    ANDROID,
    IOS,
    ORGANIC,
    has_user,
    is_like,
    is_view,
)
from appvitals.functions.times import format_interval
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.segments import dimension_slices
from appvitals.schemas import (
    APP_DAU,
    DIMENSIONS,
    MESSAGE_MEASURES,
    NEW_USERS,
    REPORT_MEASURES,
)
from appvitals.shipping import ship_package

# How long per-batch counters stay in state. The clock may move backwards by up to this much between batches.
_BATCH_COUNTER_TTL = timedelta(minutes=10)
_SOURCE_MEASURES = {ADS: "new_users_ads", ORGANIC: "new_users_org"}
# Each state key costs a Python call, so users are hashed into shards. Changing this number invalidates checkpoints.
_USER_SHARDS = 8192


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, with a map-side deduplication pass before the shuffle."""
    return _deduplicate_locally(stream).dropDuplicates()


def active_user_changes(activity: DataFrame) -> DataFrame:
    """Emit a +1 delta the first time a user is seen for each date and active-user measure."""
    os_measure = F.when(F.col("os") == IOS, "dau_ios").when(
        F.col("os") == ANDROID, "dau_drd"
    )
    measures = F.explode(F.array_compact(F.array(F.lit("dau_total"), os_measure)))
    deduped = deduplicate_stream(
        filter_valid_events(activity).select(
            "event_date", "user_id", measures.alias("measure")
        )
    )
    return deduped.select("event_date", *_pivot_measures(APP_DAU.names[1:], F.lit(1)))


def new_user_changes(activity: DataFrame) -> DataFrame:
    """Emit deltas to the new-user counts, with retractions when a late row moves a user to an earlier date."""
    user_days = filter_valid_events(activity).select(
        "user_id", "source", F.unix_date("event_date").alias("day")
    )
    deltas = (
        _deduplicate_locally(user_days)
        .withColumn("shard", F.pmod(F.xxhash64("user_id"), _USER_SHARDS))
        .groupBy("shard")
        .applyInPandasWithState(
            _update_first_seen_state,
            "day int, measure string, change int",
            "users array<bigint>, sources array<string>, days array<int>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    event_date = F.date_from_unix_date("day").alias("event_date")
    return deltas.select(
        event_date, *_pivot_measures(NEW_USERS.names[1:], F.col("change"))
    )


def report_updates(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the update stream for :func:`report_changes`: feed rows, plus two aggregates per affected messenger user.

    One aggregate covers the user's whole day. The other is also keyed by ``batch_time``, so it covers only this batch.
    Each holds the four counters and ``profiles``, the dimension combinations the user first sent from in that period.
    """
    messages = messages.where(F.isnotnull("event_date"))
    contact = F.struct("receiver_id", *(F.lit(None).alias(name) for name in DIMENSIONS))
    is_edge = F.col("kind") == 0
    profile = F.struct(F.lit(None).alias("receiver_id"), *DIMENSIONS)
    facts = messages.select(
        "event_date",
        "user_id",
        F.posexplode(F.array(contact, profile)).alias("kind", "fact"),
    )
    new_facts = deduplicate_stream(
        facts.select("event_date", "user_id", "kind", "fact.*")
    ).select(
        "event_date",
        "user_id",
        "receiver_id",
        (is_edge & has_user() & F.isnotnull("receiver_id")).cast("int").alias("users"),
        F.when(~is_edge, F.struct(*DIMENSIONS)).alias("profile"),
    )
    sent = messages.select(
        "event_date", "user_id", "receiver_id", F.lit(1).alias("messages")
    )
    participants = new_facts.unionByName(sent, allowMissingColumns=True).select(
        "*", F.posexplode(F.array("user_id", "receiver_id")).alias("end", "holder")
    )

    is_sender = F.col("end") == 0
    has_id = F.isnotnull("holder")
    user_counts = (
        participants.where(is_sender | has_id)
        .withColumn(
            "batch_time", F.explode(F.array(F.lit(None), F.current_timestamp()))
        )
        .withWatermark("batch_time", format_interval(_BATCH_COUNTER_TTL))
        .groupBy("event_date", "holder", "batch_time")
        .agg(
            *(
                sum_if(~is_sender, name).alias(f"{name}_received")
                for name in ("messages", "users")
            ),
            *(
                sum_if(is_sender & has_id, name).alias(f"{name}_sent")
                for name in ("messages", "users")
            ),
            F.collect_list(F.when(is_sender, F.col("profile"))).alias("profiles"),
        )
    )
    actions = feed.where(F.isnotnull("event_date")).select(
        "event_date",
        *DIMENSIONS,
        is_view().cast("int").alias("views"),
        is_like().cast("int").alias("likes"),
    )
    return user_counts.unionByName(actions, allowMissingColumns=True)


def report_changes(updates: DataFrame) -> DataFrame:
    """Compute the deltas to the dimension report from one batch of :func:`report_updates`.

    Every profile of a user receives the batch's increment. A new profile also receives the user's prior daily total.
    """
    is_daily_total = F.isnull("batch_time")
    user_day_window = Window.partitionBy("event_date", "holder")

    def compute_delta(name: str) -> Column:
        total, added = (
            sum_if(scope, name).over(user_day_window)
            for scope in (is_daily_total, ~is_daily_total)
        )
        return F.when(is_daily_total, added).otherwise(total - added).alias(name)

    deltas = updates.where(F.isnotnull("profiles")).select(
        "event_date", "profiles", *map(compute_delta, MESSAGE_MEASURES)
    )
    senders = deltas.select("event_date", F.inline("profiles"), *MESSAGE_MEASURES)
    facts = updates.where(F.isnull("profiles")).unionByName(
        senders, allowMissingColumns=True
    )
    return dimension_slices(facts, DIMENSIONS, REPORT_MEASURES)


def _pivot_measures(measures: Iterable[str], delta: Column) -> list[Column]:
    return [
        F.when(F.col("measure") == name, delta).otherwise(0).alias(name)
        for name in measures
    ]


def _deduplicate_locally(stream: DataFrame) -> DataFrame:
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    ship_package(stream.sparkSession)
    return stream.mapInArrow(deduplicate_batches, stream.schema)


def _update_first_seen_state(
    _shard: tuple, sightings: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the first-seen day per user and source for one shard, and yield the resulting count deltas."""
    first_days, previous_keys = defaultdict(dict), {}
    for user, source, day in zip(*state.get) if state.exists else ():
        first_days[user][source] = day
    for pdf in sightings:
        for user, source, day in zip(
            *(pdf[name].tolist() for name in ("user_id", "source", "day"))
        ):
            if day < first_days[user].get(source, math.inf):
                if user not in previous_keys:
                    previous_keys[user] = _new_user_count_keys(first_days[user])
                first_days[user][source] = day
    if previous_keys:
        entries = [
            (user, source, day)
            for user, days in first_days.items()
            for source, day in days.items()
        ]
        state.update(tuple(map(list, zip(*entries))))
        deltas = Counter(
            key
            for user in previous_keys
            for key in _new_user_count_keys(first_days[user])
        )
        deltas.subtract(key for keys in previous_keys.values() for key in keys)
        yield pd.DataFrame(
            [(*key, delta) for key, delta in deltas.items()],
            columns=["day", "measure", "change"],
        )


def _new_user_count_keys(first_days: dict[str | None, int]) -> set[tuple[int, str]]:
    by_source = {
        (day, _SOURCE_MEASURES[source])
        for source, day in first_days.items()
        if source in _SOURCE_MEASURES
    }
    return by_source | {(day, "new_users") for day in first_days.values()}
