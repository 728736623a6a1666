"""Exactly-once delivery of messages from an at-least-once transport."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from appvitals.clock import DAY
from appvitals.schemas import MESSAGE_EVENT, MESSAGE_LOG
from appvitals.sources.logs import BATCH_BYTES, stream_messages
from appvitals.streaming.event_time import (
    WATERMARK_STEP,
    deduplicate_events,
    is_on_time,
    with_event_time,
)
from appvitals.streaming.runner import (
    append_to_folder,
    read_committed_output,
    run_streams,
)


def stream_message_dedup(
    spark: SparkSession,
    *,
    messages: str,
    unique: str,
    quarantine: str,
    checkpoint: str,
    lateness: timedelta = DAY,
    batch_bytes: int = BATCH_BYTES,
    every: timedelta | None = None,
) -> DataFrame:
    """Append deduplicated messages to a table, and quarantine rows with a missing, future or stale event time.

    A message stays in state only for as long as a duplicate of it could still be accepted.
    """
    log = stream_messages(spark, messages, batch_bytes)
    on_time = is_on_time(lateness)
    watermarked = with_event_time(log.filter(on_time), lateness + WATERMARK_STEP)
    deduped = deduplicate_events(watermarked, MESSAGE_EVENT.names).select(
        *MESSAGE_EVENT.names
    )
    writers = {
        "unique": append_to_folder(deduped, unique),
        "quarantine": append_to_folder(
            log.filter(~on_time).select(*MESSAGE_LOG.names), quarantine
        ),
    }
    run_streams(spark, writers, checkpoint, every)
    return read_committed_output(deduped, unique)
