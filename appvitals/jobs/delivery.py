"""Jobs that send outbox notices and record successful deliveries in a ledger."""

import logging
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from appvitals.clock import resolve_run_time
from appvitals.functions.times import time_literal
from appvitals.plans.delivery import (
    label_chart_points,
    pending_notices,
    attach_chart_points,
)
from appvitals.schemas import DELIVERY_LEDGER, OUTBOX
from appvitals.sinks.outbox import DEFAULT_CHANNEL, NOTICE_KEY, open_charts, open_outbox
from appvitals.sinks.table import Table, filter_new_rows
from appvitals.sources.tables import read_metric_registry, read_table
from appvitals.workspace import checkpointed

_log = logging.getLogger(__name__)


class Sender(Protocol):
    """Callable that posts a notice to a chat. Implementations manage their own endpoint and credentials."""

    def __call__(self, notice: Row) -> bool:
        """Send an outbox row with its ``points``. Return False or raise ``OSError`` to leave it pending for retry."""


def deliver_outbox(
    spark: SparkSession,
    *,
    outbox: str,
    charts: str,
    ledger: str,
    sender: Sender,
    channel: str = DEFAULT_CHANNEL,
    registry: str | None = None,
) -> DataFrame:
    """Send a channel's pending notices, oldest first, and return those that are still pending.

    Each notice is recorded in the ledger as soon as the sender accepts it and is never resent after that. A failed
    notice stays pending and does not block the others. Delivery is at-least-once: a duplicate only occurs if the job
    stops between the send and the ledger write. Senders that must avoid this can use the notice's first four columns
    as an idempotency key. The outbox is never modified.
    """
    notices = open_outbox(spark, outbox).read().filter(F.col("channel") == channel)
    ledger_table = _open_ledger(spark, ledger)
    pending = checkpointed(pending_notices(notices, ledger_table.read()))
    chart_points = (
        open_charts(spark, charts).read().join(pending, "period_start", "left_semi")
    )
    payloads = attach_chart_points(
        pending, label_chart_points(chart_points, read_metric_registry(spark, registry))
    )
    for notice in payloads.orderBy(
        "period_start", "kind", "item_key"
    ).toLocalIterator():
        if _try_send(sender, notice):
            ledger_entry = spark.range(1).select(
                time_literal(notice.period_start).alias("period_start"),
                F.lit(notice.item_key).alias("item_key"),
                time_literal(resolve_run_time()).alias("recorded_at"),
            )
            ledger_table.append_to_partition(
                ledger_entry, channel=channel, kind=notice.kind
            )
    return pending_notices(notices, ledger_table.read())


def mark_delivered(spark: SparkSession, *, sent: str, ledger: str) -> DataFrame:
    """Backfill the ledger with notices sent before it existed, so they are not resent. Returns the ledger."""
    ledger_table = _open_ledger(spark, ledger)
    new_entries = filter_new_rows(
        ledger_table.read(),
        read_table(spark, sent, OUTBOX).select(*NOTICE_KEY).distinct(),
        NOTICE_KEY,
    )
    ledger_table.append(
        new_entries.withColumn("recorded_at", time_literal(resolve_run_time()))
    )
    return ledger_table.read()


def _open_ledger(spark: SparkSession, location: str) -> Table:
    return Table(
        spark, location, DELIVERY_LEDGER, partition_by=["channel", "kind"]
    ).create()


def _try_send(sender: Sender, notice: Row) -> bool:
    try:
        return sender(notice)
    except OSError as error:
        _log.warning(
            "could not send the %s of %s: %s", notice.kind, notice.period_start, error
        )
        return False
