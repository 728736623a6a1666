"""Job run time and datetime helpers.

A job reads the clock once and passes that timestamp, ``as_of``, to all of its plans. This keeps two extracts
from straddling midnight and makes past runs reproducible. All datetimes are naive and interpreted as UTC.
"""

from datetime import UTC, date, datetime, time, timedelta

MICROSECOND = timedelta(microseconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1)


def resolve_run_time(as_of: datetime | None = None) -> datetime:
    """Return ``as_of`` as a naive UTC datetime, defaulting to the current time."""
    run_time = as_of or datetime.now(UTC)
    return (
        run_time.astimezone(UTC).replace(tzinfo=None) if run_time.tzinfo else run_time
    )


def midnight(day: date) -> datetime:
    """Return the start of the day for a date or datetime."""
    return datetime.combine(day, time.min)


def bucket_start(timestamp: datetime, width: timedelta = QUARTER_HOUR) -> datetime:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket."""
    return timestamp - (timestamp - EPOCH) % width
