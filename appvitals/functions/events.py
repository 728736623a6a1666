"""Event log constants, predicates and counts. Matching is exact: case and whitespace are significant."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected values of the action, os and source columns.
VIEW, LIKE = "view", "like"
IOS, ANDROID = "iOS", "Android"
ADS, ORGANIC = "ads", "organic"

# Values of the service column, which identifies a row's source log.
FEED, MESSAGE = "feed", "message"


def has_user() -> Column:
    """Check whether ``user_id`` is not null."""
    return F.isnotnull("user_id")


def is_view() -> Column:
    """Check whether the event is a post view."""
    return F.col("action") == VIEW


def is_like() -> Column:
    """Check whether the event is a post like."""
    return F.col("action") == LIKE


def is_view_or_like() -> Column:
    """Check whether the event is a view or a like, the two actions counted in metrics."""
    return F.col("action").isin(VIEW, LIKE)


def is_message() -> Column:
    """Check whether an event in the combined logs comes from the messenger."""
    return F.col("service") == MESSAGE


def feed_counts(condition: Column | None = None) -> list[Column]:
    """Return the ``views`` and ``likes`` count aggregates, optionally filtered by ``condition``."""
    predicates = {"views": is_view(), "likes": is_like()}
    return [
        F.count_if(pred if condition is None else pred & condition).alias(name)
        for name, pred in predicates.items()
    ]


def activity_counts(condition: Column | None = None) -> list[Column]:
    """Return the ``views``, ``likes`` and ``messages`` count aggregates for the combined logs."""
    message_filter = is_message() if condition is None else is_message() & condition
    return [*feed_counts(condition), F.count_if(message_filter).alias("messages")]
