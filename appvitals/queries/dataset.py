"""Access to a directory of named Parquet tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from appvitals.operators.activity import union_activity, filter_valid_events
from appvitals.operators.periods import filter_history
from appvitals.sources.logs import scan_feed, scan_messages

# Default run time for queries, fixed so that results are reproducible.
RUN_TIME = datetime(2024, 4, 1, 11, 7)


@dataclass(frozen=True)
class Dataset:
    """Paths and readers for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    @property
    def feed_location(self) -> str:
        """The path of the feed log."""
        return self.location("feed_actions")

    @property
    def log_locations(self) -> dict[str, str]:
        """The log paths, as the ``feed`` and ``messages`` keyword arguments of a job."""
        return {
            "feed": self.feed_location,
            "messages": self.location("message_actions"),
        }

    def feed(self) -> DataFrame:
        """Read the feed log."""
        return scan_feed(self.spark, self.feed_location)

    def messages(self) -> DataFrame:
        """Read the message log."""
        return scan_messages(self.spark, self.location("message_actions"))

    def activity(self) -> DataFrame:
        """Return the union of the feed and message logs."""
        return union_activity(self.feed(), self.messages())

    def user_history(self, as_of: datetime) -> DataFrame:
        """Return events with a user ID from both logs, for all complete days before ``as_of``."""
        return filter_valid_events(filter_history(self.activity(), as_of))
