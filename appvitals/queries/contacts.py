"""Queries on the messenger's contact graph."""

from pyspark.sql import DataFrame, SparkSession

from appvitals.graph import communities, components, influence
from appvitals.plans import contacts
from appvitals.queries.dataset import Dataset


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sender-receiver edges per date, flagging first and mutual contacts."""
    return contacts.contact_edges(Dataset(spark, data_dir).messages())


def contact_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime inbound, outbound and contact counts for each messenger user."""
    return contacts.contact_degrees(Dataset(spark, data_dir).messages())


def message_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of messages answered within 24 hours, with their reply times."""
    return contacts.message_reply_times(Dataset(spark, data_dir).messages())


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph."""
    return components.contact_components(Dataset(spark, data_dir).messages())


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank and degrees in the contact graph."""
    return influence.contact_influence(Dataset(spark, data_dir).messages())


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected users in the contact graph."""
    return communities.contact_communities(Dataset(spark, data_dir).messages())
