"""The contact graph as a ``(node, neighbour)`` edge list, ignoring timestamps, duplicate edges and self-loops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def directed_edges(messages: DataFrame) -> DataFrame:
    """Return one edge per distinct sender-receiver pair, excluding self-loops."""
    return _sender_receiver_pairs(messages).distinct()


def undirected_edges(messages: DataFrame) -> DataFrame:
    """Return edges in both directions for each pair of users where either one messaged the other."""
    return symmetrize_edges(_sender_receiver_pairs(messages))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of each edge and deduplicate."""
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    return edges.select(both_directions.alias("node", "neighbour")).distinct()


def participant_nodes(messages: DataFrame) -> DataFrame:
    """Return the distinct users who sent or received a message, in a ``node`` column."""
    return (
        messages.select(F.explode(F.array("user_id", "receiver_id")).alias("node"))
        .dropna()
        .distinct()
    )


def _sender_receiver_pairs(messages: DataFrame) -> DataFrame:
    pairs = messages.select(
        F.col("user_id").alias("node"), F.col("receiver_id").alias("neighbour")
    )
    return pairs.filter(F.col("node") != F.col("neighbour"))
