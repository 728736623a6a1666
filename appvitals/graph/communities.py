"""Community detection on the contact graph using the Louvain method (Blondel et al., 2008).

Each node starts in the community of its highest-degree contact, then repeatedly moves to the neighbouring community
with the largest modularity gain. Once local moves converge, each community is contracted into one node of a smaller
graph and the process repeats. Unlike plain label propagation, the gain penalises community size, so a hub cannot pull
the whole graph into one community. Labels only propagate along edges, so a community never spans two components.

A graph is stored as its edges in both directions plus a self-loop for every node. Each row has a ``weight``, measured
in edge endpoints, and the ``degree`` of its node.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.aggregates import max_if, sum_if
from appvitals.graph.groups import assign_group_ids
from appvitals.graph.links import undirected_edges
from appvitals.operators.skew import find_hot_keys, salted_join
from appvitals.session import session_settings
from appvitals.workspace import materialized, materialize_with_aggregates, release

# Fraction of nodes updated per iteration, halved whenever an iteration gains too little modularity.
# Updating all nodes at once would make neighbours swap communities forever.
_NODE_UPDATE_FRACTION = 0.8
# Node and community tables compress so well that Spark would broadcast them through the driver in every iteration.
_DISABLE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def contact_communities(messages: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Return the community and degree of each user with at least one contact.

    Stops when moving neither users nor whole communities can raise modularity by ``min_gain`` in one iteration.
    """
    edges, (total_degree,) = materialize_with_aggregates(
        undirected_edges(messages).withColumn("weight", F.lit(1)), F.count("*")
    )
    with session_settings(messages.sparkSession, _DISABLE_BROADCAST_CONF):
        user_labels = _detect_communities(edges, total_degree, min_gain)
    return assign_group_ids(
        user_labels.select("node", "label", "degree"), "community", total_degree
    )


def _detect_communities(
    edges: DataFrame, total_degree: int, min_gain: float
) -> DataFrame:
    graph = _Graph.of(edges, total_degree, total_degree)
    user_labels = node_labels = graph.settle(_init_labels_from_hubs(graph), min_gain)[0]
    while True:
        graph = graph.contracted(node_labels)
        node_labels, improved = graph.settle(graph.singletons(), min_gain)
        if not improved:
            return user_labels
        label_mapping = node_labels.select(
            F.col("node").alias("label"), F.col("label").alias("merged")
        )
        joined = salted_join(
            user_labels,
            label_mapping,
            "label",
            find_hot_keys(user_labels, "label", total_degree),
            spread_by="node",
        )
        user_labels = materialized(
            joined.select("node", F.col("merged").alias("label"), "degree")
        )


@dataclass(frozen=True)
class _Graph:
    contacts: DataFrame
    size: int
    link_ends: int
    hubs: list

    @classmethod
    def of(cls, edges: DataFrame, edge_count: int, total_degree: int) -> "_Graph":
        hubs = find_hot_keys(edges, "node", edge_count)
        degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
        self_loops = degrees.withColumns(
            {"neighbour": F.col("node"), "weight": F.lit(0)}
        )
        adjacency = materialized(
            salted_join(
                edges, degrees, "node", hubs, spread_by="neighbour"
            ).unionByName(self_loops)
        )
        release(edges)
        return cls(adjacency, edge_count, total_degree, hubs)

    def singletons(self) -> DataFrame:
        return self.contacts.filter(F.col("weight") == 0).select(
            "node", "degree", F.col("node").alias("label")
        )

    def contracted(self, labels: DataFrame) -> "_Graph":
        """Contract each community into a single node. Each pass relabels one endpoint and reverses the edges."""
        edges = self.contacts.filter(F.col("weight") > 0)
        for _ in range(2):
            edges = salted_join(
                edges, labels.select("node", "label"), "node", self.hubs, "neighbour"
            ).select(
                F.col("neighbour").alias("node"),
                F.col("label").alias("neighbour"),
                "weight",
            )
        merged_edges = edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
        edges, (edge_count,) = materialize_with_aggregates(merged_edges, F.count("*"))
        release(self.contacts)
        return self.of(edges, edge_count, self.link_ends)

    def settle(self, labels: DataFrame, min_gain: float) -> tuple[DataFrame, bool]:
        """Run local moves until the expected gain is below ``min_gain``.

        Returns the best labels and whether modularity improved.
        """
        best, (modularity, potential_gain) = self._assess(labels)
        update_fraction = _NODE_UPDATE_FRACTION
        improved = False
        for seed in count():
            if not potential_gain or update_fraction * potential_gain < min_gain:
                return best, improved
            is_sampled = (
                F.pmod(F.xxhash64(F.lit(seed), "node"), 2**20) < update_fraction * 2**20
            )
            new_label = F.when(is_sampled, F.col("favourite")).otherwise(F.col("label"))
            candidate, (new_modularity, new_potential_gain) = self._assess(
                best.withColumn("label", new_label)
            )
            if new_modularity - modularity < min_gain / 2:
                update_fraction /= 2
            if new_modularity > modularity + 1e-12:
                best, candidate, modularity, potential_gain, improved = (
                    candidate,
                    best,
                    new_modularity,
                    new_potential_gain,
                    True,
                )
            release(candidate)

    def _assess(self, labels: DataFrame) -> tuple[DataFrame, tuple]:
        """Find each node's best community (``favourite``).

        Returns the labelled nodes and a tuple of the current modularity and the summed gain of each node moving alone.
        """
        volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
        neighbour_labels = salted_join(
            labels, volumes, "label", find_hot_keys(labels, "label", self.size), "node"
        ).select(F.col("node").alias("neighbour"), "label", "volume")
        is_self_loop = F.col("node") == F.col("neighbour")
        candidates = (
            salted_join(
                self.contacts,
                neighbour_labels,
                "neighbour",
                self.hubs,
                spread_by="node",
            )
            .groupBy("node", "degree", "label", "volume")
            .agg(
                sum_if(~is_self_loop, "weight").alias("links"),
                F.sum("weight").alias("inside"),
                F.bool_or(is_self_loop).alias("is_own"),
            )
        )
        is_own = F.col("is_own")
        degree = F.col("degree")
        volume = F.col("volume")
        # Exclude the node's own degree from the volume of its current community.
        move_score = F.col("links") - degree / self.link_ends * (
            volume - F.when(is_own, degree).otherwise(0)
        )
        best_moves = candidates.groupBy("node", "degree").agg(
            max_if(is_own, "label").alias("label"),
            F.max(F.struct(move_score, is_own, "label"))["label"].alias("favourite"),
            max_if(is_own, F.col("inside") - degree / self.link_ends * volume).alias(
                "fit"
            ),
            (2 * (F.max(move_score) - max_if(is_own, move_score))).alias("gain"),
        )
        return materialize_with_aggregates(
            best_moves, F.sum("fit") / self.link_ends, F.sum("gain") / self.link_ends
        )


def _init_labels_from_hubs(graph: _Graph) -> DataFrame:
    """Label each node with the highest-degree node among itself and its neighbours.

    Nodes whose degree exceeds the square root of the total degree get the lowest priority, so they seed no community.
    """
    priority = F.when(
        F.col("degree") <= math.sqrt(graph.link_ends), F.col("degree")
    ).otherwise(0)
    initial_labels = graph.contacts.groupBy("neighbour").agg(
        F.max(F.struct(priority, "node"))["node"].alias("label"),
        F.sum("weight").alias("degree"),
    )
    return initial_labels.withColumnRenamed("neighbour", "node")
