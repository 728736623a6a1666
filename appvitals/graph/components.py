"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects its minimum-hash neighbour (``favourite``) and merges into either that
node or that node's own minimum-hash neighbour, whichever has the lower hash. This removes a constant fraction
of the nodes regardless of topology: a star contracts in one iteration, a long chain in logarithmically many,
and each iteration runs on a smaller graph than the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.graph.groups import assign_group_ids
from appvitals.graph.links import symmetrize_edges, participant_nodes, undirected_edges
from appvitals.operators.skew import find_hot_keys, salted_join
from appvitals.workspace import materialized, materialize_with_aggregates, release


def contact_components(messages: DataFrame) -> DataFrame:
    """Return each messenger user's component id (the smallest reachable user id) and component size."""
    edges, (edge_count,) = materialize_with_aggregates(
        undirected_edges(messages), F.count("*")
    )
    max_component_size = edge_count + 1
    levels = []
    while edge_count:
        hubs = find_hot_keys(edges, "node", edge_count)
        parents = materialized(_choose_parents(edges, hubs, seed=len(levels)))
        hot_parents = find_hot_keys(parents, "parent", edge_count)
        contracted, (edge_count,) = materialize_with_aggregates(
            _contract_edges(edges, parents, hubs), F.count("*")
        )
        release(edges)
        edges = contracted
        levels.append((parents, hot_parents))

    # Propagate labels from parent to child through the levels in reverse, starting from the smallest table.
    labels = edges.select("node", F.col("node").alias("label"))
    users = participant_nodes(messages).withColumn("parent", F.col("node"))
    for parents, hot_parents in [*reversed(levels), (users, [])]:
        parent_labels = labels.withColumnRenamed("node", "parent")
        joined = salted_join(
            parents, parent_labels, "parent", hot_parents, spread_by="node", how="left"
        )
        labels = joined.select("node", F.coalesce("label", "parent").alias("label"))
    return assign_group_ids(materialized(labels), "component", max_component_size)


def _choose_parents(edges: DataFrame, hubs: list, seed: int) -> DataFrame:
    def seeded_hash(col_name: str) -> Column:
        return F.xxhash64(F.lit(seed), col_name)

    first_hop = edges.groupBy("node").agg(
        F.min_by("neighbour", seeded_hash("neighbour")).alias("favourite")
    )
    second_hop = first_hop.select(
        F.col("node").alias("favourite"), F.col("favourite").alias("second")
    )
    parent = F.when(
        seeded_hash("second") < seeded_hash("favourite"), F.col("second")
    ).otherwise(F.col("favourite"))
    return salted_join(
        first_hop, second_hop, "favourite", hubs, spread_by="node"
    ).select("node", parent.alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame, hubs: list) -> DataFrame:
    """Return the edges between parent nodes. Each pass maps one endpoint to its parent and reverses the edge."""
    edges = edges.filter(F.col("node") < F.col("neighbour"))
    for _ in range(2):
        edges = salted_join(edges, parents, "node", hubs, spread_by="neighbour").select(
            F.col("neighbour").alias("node"), F.col("parent").alias("neighbour")
        )
    return symmetrize_edges(edges.filter(F.col("node") != F.col("neighbour")))
