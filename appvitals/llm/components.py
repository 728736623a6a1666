"""Distributed connected components, built from the local components that each task has already computed.

Tasks never emit the edges they find. They merge them locally and emit *memberships*: each connected ``node`` with the
``label`` of its local component, which is one of that component's nodes. Local components that share a node are
connected, so grouping memberships by node yields edges between labels. This is the same problem on a contracted
graph. Labels are chosen with a new hash seed at each level, so even a path graph shrinks by a constant fraction, and
a node has at most one membership per task regardless of component size.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.hashing import mix64
from appvitals.llm.tasks import group_start_mask, map_sorted_groups
from appvitals.operators.skew import find_hot_keys, salted_join
from appvitals.workspace import materialize_with_aggregates

MEMBERSHIP_SCHEMA = "node bigint, label bigint"


def assign_component_ids(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest reachable id, to ``nodes`` (a unique ``node`` and its ``first_id``)."""
    labeled_df, (row_count,) = materialize_with_aggregates(
        _resolve_labels(memberships).join(nodes.select("node", "first_id"), "node"),
        F.count("*"),
    )
    component_ids_df = labeled_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    assigned_df = salted_join(
        labeled_df,
        component_ids_df,
        "label",
        find_hot_keys(labeled_df, "label", row_count),
        spread_by="node",
    )
    return nodes.join(
        assigned_df.select("node", "component_id"), "node", "left"
    ).withColumn("component_id", F.coalesce("component_id", "first_id"))


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply edges with a vectorized union-find. ``roots`` maps each index to the smallest index in its component."""
    while True:
        left, right = roots[left], roots[right]
        needs_union = left != right
        if not needs_union.any():
            return roots
        left = left[needs_union]
        right = right[needs_union]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def memberships_from_roots(
    nodes: np.ndarray, roots: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of non-singleton components, each labeled with its component's minimum-hash node."""
    is_connected = np.bincount(roots)[roots] > 1
    nodes = nodes[is_connected]
    roots = roots[is_connected]
    order = np.lexsort((mix64(nodes, seed), roots))
    nodes = nodes[order]
    is_group_start = group_start_mask(roots[order])
    return nodes, nodes[is_group_start][np.cumsum(is_group_start) - 1]


def _resolve_labels(memberships: DataFrame) -> DataFrame:
    levels, unresolved_count = [], True
    while unresolved_count:
        contract = partial(_contract_memberships, seed=len(levels) + 1)
        level_df, (row_count, unresolved_count) = materialize_with_aggregates(
            map_sorted_groups(
                memberships, ["node"], contract, f"{MEMBERSHIP_SCHEMA}, settled boolean"
            ),
            F.count("*"),
            F.count_if(~F.col("settled")),
        )
        levels.append((level_df.filter("settled").drop("settled"), row_count))
        memberships = level_df.filter(~F.col("settled")).drop("settled")

    labels, _ = levels.pop()
    for resolved_df, row_count in reversed(levels):
        label_mapping_df = labels.toDF("label", "final")
        joined_df = salted_join(
            resolved_df,
            label_mapping_df,
            "label",
            find_hot_keys(resolved_df, "label", row_count),
            "node",
            how="left",
        )
        labels = joined_df.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _contract_memberships(
    nodes: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, ...]:
    """Return one resolved label per node, followed by the next-level memberships of labels that share a node."""
    is_group_start = group_start_mask(nodes)
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    repeat_indices = np.flatnonzero(~is_group_start)
    roots = union_edges(
        np.arange(len(unique_labels)),
        label_indices[repeat_indices - 1],
        label_indices[repeat_indices],
    )
    next_nodes, next_labels = memberships_from_roots(unique_labels, roots, seed)
    is_resolved = (
        np.arange(is_group_start.sum() + len(next_nodes)) < is_group_start.sum()
    )
    return (
        np.concatenate([nodes[is_group_start], next_nodes]),
        np.concatenate([labels[is_group_start], next_labels]),
        is_resolved,
    )
