import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from appvitals.llm.components import (
    MEMBERSHIP_SCHEMA,
    union_edges,
    assign_component_ids,
)
from appvitals.llm.tasks import map_sorted_groups
from appvitals.session import session_settings
from tests.comparing import collect_sorted
from tests.llm.corpus import reference_components


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_edges_finds_smallest_reachable_index(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(union_edges(np.arange(30), left, right))
    ) == reference_components(range(30), edges)


def test_finds_components_of_chain_star_and_sparse_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("appvitals.operators.skew.HOT_ROWS", 150)
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(120)] + [(n, 400) for n in range(200, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    memberships_df = spark.createDataFrame(
        [(node, max(edge)) for edge in edges for node in edge], MEMBERSHIP_SCHEMA
    )
    nodes_df = spark.range(720).selectExpr("id AS node", "id AS first_id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(
            collect_sorted(
                assign_component_ids(nodes_df, memberships_df), "node", "component_id"
            )
        )
    assert actual == reference_components(range(720), edges)


def test_sorted_groups_are_never_split_between_chunks(spark):
    df = spark.range(1000).selectExpr("id % 37 AS key")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        group_sizes_df = map_sorted_groups(
            df,
            ["key"],
            lambda keys: np.unique_counts(keys),
            "key long, n long",
            chunk_rows=15,
        )
        assert collect_sorted(group_sizes_df) == collect_sorted(
            df.groupBy("key").count()
        )
