"""PageRank on the contact graph.

Dangling nodes (users with no outgoing edges) distribute their score uniformly. This only scales the solution,
so the iteration skips that redistribution and the scores are normalised to a mean of 1 at the end.

Plain power iteration converges slowly on closed subgraphs. After each cycle of steps, the iterates are therefore
combined to minimise the residual (reduced rank extrapolation), which roughly halves the number of steps.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.aggregates import cross_products, max_if, to_symmetric_matrix
from appvitals.functions.numbers import weighted_sum
from appvitals.graph.links import directed_edges
from appvitals.operators.skew import (
    Join,
    find_hot_keys,
    repeated_spread_join,
    salted_join,
)
from appvitals.workspace import materialized, materialize_with_aggregates, release

_STEPS_PER_RUN = 8
# Unlike power iteration, extrapolation is not guaranteed to converge, so it is only applied to the first cycles.
_MAX_EXTRAPOLATION_RUNS = 12

_SCORE_COLUMNS = [f"score_{step}" for step in range(_STEPS_PER_RUN + 1)]


def contact_influence(
    messages: DataFrame, damping: float = 0.85, accuracy: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of each user with at least one contact.

    Scores are normalised to a mean of 1 and have a relative error of at most ``accuracy``.
    """
    edges, (edge_count,) = materialize_with_aggregates(
        directed_edges(messages), F.count("*")
    )
    degrees, (user_count,) = materialize_with_aggregates(
        _compute_degrees(edges), F.count("*")
    )
    scores = degrees.select("node", F.lit(1.0).alias("score"))
    if user_count:
        hubs = find_hot_keys(edges, "node", edge_count)
        with repeated_spread_join(
            _build_transition_weights(edges, degrees, hubs),
            "node",
            hubs,
            spread_by="neighbour",
        ) as join_edges:
            scores = _solve_pagerank(
                join_edges,
                scores,
                damping,
                _residual_tolerance(user_count, damping, accuracy),
            )
    return scores.join(degrees, "node").withColumnRenamed("node", "user_id")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "neighbour", F.lit(False)).alias(
            "node", "outgoing"
        )
    )
    is_outgoing = F.col("outgoing")
    return endpoints.groupBy("node").agg(
        F.count_if(~is_outgoing).alias("in_degree"),
        F.count_if(is_outgoing).alias("out_degree"),
    )


def _build_transition_weights(
    edges: DataFrame, degrees: DataFrame, hubs: list
) -> DataFrame:
    """Compute each edge's transition probability (``share``). Zero-weight self-loops keep all users in the iteration."""
    transitions = salted_join(
        edges, degrees, "node", hubs, spread_by="neighbour"
    ).select("node", "neighbour", (1 / F.col("out_degree")).alias("share"))
    self_loops = degrees.select(
        "node", F.col("node").alias("neighbour"), F.lit(0.0).alias("share")
    )
    return materialized(transitions.unionByName(self_loops))


def _residual_tolerance(user_count: int, damping: float, accuracy: float) -> float:
    """Return the relative residual tolerance that guarantees ``accuracy``.

    The error is at most the residual times the mean length of the random walks ending at a user, and the
    final normalisation can double that error.
    """
    max_mean_walk_length = math.log(user_count, 1 / damping) + 1 / (1 - damping) + 1
    return accuracy / (2 * max_mean_walk_length)


def _solve_pagerank(
    join_edges: Join, scores: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    deltas = [
        (F.col(curr) - F.col(prev)) / F.col(_SCORE_COLUMNS[-1])
        for prev, curr in zip(_SCORE_COLUMNS, _SCORE_COLUMNS[1:])
    ]
    to_release = []
    for cycle in count():
        step_scores = _run_power_iterations(join_edges, scores, damping)
        iterates, products = materialize_with_aggregates(
            _combine_iterates([scores, *step_scores]), *cross_products(deltas)
        )
        release(*to_release, *step_scores)
        to_release = [iterates]
        weights = (
            _extrapolation_weights(to_symmetric_matrix(products))
            if cycle < _MAX_EXTRAPOLATION_RUNS
            else np.eye(_STEPS_PER_RUN)[-1]
        )
        prev_score = weighted_sum(_SCORE_COLUMNS[:-1], weights)
        next_score = weighted_sum(_SCORE_COLUMNS[1:], weights)
        score = F.greatest(next_score, F.lit(1 - damping))
        residual, mean_score = iterates.agg(
            F.max(F.abs(next_score - prev_score) / score), F.avg(score)
        ).first()
        if residual <= tolerance:
            return iterates.select("node", (score / mean_score).alias("score"))
        scores = iterates.select("node", score.alias("score"))


def _run_power_iterations(
    join_edges: Join, scores: DataFrame, damping: float
) -> list[DataFrame]:
    """Run one cycle of power iteration and return each step's materialised scores.

    Only the latest score is joined to the edges.
    """
    new_score = 1 - damping + damping * F.sum(F.col("share") * F.col("score"))
    step_scores = []
    for _ in range(_STEPS_PER_RUN):
        scores = materialized(
            join_edges(scores)
            .groupBy(F.col("neighbour").alias("node"))
            .agg(new_score.alias("score"))
        )
        step_scores.append(scores)
    return step_scores


def _combine_iterates(step_scores: list[DataFrame]) -> DataFrame:
    """Pivot the scores to one row per user and one column per step."""
    indexed_scores = (
        scores.withColumn("step", F.lit(step))
        for step, scores in enumerate(step_scores)
    )
    pivot_cols = (
        max_if(F.col("step") == step, "score").alias(name)
        for step, name in enumerate(_SCORE_COLUMNS)
    )
    return (
        reduce(DataFrame.unionByName, indexed_scores)
        .repartition("node")
        .groupBy("node")
        .agg(*pivot_cols)
    )


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the norm of the weighted sum of step deltas."""
    norms = np.sqrt(np.diag(gram_matrix))
    if norms.min() < 1e-12:
        return np.eye(len(norms))[-1]
    correlations = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    return weights / weights.sum()
