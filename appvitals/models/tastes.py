"""User and post embeddings from a correspondence analysis of likes, placing users near the posts they like.

A user's embedding is the mean of their liked posts, and a post's is the mean of the users who liked it. Alternating
these updates, and whitening the post factors in between, converges to the directions in which preferences vary most.
Both updates are plain sums over salted joins, so hot keys affect how the work is distributed but not the result.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.aggregates import cross_products, to_symmetric_matrix
from appvitals.functions.numbers import weighted_sum
from appvitals.operators.skew import Join, repeated_spread_join
from appvitals.workspace import materialized, materialize_with_aggregates, release

# Number of pseudo-likes used to shrink each mean towards zero, so that a few noisy likes cannot define a factor.
_PRIOR_LIKES = 5


def taste_space(
    likes: DataFrame, axes: list[str], hot: dict[str, list], tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return user and post embeddings, each with a ``likes`` count and one factor column per name in ``axes``.

    One plus the dot product of a user and a post embedding estimates the lift: how many times more likely than average
    that user is to like that post. Iteration stops when the relative gain in factor strength is at most ``tolerance``.
    """
    pairs = likes.select("user_id", "post_id")
    with (
        repeated_spread_join(
            pairs, "user_id", hot["user_id"], spread_by="post_id"
        ) as join_on_user,
        repeated_spread_join(
            pairs, "post_id", hot["post_id"], spread_by="user_id"
        ) as join_on_post,
    ):
        return _run_power_iteration(
            likes, axes, {"user_id": join_on_user, "post_id": join_on_post}, tolerance
        )


def _run_power_iteration(
    likes: DataFrame, axes: list[str], joins_by_key: dict[str, Join], tolerance: float
) -> tuple[DataFrame, DataFrame]:
    def average_factors(factors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        joined = joins_by_key[join_key](factors.drop("likes"))
        smoothed_means = [
            (F.sum(axis) / (F.count("*") + _PRIOR_LIKES)).alias(axis) for axis in axes
        ]
        return joined.groupBy(group_key).agg(
            F.count("*").alias("likes"), *smoothed_means
        )

    initial_factors = {
        axis: F.xxhash64(F.lit(axis), "post_id") / 2.0**63 for axis in axes
    }
    persisted, posts, _ = _whiten_factors(
        likes.groupBy("post_id")
        .agg(F.count("*").alias("likes"))
        .withColumns(initial_factors)
    )
    strength = 0.0
    while True:
        prev_persisted = persisted
        prev_strength = strength
        persisted, posts, strength = _whiten_factors(
            average_factors(
                average_factors(posts, "post_id", "user_id"), "user_id", "post_id"
            )
        )
        release(prev_persisted)
        if strength - prev_strength <= tolerance * strength:
            return materialized(
                average_factors(posts, "post_id", "user_id")
            ), materialized(posts)


def _whiten_factors(posts: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Return the materialized posts, their whitened version, and the sum of the input's principal-axis stddevs."""
    axes, weight = posts.columns[2:], F.sqrt("likes")
    persisted, products = materialize_with_aggregates(
        posts, *cross_products([weight, *(weight * F.col(axis) for axis in axes)])
    )
    moments = to_symmetric_matrix(products) / products[0]
    mean = moments[0, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    stddevs = np.sqrt(eigenvalues[eigenvalues > 1e-10])
    eigenvectors = eigenvectors[:, eigenvalues > 1e-10]
    whitening = eigenvectors / stddevs @ eigenvectors.T
    whitened = {
        axis: weighted_sum(axes, row) - float(row @ mean)
        for axis, row in zip(axes, whitening)
    }
    return persisted, persisted.withColumns(whitened), float(stddevs.sum())
