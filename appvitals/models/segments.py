"""Behavioural user segmentation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.events import activity_counts
from appvitals.models.clustering import (
    nearest_centroid,
    refine_centroids,
    init_centroids,
)
from appvitals.operators.activity import filter_valid_events
from appvitals.workspace import materialize_with_aggregates

_COUNT_COLUMNS = ("views", "likes", "messages", "active_days")


def user_segments(activity: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, numbered from least to most active.

    Counts are log-transformed and standardized before clustering, so that no single feature or highly
    active account dominates.
    """
    active_days = F.count_distinct("event_date").alias("active_days")
    user_counts = (
        filter_valid_events(activity)
        .groupBy("user_id")
        .agg(*activity_counts(), active_days)
    )
    log_counts = [F.log1p(name) for name in _COUNT_COLUMNS]
    moments = [F.struct(F.avg(value), F.stddev_pop(value)) for value in log_counts]
    users, (user_count, *stats) = materialize_with_aggregates(
        user_counts, F.count("*"), *moments
    )
    if not user_count:
        return users.withColumn("segment", F.lit(0))

    features = [
        (value - mean) * (1 / stddev if stddev > 1e-12 else 0)
        for value, (mean, stddev) in zip(log_counts, stats)
    ]
    centroids = refine_centroids(
        users, features, init_centroids(users, features, num_segments), tolerance=1e-5
    )
    return users.withColumn(
        "segment", nearest_centroid(features, sorted(centroids, key=np.sum))
    )
