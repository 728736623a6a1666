"""Id assignment for groups of users, such as components and communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.operators.skew import find_hot_keys, salted_join


def assign_group_ids(
    labels: DataFrame, prefix: str, max_group_size: int | None = None
) -> DataFrame:
    """Convert ``(node, label)`` rows to ``user_id``, ``<prefix>_id`` and ``<prefix>_size``, keeping other columns.

    The group id is the smallest member id. ``max_group_size`` is an upper bound on group size, if known.
    """
    groups = labels.groupBy("label").agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    joined = salted_join(
        labels,
        groups,
        "label",
        find_hot_keys(labels, "label", max_group_size),
        spread_by="node",
    )
    other_cols = [name for name in labels.columns if name not in ("node", "label")]
    return joined.select(
        F.col("node").alias("user_id"), f"{prefix}_id", f"{prefix}_size", *other_cols
    )
