"""Top-k post recommendations for each user.

A post's score is its time-decayed popularity (posts are only read for a few days) times its affinity with the user's
embedding. Scoring every user-post pair would be quadratic, so users are clustered and each cluster ranks all posts by
an upper bound on their score near its centroid. A first pass over the top of that ranking gives each user a score
threshold. A second pass scans until the upper bound drops below it, so the result matches exhaustive scoring.

Users are scored against the ranking in tiles that emit only each user's top posts, so the full set of scored pairs is
never shuffled.
"""

import math
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from appvitals.clock import DAY, midnight
from appvitals.functions.events import is_like
from appvitals.functions.numbers import weighted_sum
from appvitals.functions.times import seconds_between, time_literal
from appvitals.models.clustering import (
    weighted_kmeans,
    nearest_centroid,
    refine_centroids,
)
from appvitals.models.tastes import taste_space
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.periods import filter_history
from appvitals.operators.ranking import top_per_group
from appvitals.operators.running import running_sum, add_running_totals
from appvitals.operators.skew import find_hot_keys, salted_join
from appvitals.shipping import ship_package
from appvitals.workspace import materialized, materialize_with_aggregates

_CANDIDATES_PER_SLOT = 4
# Affinity floor, so that even a poorly matched post keeps this fraction of its popularity score.
_MIN_AFFINITY = 0.1
# Time decay is capped at this many half-lives so that weights do not underflow to zero.
_MAX_AGE_HALF_LIVES = 1000.0
# Rankings bucket scores to this width. Each bucket is salted into lanes, since many posts can tie and cause skew.
_SCORE_BAND, _BAND_LANES = 0.01, 64
# A tile pairs one hash bucket of a cluster's users with one rank bucket of that cluster's ranking.
_TILE_KEY = ("group", "user_lane", "piece")
_USERS_PER_LANE = 100_000
_RANKS_PER_PIECE = 10_000
_USER_BATCH_SIZE = 128
_SCORE_DIGITS = 6


def post_recommendations(
    feed: DataFrame,
    cutoff: date,
    size: int = 10,
    tastes: int = 8,
    half_life: timedelta = DAY / 2,
    tolerance: float = 0.02,
) -> DataFrame:
    """Recommend the top ``size`` posts to every user with a like before ``cutoff``, training on those likes.

    ``tastes`` is the number of embedding dimensions and of clusters. Both fits iterate until the relative
    improvement is at most ``tolerance``.
    """
    like_events = filter_valid_events(
        filter_history(feed, midnight(cutoff)), "post_id"
    ).where(is_like())
    age = (
        seconds_between(F.min("time"), time_literal(midnight(cutoff)))
        / half_life.total_seconds()
    )
    weight = F.pow(0.5, F.least(age, F.lit(_MAX_AGE_HALF_LIVES)))
    weighted_likes = like_events.groupBy("user_id", "post_id").agg(
        weight.alias("weight")
    )
    likes, (like_count,) = materialize_with_aggregates(weighted_likes, F.count("*"))
    if not like_count:
        return likes.select(
            "user_id",
            F.lit(1).alias("place"),
            "post_id",
            F.col("weight").alias("score"),
        )

    factor_cols = [f"taste_{i}" for i in range(tastes)]
    hot_keys = {
        key: find_hot_keys(likes, key, like_count) for key in ("user_id", "post_id")
    }
    user_factors, post_factors = taste_space(likes, factor_cols, hot_keys, tolerance)
    popularity = likes.groupBy("post_id").agg(F.sum("weight").alias("lately"))
    posts = materialized(
        post_factors.join(popularity, "post_id").select(
            "post_id", "lately", F.array(*factor_cols).alias("place")
        )
    )
    centroids = refine_centroids(
        user_factors,
        factor_cols,
        _initial_centroids(user_factors, factor_cols),
        tolerance,
    )

    centroid = F.array(*map(F.lit, centroids.tolist()))[F.col("group")]
    distance = _l2_norm(
        [F.col(name) - centroid[i] for i, name in enumerate(factor_cols)]
    )
    assignments = user_factors.withColumn(
        "group", nearest_centroid(factor_cols, centroids)
    ).withColumn("offset", distance)
    clustered_users, (radius, user_count) = materialize_with_aggregates(
        assignments, F.greatest(F.avg("offset"), F.lit(1e-9)), F.count("*")
    )
    rankings, (post_count,) = materialize_with_aggregates(
        _rank_posts_per_cluster(posts, centroids, radius), F.max("rank")
    )
    candidate_count = size * _CANDIDATES_PER_SLOT
    user_bucket = F.pmod(F.hash("user_id"), math.ceil(user_count / _USERS_PER_LANE))
    ship_package(feed.sparkSession)

    def get_top_posts(users: DataFrame, depth: Column) -> DataFrame:
        users = users.withColumns(
            {"depth": depth, "user_lane": user_bucket, "taste": F.array(*factor_cols)}
        )
        scored = _cogroup_by_tile(users, rankings, likes, hot_keys).applyInArrow(
            lambda tile_users, tile_posts: _top_posts_in_tile(
                tile_users, tile_posts, size
            ),
            "user_id bigint, post_id bigint, score double",
        )
        return top_per_group(scored, ["user_id"], [F.desc("score"), "post_id"], size)

    # This depth covers either enough posts that the user has not liked yet, or the entire ranking.
    thresholds = (
        get_top_posts(clustered_users, F.col("likes") + candidate_count)
        .groupBy("user_id")
        .agg(F.min("score").alias("bar"))
    )
    # For a user n > 1 radii from the centroid, affinity is at most n times its upper bound.
    slack = (
        F.log(F.greatest(F.col("offset") / radius, F.lit(1.0))) + 10.0**-_SCORE_DIGITS
    )
    users_with_level = clustered_users.join(thresholds, "user_id").withColumn(
        "level", F.floor((F.col("bar") - slack) / _SCORE_BAND)
    )
    users_with_depth = materialized(
        users_with_level.join(
            _rank_depth_by_level(rankings), ["group", "level"], "left"
        )
    )
    return get_top_posts(
        users_with_depth, F.coalesce("depth", F.lit(post_count))
    ).select("user_id", "place", "post_id", "score")


def _log_score_upper_bound(dot_product: Column, margin: Column) -> Column:
    return F.log("lately") + F.log(
        F.greatest(1 + dot_product, F.lit(_MIN_AFFINITY)) + margin
    )


def _l2_norm(vector: list[Column]) -> Column:
    return F.sqrt(sum(x * x for x in vector))


def _initial_centroids(users: DataFrame, factor_cols: list[str]) -> np.ndarray:
    """Compute partitioning-independent initial centroids by clustering per-orthant means (first eight factors)."""
    orthant = weighted_sum(
        [(F.col(name) > 1e-9).cast("int") for name in factor_cols[:8]],
        2 ** np.arange(len(factor_cols[:8])),
    )
    summary = np.array(
        sorted(
            users.groupBy(orthant).agg(F.count("*"), *map(F.avg, factor_cols)).collect()
        )
    )
    return weighted_kmeans(summary[:, 2:].round(9), summary[:, 1], len(factor_cols))


def _rank_posts_per_cluster(
    posts: DataFrame, centroids: np.ndarray, radius: float
) -> DataFrame:
    """Rank all posts per cluster by ``level``, the bucketed score upper bound within ``radius`` of the centroid."""
    embedding = [F.col("place")[i] for i in range(centroids.shape[1])]
    upper_bounds = F.array(
        *(
            _log_score_upper_bound(
                weighted_sum(embedding, centroid), radius * _l2_norm(embedding)
            )
            for centroid in centroids
        )
    )
    bucketed = materialized(
        posts.select("*", F.posexplode(upper_bounds).alias("group", "ceiling"))
        .withColumn("level", F.floor(F.col("ceiling") / _SCORE_BAND))
        .withColumn(
            "band",
            F.col("level") * _BAND_LANES + F.pmod(F.hash("post_id"), _BAND_LANES),
        )
    )
    return add_running_totals(
        bucketed,
        ["group"],
        "band",
        ["post_id"],
        {"rank": running_sum(F.lit(1))},
        descending=True,
    )


def _rank_depth_by_level(rankings: DataFrame) -> DataFrame:
    """For every level in a cluster's range, return ``depth``: the number of posts at or above that level."""
    range_start = F.lag("level").over(Window.partitionBy("group").orderBy("level")) + 1
    return (
        rankings.groupBy("group", "level")
        .agg(F.max("rank").alias("depth"))
        .withColumn("lowest", F.coalesce(range_start, "level"))
        .select(
            "group", F.explode(F.sequence("lowest", "level")).alias("level"), "depth"
        )
    )


def _cogroup_by_tile(
    users: DataFrame, rankings: DataFrame, likes: DataFrame, hot_keys: dict[str, list]
) -> PandasCogroupedOps:
    """Cogroup each tile's users, including their ``liked`` ranks, with its posts up to the users' maximum depth."""
    ranked = rankings.withColumn("piece", _rank_bucket("rank"))
    within_depth = F.col("rank") <= F.col("depth")
    user_likes = salted_join(
        likes,
        users.select("user_id", "group", "depth"),
        "user_id",
        hot_keys["user_id"],
        "post_id",
    )
    post_ranks = ranked.select(
        "post_id", F.col("group").alias("ranked_for"), "piece", "rank"
    )
    liked_ranks = (
        salted_join(
            user_likes, post_ranks, "post_id", hot_keys["post_id"], spread_by="user_id"
        )
        .where((F.col("group") == F.col("ranked_for")) & within_depth)
        .groupBy("user_id", "piece")
        .agg(F.collect_list("rank").alias("liked"))
    )
    exploded_users = users.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), _rank_bucket("depth")))
    )
    tile_users = exploded_users.join(liked_ranks, ["user_id", "piece"], "left").select(
        *_TILE_KEY, "user_id", "taste", "depth", "liked"
    )
    tile_depths = materialized(
        exploded_users.groupBy(*_TILE_KEY).agg(F.max("depth").alias("depth"))
    )
    tile_posts = (
        tile_depths.join(ranked, ["group", "piece"])
        .where(within_depth)
        .select(*_TILE_KEY, "rank", "post_id", "lately", "place")
    )
    return tile_users.groupBy(*_TILE_KEY).cogroup(tile_posts.groupBy(*_TILE_KEY))


def _rank_bucket(rank: str) -> Column:
    return F.floor((F.col(rank) - 1) / _RANKS_PER_PIECE)


def _top_posts_in_tile(users: pa.Table, posts: pa.Table, size: int) -> pa.Table:
    """Return each user's top ``size`` not-yet-liked posts within their depth. Ties go to the smaller post id."""
    results = [
        pa.schema(
            {"user_id": pa.int64(), "post_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(posts):
        return results[0]
    users, posts = users.sort_by("depth"), posts.sort_by("rank")
    ranks, post_ids, popularity = (
        posts[name].to_numpy() for name in ("rank", "post_id", "lately")
    )
    post_factors = _to_matrix(posts["place"].combine_chunks())
    log_popularity = np.log(popularity)
    tie_break = post_ids.argsort().argsort() / len(posts)
    for batch in users.to_batches(_USER_BATCH_SIZE):
        depths = batch["depth"].to_numpy()
        liked_ranks = batch["liked"]
        post_count = np.searchsorted(ranks, depths.max(), "right")
        affinity = np.maximum(
            1 + _to_matrix(batch["taste"]) @ post_factors[:post_count].T, _MIN_AFFINITY
        )
        scaled_scores = np.rint(
            (log_popularity[:post_count] + np.log(affinity)) * 10**_SCORE_DIGITS
        )
        scaled_scores[ranks[:post_count] > depths[:, None]] = -np.inf
        liked_user_idx = np.repeat(
            np.arange(len(batch)), liked_ranks.value_lengths().fill_null(0)
        )
        scaled_scores[liked_user_idx, liked_ranks.flatten().to_numpy() - ranks[0]] = (
            -np.inf
        )
        top_idx = np.argpartition(
            tie_break[:post_count] - scaled_scores, min(size, post_count) - 1
        )[:, :size]
        user_idx, slot_idx = np.nonzero(
            np.take_along_axis(scaled_scores, top_idx, axis=1) > -np.inf
        )
        post_idx = top_idx[user_idx, slot_idx]
        columns = [
            batch["user_id"].take(user_idx),
            post_ids[post_idx],
            scaled_scores[user_idx, post_idx] / 10**_SCORE_DIGITS,
        ]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results).combine_chunks()


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
