"""Multivariate anomaly detection over nine metrics in 15-minute intervals.

The rolling detector checks one metric at a time, and only in intervals that have rows. This model also detects empty
intervals, and metrics that are individually in range but jointly inconsistent, such as normal views without the
likes that usually follow. Every metric is scored as an observed count against an expected count, so random noise
weighs no more in low-traffic periods than in high-traffic ones.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from appvitals.clock import DAY, EPOCH, QUARTER_HOUR, bucket_start
from appvitals.functions.aggregates import cross_products, sum_if, to_symmetric_matrix
from appvitals.functions.events import is_message
from appvitals.functions.numbers import ratio, weighted_sum
from appvitals.functions.times import time_literal
from appvitals.plans.intraday import bucket_counts
from appvitals.workspace import materialize_with_aggregates

# Maps each metric to its (numerator, denominator) count columns. The denominator is None for plain counts.
_METRICS = {
    "feed_dau": ("readers", None),
    "feed_views": ("views", None),
    "feed_likes": ("likes", None),
    "feed_ctr": ("likes", "views"),
    "feed_lpu": ("likes", "readers"),
    "feed_vpu": ("views", "readers"),
    "mssg_dau": ("senders", None),
    "mssg_messages": ("messages", None),
    "mssg_mpu": ("messages", "senders"),
}
# The ratios are nearly collinear with the counts. Adding this to the diagonal keeps the covariance invertible.
_NOISE_FLOOR = 0.3
# Deviations are clipped to this size for fitting and for sustained deviations, so a single spike dominates neither.
_CLIP_THRESHOLD = 3.0
# Number of intervals on either side of the current one used to detect small but sustained deviations.
_SUSTAINED_INTERVALS = 4


def learned_anomaly_scores(
    activity: DataFrame, false_positive_rate: float = 1e-3
) -> DataFrame:
    """Return each 15-minute interval's Mahalanobis ``score``, ``is_unusual`` flag and most anomalous metric.

    There is a row for every complete interval between the first and last load time, including empty intervals.
    ``leading_deviation`` is signed and in standard deviations. The threshold is estimated by extrapolating the tail
    of the normal scores to the point where a fraction ``false_positive_rate`` of them would exceed it.
    """
    feature_sets = [
        [f"{kind}_{metric}" for metric in _METRICS] for kind in ("sudden", "lasting")
    ]
    pivoted = (
        _compute_deviations(_quarter_hour_counts(activity))
        .groupBy("t_15m")
        .agg(
            *(
                sum_if(F.col("metric") == metric, kind).alias(f"{kind}_{metric}")
                for kind in ("sudden", "lasting")
                for metric in _METRICS
            )
        )
    )
    moments = [
        F.array(*cross_products([_clip(name) for name in cols]))
        for cols in feature_sets
    ]
    deviations, (row_count, *products) = materialize_with_aggregates(
        pivoted, F.count("*"), *moments
    )
    score_structs = [
        _score_anomaly(cols, to_symmetric_matrix(sums) / max(row_count, 1))
        for cols, sums in zip(feature_sets, products)
    ]
    scored = deviations.select(
        "t_15m", F.greatest(*score_structs).alias("verdict")
    ).select("t_15m", "verdict.*")
    scores, (quantiles,) = materialize_with_aggregates(
        scored, F.percentile(F.pow("score", 2), [0.5, 0.9])
    )

    # Squared distances have an exponential tail, whose probability drops by a factor of 5 from p50 to p90.
    p50, p90 = quantiles or (0.0, 0.0)
    threshold = max(
        _CLIP_THRESHOLD,
        math.sqrt(p90 + (p90 - p50) * math.log(0.1 / false_positive_rate, 5)),
    )
    return scores.select(
        "t_15m",
        "score",
        (F.col("score") > threshold).alias("is_unusual"),
        F.col("furthest.metric").alias("leading_metric"),
        F.col("furthest.value").alias("leading_deviation"),
    )


def _score_anomaly(cols: Sequence[str], covariance: np.ndarray) -> Column:
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _NOISE_FLOOR * np.eye(len(cols)))
    )
    score = F.sqrt(sum(F.pow(weighted_sum(cols, row), 2) for row in whitening))
    deviations = [
        F.struct(F.abs(name), F.lit(metric), name)
        for name, metric in zip(cols, _METRICS)
    ]
    largest = F.greatest(
        *(
            entry.cast("struct<size: double, metric: string, value: double>")
            for entry in deviations
        )
    )
    return F.struct(score.alias("score"), largest.alias("furthest"))


def _quarter_hour_counts(activity: DataFrame) -> DataFrame:
    """Return counts for every 15-minute interval in the ``loaded_at`` range, which excludes clock-skew outliers."""
    load_range = activity.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    start, end = (bucket_start(time or EPOCH) for time in load_range)
    offsets = activity.sparkSession.range((end - start) // QUARTER_HOUR)
    time_spine = offsets.select(
        (time_literal(start) + F.col("id") * F.lit(QUARTER_HOUR)).alias("t_15m")
    )
    counts = (
        bucket_counts(activity)
        .groupBy("t_15m")
        .agg(
            sum_if(~is_message(), "users").alias("readers"),
            sum_if(is_message(), "users").alias("senders"),
            *(F.sum(name).alias(name) for name in ("views", "likes", "messages")),
        )
    )
    return time_spine.join(counts, "t_15m", "left").fillna(0)


def _compute_deviations(counts: DataFrame) -> DataFrame:
    """Compute ``sudden`` and ``lasting`` deviations from a baseline of hour of day, surrounding days and weekday."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(count).alias("count"),
            F.expr(base or "1L").alias("base"),
        )
        for metric, (count, base) in _METRICS.items()
    ]
    count = F.col("count")
    base = F.col("base")
    expected = F.col("expected")
    time_window = Window.partitionBy("metric").orderBy("t_15m")
    half_week = 3.5 * DAY // QUARTER_HOUR
    hour_window = Window.partitionBy("metric", F.hour("t_15m"))
    rolling_window = time_window.rowsBetween(
        -_SUSTAINED_INTERVALS, _SUSTAINED_INTERVALS
    )

    def rescale(estimate: Column, window: WindowSpec) -> Column:
        """Scale the estimate to match the observed total over the window, ignoring periods with no activity."""
        factor = ratio(
            F.sum(count).over(window), sum_if(F.col("alive"), estimate).over(window)
        )
        return estimate * F.coalesce(factor, F.lit(0.0))

    def standardize(name: str) -> Column:
        """Scale by a spread based on the mean absolute deviation, which resists outliers, floored at Poisson noise."""
        stddev = F.avg(F.when(F.col("alive") & (base > 0), F.abs(name))).over(
            hour_window
        ) * math.sqrt(math.pi / 2)
        return F.col(name) / F.greatest(stddev, F.lit(1.0))

    # Cap spikes so they add no more to the rolling sum than a deviation at the clip threshold would.
    capped_count = F.when(
        F.col("sudden") > _CLIP_THRESHOLD,
        expected + (count - expected) * F.pow(_CLIP_THRESHOLD / F.col("sudden"), 2),
    )
    return (
        counts.select("t_15m", F.inline(F.array(*metric_structs)))
        .repartition("metric")
        .withColumn("alive", F.sum(count).over(rolling_window) > 0)
        .withColumn("expected", rescale(base, hour_window))
        .withColumn(
            "expected",
            rescale(expected, time_window.rowsBetween(-half_week, half_week)),
        )
        .withColumn(
            "expected",
            rescale(expected, Window.partitionBy("metric", F.weekday("t_15m"))),
        )
        .withColumn("sudden", _anscombe_residual(count, expected))
        .withColumn("sudden", standardize("sudden"))
        .withColumn(
            "lasting",
            _anscombe_residual(
                *(
                    F.sum(n).over(rolling_window)
                    for n in (capped_count.otherwise(count), expected)
                )
            ),
        )
        .withColumn("lasting", standardize("lasting"))
    )


def _anscombe_residual(count: Column, expected: Column) -> Column:
    """Return the residual after the Anscombe transform, which stabilizes the variance of Poisson counts."""
    return 2 * (F.sqrt(count + 3 / 8) - F.sqrt(expected + 3 / 8))


def _clip(name: str) -> Column:
    return F.least(F.greatest(name, F.lit(-_CLIP_THRESHOLD)), F.lit(_CLIP_THRESHOLD))
