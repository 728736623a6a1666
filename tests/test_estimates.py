"""Tests that compare approximate aggregations with exact results."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from appvitals.functions.times import time_literal
from appvitals.plans import estimates as plans
from appvitals.queries import estimates
from appvitals.queries.definitions import sql_part
from tests.comparing import collect_sorted, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact_rows(data_dir: str, part_name: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in run_sql(data_dir, sql_part(part_name)).to_pylist()
    )


def assert_close_counts(
    approx: list[tuple], exact: list[tuple], num_exact_columns: int
) -> None:
    assert [row[:num_exact_columns] for row in approx] == [
        row[:num_exact_columns] for row in exact
    ]
    for approx_row, exact_row in zip(approx, exact):
        for estimate, count in zip(
            approx_row[num_exact_columns:], exact_row[num_exact_columns:]
        ):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def assert_close_quantiles(quantiles, values: np.ndarray) -> None:
    for estimate, p in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
        assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def test_post_reach(spark, folder):
    exact = exact_rows(folder, "exact_post_reach")
    assert_close_counts(
        collect_sorted(estimates.approx_post_reach(spark, folder)), exact, 2
    )


def test_high_cardinality_reach_ignores_duplicates_and_partitioning(spark):
    views_df = spark.range(0, 200_000, 1, 1).select(
        F.col("id").alias("user_id"),
        F.lit(1).alias("post_id"),
        F.lit("view").alias("action"),
    )
    baseline = plans.approx_post_reach(views_df).first()
    with_duplicates = plans.approx_post_reach(
        views_df.union(views_df.filter("user_id < 50000")).repartition(7)
    ).first()
    assert (
        baseline.viewers == with_duplicates.viewers == pytest.approx(200_000, rel=0.05)
    )
    assert baseline.likers == 0


def test_rolling_active_users(spark, folder):
    exact = exact_rows(folder, "exact_rolling_audiences")
    assert_close_counts(
        collect_sorted(estimates.approx_rolling_active_users(spark, folder)), exact, 3
    )


def test_load_delay_quantiles(spark, folder):
    exact = exact_rows(folder, "load_delays")
    approx = collect_sorted(estimates.approx_load_delay_quantiles(spark, folder))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for approx_row, exact_row in zip(approx, exact):
        assert_close_quantiles(approx_row[3:], np.array(exact_row[3]))


def test_load_delay_quantiles_beyond_sketch_capacity(spark):
    loaded_at = time_literal(datetime(2024, 3, 31))
    activity_df = spark.range(300_000).select(
        F.lit("feed").alias("service"),
        (loaded_at - F.make_dt_interval(secs="id")).alias("time"),
        loaded_at.alias("loaded_at"),
    )
    assert_close_quantiles(
        plans.approx_load_delay_quantiles(activity_df).first()[3:], np.arange(300_000)
    )


def test_heavy_hitters(spark, folder):
    exact = exact_rows(folder, "rows_per_id")
    counts = {(role, item): (count, total) for role, item, count, total in exact}
    approx = collect_sorted(estimates.approx_heavy_hitters(spark, folder))
    assert {row[:2] for row in approx} >= {
        key for key, (count, total) in counts.items() if count >= 0.005 * total
    }
    for role, item, estimate, total_rows in approx:
        count, total = counts[role, item]
        assert (
            total_rows == total
            and count >= 0.004 * total
            and abs(estimate - count) <= 0.001 * total
        )


def test_heavy_hitters_beyond_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    user_id = F.when(bucket < 50, -1).when(bucket < 89, -2).otherwise(F.col("id"))
    null_id = F.lit(None).cast("long")
    df = spark.range(400_000).select(
        user_id.alias("user_id"), null_id.alias("post_id"), null_id.alias("receiver_id")
    )
    ((role, item, estimate, total),) = collect_sorted(
        plans.approx_heavy_hitters(df, df.limit(0))
    )
    assert (role, item, total) == ("feed_user", -1, 400_000)
    assert estimate == pytest.approx(2000, abs=400)
