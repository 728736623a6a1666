"""Tests for properties that only matter at scale, such as scan counts, column pruning and skew handling."""

import random
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from appvitals.jobs.logs import build_activity_log, compact_feed_log
from appvitals.operators import bloom, skew
from appvitals.operators.bloom import bloom_filter_rows
from appvitals.operators.ranking import top_per_group
from appvitals.operators.running import running_max, running_sum, add_running_totals
from appvitals.plans import posts
from appvitals.plans.estimates import approx_post_reach
from appvitals.queries.catalog import all_queries
from appvitals.queries.dataset import Dataset
from appvitals.session import session_settings
from appvitals.workspace import materialized, materialize_step, release
from tests.comparing import assert_same_rows, collect_sorted
from tests.datasets import to_datetime, feed_row, write_dataset

# Maximum number of table scans allowed in the plan of each lazily evaluated query.
EXPECTED_SCAN_COUNTS = {
    "feed_kpis_week": 1,
    "feed_trend": 1,
    "messenger_trend": 1,
    "app_dau_trend": 2,
    "new_users_trend": 2,
    "message_user_daily": 1,
    "user_daily_activity": 2,
    "late_event_restatement": 2,
    "app_week_overview": 3,
    "period_over_period": 3,
    "chart_series": 4,
    "approx_post_reach": 1,
    "feed_intraday": 1,
    "anomaly_backtest": 2,
    "anomaly_incidents": 2,
    "anomaly_schedule_replay": 4,
    "segment_anomaly_alerts": 1,
    "outage_gaps": 2,
    "audience_cube": 2,
    "rolling_active_users": 2,
    "weekly_user_flow": 2,
    "engagement_distribution": 2,
    "ctr_change_breakdown": 1,
    "ctr_confidence_interval": 1,
    "user_sessions": 2,
    "user_attribute_history": 2,
    "contact_edges": 1,
    "contact_degrees": 1,
}


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_plan_stays_distributed_and_in_the_jvm(spark, sample_dir, name, monkeypatch):
    # Disable materialization, which would truncate the lineage and hide the upstream plan.
    monkeypatch.setattr("appvitals.sizing.materialized", lambda df: df)
    plan = get_query_plan(all_queries()[name](spark, sample_dir))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert plan.count("ReadSchema") <= EXPECTED_SCAN_COUNTS[name]


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(all_queries()["messenger_trend"](spark, sample_dir))
    assert "ReadSchema: struct<time:timestamp_ntz,user_id:bigint>" in plan


def test_top_per_group_applies_limit_before_shuffle(spark, sample_dir):
    top_df = top_per_group(
        Dataset(spark, sample_dir).feed(), ["event_date"], ["post_id"], 10
    )
    assert re.search(r"row_number\(\), 10, Partial", get_query_plan(top_df))


def test_top_posts_match_with_and_without_broadcast(spark, awkward_dir, monkeypatch):
    feed_df = Dataset(spark, awkward_dir).feed()
    with_broadcast_df = posts.top_posts_daily(feed_df)
    monkeypatch.setattr(posts, "_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        without_broadcast_df = posts.top_posts_daily(feed_df)
        assert "Broadcast" not in get_query_plan(without_broadcast_df)
    assert_same_rows(without_broadcast_df, with_broadcast_df)


@pytest.mark.parametrize(
    ("name", "scans"), [("post_lifecycle", 1), ("activation_funnel", 2)]
)
def test_saturated_bloom_filter_does_not_change_results(
    spark, awkward_dir, monkeypatch, name, scans
):
    filtered_df = all_queries()[name](spark, awkward_dir)
    assert get_query_plan(filtered_df).count(
        "_actions.parquet"
    ) <= scans and "bloom_bits" in get_query_plan(filtered_df)
    monkeypatch.setattr(bloom, "_WORDS", 1)
    assert_same_rows(all_queries()[name](spark, awkward_dir), filtered_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_filter_rows(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10), ["id"]
    )
    assert (
        filtered_df.where("id % 10 = 0").count() == 100_000
        and filtered_df.count() < 101_000
    )


def test_post_reach_avoids_sort_aggregation_and_is_accurate_for_hot_posts(spark):
    post_id = F.when(F.col("id") < 1_000_000, 1).otherwise(2)
    feed_df = spark.range(3_000_000).withColumns(
        {"user_id": F.col("id"), "post_id": post_id, "action": F.lit("view")}
    )
    reach_df = approx_post_reach(feed_df)
    assert not re.search("ObjectHashAggregate|SortAggregate", get_query_plan(reach_df))
    assert collect_sorted(reach_df, "viewers", "likers") == [
        (pytest.approx(n, rel=0.01), 0) for n in (1e6, 2e6)
    ]


@pytest.mark.parametrize("time", ["2024-03-31", None])
def test_duplicate_rows_in_hot_partition_are_written_by_multiple_tasks(
    spark, tmp_path, time
):
    dataset = Dataset(
        spark,
        write_dataset(tmp_path / "data", feed_actions=[feed_row(time)] * skew.HOT_ROWS),
    )
    dataset.feed().repartition(8).write.parquet(feed_path := str(tmp_path / "feed"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        build_activity_log(
            spark,
            feed=feed_path,
            messages=dataset.log_locations["messages"],
            activity=str(tmp_path / "log"),
        )
    assert len(list((tmp_path / "log").glob("*/*.parquet"))) > 1


def test_release_deletes_materialized_files(spark):
    df = materialized(spark.range(3))
    table_dir = Path(urlparse(df.inputFiles()[0]).path).parent
    release(df)
    assert not table_dir.exists()


def test_materialize_step_deletes_intermediates_and_keeps_input_and_result(spark):
    intermediate_files = []

    def double_ids(df):
        release(materialized(df))
        intermediate_df = materialize_step(df.selectExpr, "2 * id AS id")
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    input_df = materialized(spark.range(2))
    result_df = materialize_step(double_ids, input_df)
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert (collect_sorted(input_df), collect_sorted(result_df)) == (
        [(0,), (1,)],
        [(0,), (2,)],
    )


def test_compaction_splits_only_hot_partitions_across_tasks(spark, tmp_path):
    hot_rows = [
        feed_row(to_datetime("2024-03-31") + timedelta(seconds=second))
        for second in range(skew.HOT_ROWS)
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path / "data", feed_actions=[*hot_rows, feed_row("2024-03-30")]
        ),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compacted_df = compact_feed_log(
            spark, feed=dataset.feed_location, compacted=str(tmp_path / "log")
        )
    assert compacted_df.count() == len(hot_rows) + 1
    files_per_partition = Counter(
        file.parent.name for file in (tmp_path / "log").glob("*/*.parquet")
    )
    assert files_per_partition == {
        "event_date=2024-03-30": 1,
        "event_date=2024-03-31": 8,
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 10, F.col("id"))
    skewed_df = spark.range(3 * skew.HOT_ROWS).select(join_key.alias("key"), "id")
    lookup_df = spark.range(0, 3 * skew.HOT_ROWS, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("payload")
    )
    hot_keys = skew.find_hot_keys(skewed_df, "key")
    assert hot_keys == [0]

    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = skew.salted_join(
            skewed_df, lookup_df, "key", hot_keys, spread_by="id", how=how
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        tasks = (
            joined_df.withColumn("task", F.spark_partition_id())
            .where("key = 0")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(task["count"] for task in tasks) < skew.HOT_ROWS / 4


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
def test_running_totals_accumulate_across_range_buckets(
    spark, descending, include_current
):
    rng = random.Random(8)
    values = {
        position: rng.choice([None, None, 1, 5, 9])
        for position in rng.sample(range(-200, 200), 120)
    }
    df = spark.createDataFrame(
        [
            (key, position // 10, position, value)
            for key in "ab"
            for position, value in values.items()
        ],
        "key string, band int, position int, value int",
    )
    aggregates = {"total": running_sum("value"), "largest": running_max("value")}
    result_df = add_running_totals(
        df, ["key"], "band", ["position"], aggregates, descending, include_current
    )

    positions = sorted(values, reverse=descending)
    prefixes = list(
        accumulate(
            ([values[position]] if values[position] else [] for position in positions),
            initial=[],
        )
    )
    expected = [
        (key, position, sum(prefix) or None, max(prefix, default=None))
        for key in "ab"
        for position, prefix in zip(
            positions, prefixes[1:] if include_current else prefixes
        )
    ]
    assert collect_sorted(result_df, "key", "position", "total", "largest") == sorted(
        expected
    )
