"""Tests that task count scales with input size while task size stays bounded."""

import re
from collections.abc import Callable
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from appvitals import sizing
from appvitals.queries.catalog import all_queries
from appvitals.queries.definitions import sql_definition
from appvitals.session import session_settings
from appvitals.sources.loads import split_into_loads
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.datasets import to_datetime, make_feed_df, feed_row
from tests.test_scaling import get_query_plan


@pytest.fixture
def tiny_tasks(spark, awkward_dir, monkeypatch) -> int:
    """Lower ``TASK_BYTES`` so the ``awkward_dir`` feed log counts as a large input; return the expected task count."""
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    (file,) = spark.read.parquet(f"{awkward_dir}/feed_actions.parquet").inputFiles()
    monkeypatch.setattr(
        sizing, "TASK_BYTES", sizing.file_size(spark, file) // num_tasks
    )
    return num_tasks


def check_users_are_distributed(
    spark, data_dir: str, query_name: str, num_tasks: int
) -> None:
    result_df = all_queries()[query_name](spark, data_dir)
    repartition_match = re.search(
        r"user_id#\d+L, (\d+)\), REPARTITION_BY_NUM", get_query_plan(result_df)
    )
    assert repartition_match and int(repartition_match[1]) >= num_tasks
    assert_same_rows(result_df, run_sql(data_dir, sql_definition(query_name)))


def test_task_count_scales_with_file_size_despite_special_characters_in_path(
    spark, tmp_path, monkeypatch
):
    spark.range(10, numPartitions=2).write.parquet(
        path := str(tmp_path / "50% of a log")
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    assert sizing.estimate_task_count(spark.read.parquet(path)) == total_bytes
    assert (
        sizing.estimate_task_count(spark.range(10))
        == spark.sparkContext.defaultParallelism
    )


def test_audience_cube_user_partitions_scale_with_input_size(
    spark, awkward_dir, tiny_tasks
):
    check_users_are_distributed(spark, awkward_dir, "audience_cube", tiny_tasks)


def test_segment_alerts_user_partitions_scale_with_input_size(
    spark, awkward_dir, tiny_tasks
):
    check_users_are_distributed(
        spark, awkward_dir, "segment_anomaly_alerts", tiny_tasks
    )


def check_tasks_are_bounded(
    spark, data_dir: str, query_name: str, num_tasks: int
) -> None:
    original_write = DataFrameWriter.parquet
    partition_counts = []
    original_conf = spark.conf.getAll

    def count_partitions_and_write(writer, path):
        feed_df = spark.read.parquet(f"{data_dir}/feed_actions.parquet")
        partition_counts.extend(
            df.rdd.getNumPartitions() for df in (feed_df, feed_df.distinct())
        )
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_partitions_and_write)
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            result_df = all_queries()[query_name](spark, data_dir)
    assert partition_counts and 2 * min(partition_counts) >= num_tasks
    assert spark.conf.getAll == original_conf
    assert_same_rows(result_df, run_sql(data_dir, sql_definition(query_name)))


def test_audit_task_size_is_bounded(spark, awkward_dir, tiny_tasks):
    check_tasks_are_bounded(spark, awkward_dir, "log_quality_audit", tiny_tasks)


def test_compaction_task_size_is_bounded(spark, awkward_dir, tiny_tasks, monkeypatch):
    monkeypatch.setattr("appvitals.jobs.logs._FILE_SHUFFLE_BYTES", sizing.TASK_BYTES)
    check_tasks_are_bounded(spark, awkward_dir, "feed_log_compaction", tiny_tasks)


def test_drilldown_task_size_is_bounded(spark, awkward_dir, tiny_tasks):
    check_tasks_are_bounded(spark, awkward_dir, "alert_drilldown", tiny_tasks)


def test_restatement_task_size_is_bounded(spark, awkward_dir, tiny_tasks):
    check_tasks_are_bounded(spark, awkward_dir, "late_event_restatement", tiny_tasks)


def test_segment_trend_user_partitions_scale_with_input_size(
    spark, awkward_dir, tiny_tasks
):
    check_users_are_distributed(spark, awkward_dir, "segment_trend", tiny_tasks)


@pytest.fixture
def open_files(spark, monkeypatch) -> list[int]:
    """Record, for each split into loads, the concurrent writer limit at which a task falls back to sorting."""
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def record_limit_and_write(writer, path):
        if "appvitals-loads" in path and "load=" not in path:
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    return writer_limits


def test_interleaved_loads_are_split_without_sorting(spark, open_files):
    feed_df = make_feed_df(
        spark,
        [
            feed_row(f"2024-03-0{1 + user_id % 3} 10:00", user_id)
            for user_id in range(6)
        ],
    ).coalesce(1)
    load_dirs = split_into_loads(
        feed_df, [to_datetime("2024-03-02"), to_datetime("2024-03-03")]
    )
    users_per_load = [
        collect_sorted(spark.read.parquet(load_dir), "user_id")
        for load_dir in load_dirs
    ]
    assert users_per_load == [[(0,), (3,)], [(1,), (4,)], [(2,), (5,)]]
    assert open_files[0] > len(load_dirs)


def test_profile_upsert_splits_both_logs_without_sorting(
    spark, awkward_dir, open_files
):
    profiles_df = all_queries()["user_profile_upsert"](spark, awkward_dir)
    assert len(open_files) == 2 and min(open_files) > 3
    assert_same_rows(
        profiles_df, run_sql(awkward_dir, sql_definition("user_profile_upsert"))
    )


def tasks_per_stage(spark, action: Callable[[], object]) -> list[int]:
    """Run ``action`` with ``spark.sql.shuffle.partitions`` set to 1 and return the task count of each stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, settings):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage.numTasks
        for stage in map(tracker.getStageInfo, sorted(stage_ids))
        if stage and stage.numCompletedTasks
    ]


@pytest.mark.parametrize(
    ("name", "scans"),
    [("segment_anomaly_alerts", 1), ("segment_trend", 2), ("audience_cube", 2)],
)
def test_checkpointed_users_are_computed_in_one_distributed_pass(
    spark, awkward_dir, monkeypatch, name, scans
):
    # Disable checkpointing, which truncates the lineage and would hide the upstream plan.
    monkeypatch.setattr(sizing, "checkpointed", lambda df: df)
    plan = get_query_plan(all_queries()[name](spark, awkward_dir))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert plan.count("ReadSchema") == scans


def get_repartition_count(df) -> int:
    return int(
        re.search(r"user_id#\d+L, (\d+)\), REPARTITION_BY_NUM", get_query_plan(df))[1]
    )


def test_load_row_groups_are_bounded_by_task_size(spark):
    id_exprs = [f"xxhash64(id, {i}) AS id_{i}" for i in range(3)]
    log_df = spark.range(sizing.TASK_BYTES // 8, numPartitions=1).selectExpr(*id_exprs)
    (file,) = spark.read.parquet(*split_into_loads(log_df, [])).inputFiles()
    metadata = pq.read_metadata(urlparse(file).path)
    row_group_sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert max(row_group_sizes) <= 2 * sizing.TASK_BYTES < sum(row_group_sizes)
