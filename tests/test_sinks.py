"""Tests for table sinks and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from appvitals.schemas import REPORT, SchemaError
from appvitals.session import session_settings
from appvitals.sinks.report import create_report_table, write_report
from appvitals.workspace import create_scratch_folder, get_checkpoint_folder
from tests.comparing import collect_sorted
from tests.datasets import to_datetime

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def make_report_df(spark, *records: tuple):
    rows = [(day, "os", value, views, 0, 0, 0, 0, 0) for day, value, views in records]
    return spark.createDataFrame(rows, REPORT.toNullable())


@pytest.fixture(params=["folder", "catalog"])
def location(request, tmp_path) -> str:
    return (
        str(tmp_path / "report")
        if request.param == "folder"
        else f"table:{tmp_path.name}"
    )


def read_report_rows(spark, location: str) -> list[tuple]:
    return collect_sorted(
        create_report_table(spark, location).read(),
        "event_date",
        "dimension_value",
        "views",
    )


def test_write_overwrites_only_incoming_partitions(spark, location):
    assert read_report_rows(spark, location) == []
    write_report(
        make_report_df(
            spark, (MONDAY, "iOS", 1), (TUESDAY, "iOS", 2), (TUESDAY, "gone", 3)
        ),
        location,
    )
    table = write_report(make_report_df(spark, (TUESDAY, "iOS", 2**40)), location)
    assert read_report_rows(spark, location) == [
        (MONDAY, "iOS", 1),
        (TUESDAY, "iOS", 2**40),
    ]
    assert collect_sorted(table.read_dates([MONDAY, date(2030, 1, 1)]), "views") == [
        (1,)
    ]


def test_append_mode_keeps_duplicates(spark, location):
    for _ in range(2):
        write_report(make_report_df(spark, (MONDAY, "iOS", 1)), location, "append")
    assert read_report_rows(spark, location) == [(MONDAY, "iOS", 1)] * 2


def test_write_rejects_nulls_and_preserves_existing_partition(spark, location):
    write_report(make_report_df(spark, (MONDAY, "iOS", 1)), location)
    with pytest.raises(PySparkException, match="refusing to store a null in views"):
        write_report(
            make_report_df(spark, (MONDAY, "iOS", 5), (MONDAY, "Android", None)),
            location,
        )
    assert read_report_rows(spark, location) == [(MONDAY, "iOS", 1)]


def test_write_rejects_directory_not_partitioned_by_date(spark, tmp_path):
    report_df = make_report_df(spark, (MONDAY, "iOS", 1))
    report_df.write.mode("append").parquet(str(tmp_path))
    with pytest.raises(SchemaError, match="not stored by event_date"):
        write_report(report_df, str(tmp_path))


def test_partition_is_written_as_one_file_sorted_by_key(spark, tmp_path):
    write_report(
        make_report_df(spark, *((MONDAY, value, 1) for value in "dbeac")), str(tmp_path)
    )
    (file,) = (tmp_path / "event_date=2024-01-01").glob("*.parquet")
    assert pq.ParquetFile(file).read()["dimension_value"].to_pylist() == list("abcde")


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(
        spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_folder(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.sources.partitionOverwriteMode"]
    with session_settings(spark, dict(zip(keys, ["3", "dynamic"]))):
        assert spark.conf.get(keys[0]) == "3"
    assert [spark.conf.get(key, None) for key in keys] == ["8", None]


def test_concurrent_catalog_writes_overwrite_only_incoming_partitions(spark, tmp_path):
    def write_and_read(location: str) -> list[tuple]:
        for day in (MONDAY, TUESDAY, TUESDAY):
            write_report(make_report_df(spark, (day, "iOS", 1)), location)
        return read_report_rows(spark, location)

    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                write_and_read, [f"table:{tmp_path.name}_{index}" for index in range(4)]
            )
        )
    assert results == [[(MONDAY, "iOS", 1), (TUESDAY, "iOS", 1)]] * 4
