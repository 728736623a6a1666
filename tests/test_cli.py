"""Tests for the command-line interface."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from appvitals.cli import JOBS, build_parser, main
from appvitals.queries.catalog import all_queries
from appvitals.queries.dataset import Dataset
from appvitals.sinks.report import create_report_table


def test_runs_job_with_given_paths_and_as_of_time(spark, worked_dir, tmp_path):
    log_paths = Dataset(spark, worked_dir).log_locations
    path_args = [
        "--feed",
        log_paths["feed"],
        "--messages",
        log_paths["messages"],
        "--report",
        str(tmp_path),
    ]
    main(
        ["run", "dimension_report", *path_args, "--as-of", "2024-02-01T03:00+03:00"],
        spark,
    )
    assert create_report_table(spark, str(tmp_path)).read().count() == 6


def test_query_prints_or_writes_result(spark, worked_dir, tmp_path, capsys):
    query_args = [
        "query",
        "feed_kpis_yesterday",
        "--data-dir",
        worked_dir,
        "--as-of",
        "2024-02-01",
    ]
    main(query_args, spark)
    assert "2024-01-31" in capsys.readouterr().out
    main([*query_args, "--output", str(tmp_path / "result")], spark)
    assert spark.read.parquet(str(tmp_path / "result")).first().dau == 3


def test_parses_options_by_type(tmp_path):
    # Dummy connection settings.
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": "jdbc:made-up", "user": "nobody"}))
    parse_args = build_parser().parse_args

    report_args = parse_args(
        [
            "run",
            "database_report",
            "--source",
            str(config_path),
            "--target",
            str(config_path),
        ]
    )
    assert (report_args.source.url, report_args.source.options, report_args.as_of) == (
        "jdbc:made-up",
        {"user": "nobody"},
        None,
    )
    sessions_args = parse_args(
        "run stream_feed_sessions --feed a --sessions b --checkpoint c --every 90".split()
    )
    assert (sessions_args.every, sessions_args.gap) == (
        timedelta(seconds=90),
        timedelta(minutes=30),
    )
    upsert_args = parse_args(
        "query first_seen_upsert --data-dir a --boundaries 2024-01-01 2024-02-01".split()
    )
    assert upsert_args.boundaries == [datetime(2024, 1, 1), datetime(2024, 2, 1)]


@pytest.mark.parametrize(
    "command", ["run", "query", "run anomaly_check", "query ctr_confidence_interval"]
)
def test_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), "--help"])
    assert exc_info.value.code == 0
    assert "usage: appvitals" in capsys.readouterr().out


def test_reports_missing_required_path(capsys):
    with pytest.raises(SystemExit):
        main(["run", "feed_digest", "--feed", "somewhere"])
    assert "--outbox" in capsys.readouterr().err


def test_every_job_and_query_is_documented():
    docs_dir = Path(__file__).parent.parent / "docs"
    job_names = [job.__name__.removeprefix("run_") for job in JOBS]
    for filename, names in (
        ("operations.md", job_names),
        ("queries.md", all_queries()),
    ):
        text = (docs_dir / filename).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []
