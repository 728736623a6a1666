"""Command-line interface: ``appvitals run <job>`` for scheduled jobs, ``appvitals query <name>`` for ad hoc queries.

Options and help text are generated from function signatures and docstrings, so they stay in sync with the code.
"""

import argparse
import inspect
import json
import pkgutil
import types
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from appvitals.clock import resolve_run_time
from appvitals.jobs import (
    alerts,
    delivery,
    digests,
    ingest,
    logs,
    reports,
    sketches,
    users,
)
from appvitals.queries.catalog import all_queries
from appvitals.session import build_session
from appvitals.sources.database import Database
from appvitals.streaming import buckets, daily, feed, messages

JOBS = (
    reports.run_dimension_report,
    reports.backfill_dimension_report,
    reports.run_database_report,
    reports.repair_report,
    digests.run_feed_digest,
    digests.run_app_digest,
    digests.catch_up_feed_digests,
    alerts.run_anomaly_check,
    alerts.backfill_alerts,
    delivery.deliver_outbox,
    delivery.mark_delivered,
    ingest.ingest_feed_export,
    ingest.ingest_message_export,
    logs.build_activity_log,
    logs.compact_feed_log,
    users.upsert_first_seen,
    users.upsert_user_profiles,
    sketches.store_audience_sketches,
    buckets.stream_bucket_metrics,
    buckets.stream_anomaly_alerts,
    daily.stream_daily_report,
    daily.stream_app_dau,
    daily.stream_new_users,
    messages.stream_message_dedup,
    feed.stream_like_matching,
    feed.stream_trending_posts,
    feed.stream_feed_sessions,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    options = vars(build_parser().parse_args(argv))
    func = options.pop("function")
    rows_shown = options.pop("show")
    output_path = options.pop("output")
    result_df = func(spark or build_session(f"appvitals {func.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif rows_shown:
        result_df.show(rows_shown, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job and query."""
    parser = argparse.ArgumentParser(
        prog="appvitals", description="Product analytics for a feed and a messenger."
    )
    subparsers = parser.add_subparsers(required=True, metavar="KIND")
    _add_commands(
        subparsers.add_parser("run", help="run a job that stores its result"),
        JOBS,
        rows_shown=0,
    )
    _add_commands(
        subparsers.add_parser("query", help="query a folder of tables"),
        all_queries().values(),
        rows_shown=20,
    )
    return parser


def _utc_time(text: str) -> datetime:
    return resolve_run_time(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _connection_file(path: str) -> Database:
    """Load JDBC options from a JSON file, to keep passwords off the command line."""
    options = json.loads(Path(path).read_text(encoding="utf-8"))
    return Database(options.pop("url"), options)


# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (_utc_time, "YYYY-MM-DDTHH:MM"),
    timedelta: (_seconds, "SECONDS"),
    Database: (_connection_file, "JSON_FILE"),
    delivery.Sender: (pkgutil.resolve_name, "MODULE:FUNCTION"),
}


def _add_commands(
    parent: argparse.ArgumentParser,
    funcs: Iterable[Callable[..., DataFrame]],
    rows_shown: int,
) -> None:
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    for func in funcs:
        description = inspect.getdoc(func)
        command = subparsers.add_parser(
            func.__name__.removeprefix("run_"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(function=func)
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
        command.add_argument(
            "--show",
            type=int,
            default=rows_shown,
            metavar="N",
            help="print this many result rows",
        )
        command.add_argument(
            "--output",
            metavar="PATH",
            help="write the result to a new Parquet folder instead",
        )


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    origin = typing.get_origin(param_type)
    if origin in (types.UnionType, typing.Union, Sequence):
        param_type = typing.get_args(param_type)[0]
    converter, metavar = _OPTION_TYPES[param_type]
    kwargs = {
        "type": converter,
        "metavar": metavar,
        "nargs": "*" if origin is Sequence else None,
    }
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    if parameter.default is None:
        return kwargs
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}
