"""Small test datasets. All rows are synthetic, including the corrupted export lines."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from appvitals.sources.logs import conform_feed, conform_messages
from appvitals.sources.tables import DEFAULT_CHARTS, DEFAULT_METRICS

_TIMESTAMP_TYPE = pa.timestamp("us")
_BASE_FIELDS = [("time", _TIMESTAMP_TYPE), ("user_id", pa.int64())]
_ATTRIBUTE_FIELDS = [
    ("gender", pa.int32()),
    ("age", pa.int32()),
    ("os", pa.string()),
    ("source", pa.string()),
]
_TRAILING_FIELDS = [*_ATTRIBUTE_FIELDS, ("loaded_at", _TIMESTAMP_TYPE)]
_MEASURES = [
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
]
_EXPORT_SCHEMA = pa.schema(
    [("line_id", pa.int64()), ("file_name", pa.string()), ("raw_line", pa.string())]
)

SCHEMAS = {
    "feed_actions": pa.schema(
        [
            *_BASE_FIELDS,
            ("post_id", pa.int64()),
            ("action", pa.string()),
            *_TRAILING_FIELDS,
        ]
    ),
    "message_actions": pa.schema(
        [*_BASE_FIELDS, ("reciever_id", pa.int64()), *_TRAILING_FIELDS]
    ),
    "feed_export": _EXPORT_SCHEMA,
    "message_export": _EXPORT_SCHEMA,
    "metric_registry": pa.schema(
        [("metric", pa.string()), ("metric_label", pa.string())]
    ),
    "chart_panels": pa.schema(
        [("chart", pa.string()), ("panel", pa.int32()), ("metric", pa.string())]
    ),
    "report_history": pa.schema(
        [
            ("event_date", pa.date32()),
            ("dimension", pa.string()),
            ("dimension_value", pa.string()),
        ]
        + [(name, pa.int32()) for name in _MEASURES]
    ),
    "outbox_history": pa.schema(
        [
            ("channel", pa.string()),
            ("kind", pa.string()),
            ("period_start", _TIMESTAMP_TYPE),
        ]
        + [("item_key", pa.string()), ("text", pa.string())]
    ),
}

WORKED_EXAMPLE_RUN_TIME = datetime(2024, 2, 1, 11)


def to_datetime(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def feed_row(
    time,
    user=1,
    post=1,
    action="view",
    gender=1,
    age=25,
    os="iOS",
    source="ads",
    loaded_at=None,
) -> tuple:
    return (
        to_datetime(time),
        user,
        post,
        action,
        gender,
        age,
        os,
        source,
        to_datetime(loaded_at or time),
    )


def message_row(
    time, user=1, receiver=2, gender=1, age=25, os="iOS", source="ads", loaded_at=None
) -> tuple:
    return (
        to_datetime(time),
        user,
        receiver,
        gender,
        age,
        os,
        source,
        to_datetime(loaded_at or time),
    )


def make_export_rows(lines: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (line_id, "export.txt", line) for line_id, line in enumerate(lines, first_id)
    ]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True),
    )


def make_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return conform_feed(make_raw_df(spark, "feed_actions", rows))


def make_messages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return conform_messages(make_raw_df(spark, "message_actions", rows))


def deliver(directory: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Write the rows to a new Parquet file in the directory, simulating an upstream delivery."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), directory / f"{uuid4().hex}.parquet"
    )
    return str(directory)


def write_dataset(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to the directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def write_worked_example(directory: Path) -> str:
    """Write a dataset small enough to compute the expected results by hand.

    On 31 January, user 3 receives messages but sends none, user 2 sends from two operating systems and
    two traffic sources, and user 4 has no feed activity.
    """
    user2_attrs = (0, 30, "Android", "organic")
    user3_attrs = (1, 30, "Android", "organic")
    feed = [
        feed_row("2024-01-01 10:00:00", 1, 1),
        feed_row("2024-01-24 10:00:00", 1, 1),
        feed_row("2024-01-24 10:01:00", 1, 1, "like"),
        feed_row("2024-01-24 11:00:00", 2, 2, "view", *user2_attrs),
        feed_row("2024-01-30 23:59:59", 1, 2),
        feed_row("2024-01-31 00:00:00", 1, 3),
        feed_row("2024-01-31 00:14:59", 1, 3, "like"),
        feed_row("2024-01-31 00:15:00", 2, 3, "view", *user2_attrs),
        feed_row("2024-01-31 00:20:00", 3, 4, "view", *user3_attrs),
        feed_row("2024-01-31 01:00:00", 3, 4, "like", *user3_attrs),
        feed_row("2024-02-01 00:00:00", 1, 5),
    ]
    messages = [
        message_row("2024-01-30 12:00:00", 3, 1, *user3_attrs),
        message_row("2024-01-31 09:00:00", 1, 2),
        message_row("2024-01-31 09:01:00", 1, 2),
        message_row("2024-01-31 09:02:00", 1, 3),
        message_row("2024-01-31 09:20:00", 2, 1, *user2_attrs),
        message_row("2024-01-31 09:21:00", 2, 3, 0, 30, "iOS", "ads"),
        message_row("2024-01-31 09:40:00", 4, 1, 0, 25, "iOS", "ads"),
    ]
    return write_dataset(directory, feed_actions=feed, message_actions=messages)


def write_edge_case_dataset(directory: Path, seed: int = 1) -> str:
    """Write a dataset with nulls, duplicates, ties, extreme IDs, unusual strings and timestamps at or near every boundary."""
    rng = random.Random(seed)
    feed, messages = generate_edge_case_logs(rng)
    panels = [
        ("app", 9, "dau_total"),
        ("app", 9, "dau"),
        ("feed_week", 5, "event_date"),
        ("other", 1, "DAU_IOS"),
    ]
    for chart, layout in DEFAULT_CHARTS.items():
        panels += [
            (chart, panel_number, metric)
            for panel_number, panel in enumerate(layout, 1)
            for metric in panel
        ]
    report = [
        (
            day,
            "os",
            rng.choice(["iOS", "iOS ", ""]),
            *rng.choices([0, 1, 2**31 - 1], k=6),
        )
        for day in (
            date(2023, 12, 31),
            date(2024, 3, 22),
            date(2024, 3, 31),
            date(2024, 4, 1),
        )
        for _ in range(6)
    ]
    outbox = [
        ("team", "feed_digest", to_datetime("2024-03-30"), "digest", None),
        ("team", "feed_digest", to_datetime("2024-03-30"), "digest", "sent twice"),
        (
            "team",
            "feed_digest",
            to_datetime("2024-03-29 00:00:01"),
            "digest",
            "not at midnight",
        ),
        ("team", "feed_digest", to_datetime("2024-03-28"), "Digest", "another key"),
        (
            "Team/2 = 50%",
            "feed_digest",
            to_datetime("2024-03-31"),
            "digest",
            "another channel",
        ),
        (
            "007",
            "alert",
            to_datetime("2024-03-31 02:00"),
            "feed_dau",
            "a channel like a number",
        ),
        ("", "", to_datetime("2024-03-31 02:00"), "", "no channel"),
        *(
            (
                "team",
                "alert",
                to_datetime("2024-03-31") + step * timedelta(minutes=15),
                "feed_views",
                "",
            )
            for step in range(96)
        ),
    ]
    return write_dataset(
        directory,
        feed_actions=feed,
        message_actions=messages,
        feed_export=make_export_rows(_generate_edge_case_feed_lines(rng)),
        message_export=make_export_rows(_generate_edge_case_message_lines(rng)),
        metric_registry=[
            *list(DEFAULT_METRICS.items())[1:],
            ("no_such_metric", "Nothing"),
        ],
        chart_panels=panels,
        report_history=report + report[:5],
        outbox_history=outbox,
    )


def generate_edge_case_logs(
    rng: random.Random, size: int = 2400
) -> tuple[list[tuple], list[tuple]]:
    days = [
        to_datetime("2024-04-01") - timedelta(days=days_ago)
        for days_ago in (61, 38, 32, 31, 30, 20, 14, 8, 7, 6, 5, 4, 3, 2, 1, 0)
    ]
    users = [7, 7, 7, 7, None, 0, -5, 2**63 - 1, -(2**63), *range(100, 140)]
    load_delays = [0] * 12 + [
        5,
        60,
        899,
        900,
        901,
        3600,
        3601,
        86_400,
        86_401,
        200_000,
        -30,
    ]
    event_gaps = [
        timedelta(minutes=minutes)
        for minutes in (0, 1, 10, 10, 30, 24 * 60, 7 * 24 * 60)
    ]
    feed, messages = [], []
    for _ in range(size):
        day_index = int(len(days) * rng.random() ** 0.6)
        known_users = users[: 8 + day_index * 5 // 2]
        time = days[day_index] + timedelta(
            hours=rng.choice([0, 2, 2, 10, 10, 11, 23]),
            minutes=rng.choice([0, 0, 10, 15, 30, 45, 50]),
            microseconds=rng.choice([0, 0, 0, 0, 1, -1, 500_000, 1_000_000]),
        )
        loaded_at = time + timedelta(seconds=rng.choice(load_delays))
        time = to_datetime(
            rng.choices(
                [time, None, "1970-01-01", "1969-12-31 23:50", "2031-07-09"],
                [300, 6, 1, 1, 1],
            )[0]
        )
        user = 7 if rng.random() < 0.25 else rng.choice(known_users)
        attributes = (
            rng.choice([0, 1, 1, 1, -1, None]),
            rng.choice([25, 25, 25, 25, 255, None]),
            rng.choice(
                ["iOS"] * 6
                + ["Android"] * 4
                + ["ios", "Android ", "", "unknown", None, "～", "\U0001f331"]
            ),
            rng.choice(["ads"] * 5 + ["organic"] * 5 + ["Ads", "", None, "x" * 2000]),
        )
        if rng.random() < 0.65:
            action = rng.choice(["view"] * 8 + ["like"] * 5 + ["View", "like ", None])
            log = feed
            row = (
                time,
                user,
                rng.choice([1, 1, 1, 1, 2**40, None, *range(2, 16)]),
                action,
            )
        else:
            log = messages
            row = (time, user, rng.choice(known_users + [user, 999]))
        log.append((*row, *attributes, loaded_at))
        if rng.random() < 0.1:
            log.append(
                (
                    *row,
                    *attributes,
                    loaded_at + timedelta(seconds=rng.choice([0, 600, 80_000])),
                )
            )
        if time and rng.random() < 0.4:
            gap = rng.choice(event_gaps) + timedelta(
                microseconds=rng.choice([0, 0, 1, -1])
            )
            follow_up = (user, row[2], "like") if log is feed else (row[2], user)
            log.append(
                (time + gap, *follow_up, *attributes, max(loaded_at, time) + gap)
            )
    spike_rows = [feed_row("2024-04-01 10:50", 100 + i % 30, 3) for i in range(300)]
    return feed + spike_rows, messages


_EDGE_CASE_TIMES = [
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "2024-3-1 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00.5",
    "2024-03-01 10:00:00\n",
    "0000-01-01 00:00:00",
    "1500-06-01 00:00:00",
    "9999-12-31 23:59:59",
    "time",
    "",
]
_EDGE_CASE_NUMBERS = [
    "-0",
    "007",
    "+1",
    " 1",
    "1\n",
    "1.0",
    "1e3",
    "",
    "-",
    "４",
    "2147483648",
    str(2**63),
    str(-(2**63)),
]


def _generate_edge_case_feed_lines(rng: random.Random) -> list[str | None]:
    lines = [None, "", "\t" * 7, "\t" * 8, "a,b", "time\tuser_id"]
    for _ in range(300):
        fields = ["2024-03-31 02:30:00", "1", "2", "view", "0", "30", "iOS", "ads"]
        for position in rng.sample(range(8), rng.choice([0, 1, 1, 2])):
            edge_values = _EDGE_CASE_TIMES if position == 0 else _EDGE_CASE_NUMBERS
            fields[position] = rng.choice(
                [*edge_values, "\\N", "\\N", '"quoted"', "\\\\N"]
            )
        lines.append("\t".join(fields))
    return lines


def _generate_edge_case_message_lines(rng: random.Random) -> list[str | None]:
    valid_record = {
        "time": "2024-03-31 02:30:00",
        "user_id": 1,
        "reciever_id": "2",
        "os": "iОS \U0001f331",
        "source": 'a "b"',
    }
    valid_json = json.dumps(valid_record)
    lines = [
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        "5",
        '"text"',
        f"[{valid_json}]",
        f" {valid_json} ",
    ]
    lines += [valid_json[:-1], valid_json.replace('"', "'")]
    for _ in range(300):
        record = dict(valid_record)
        for field in rng.sample(
            ["time", "user_id", "receiver_id", "reciever_id", "age", "Age", "extra"], 2
        ):
            edge_values = (
                [*_EDGE_CASE_TIMES, valid_record["time"], 1709802000]
                if field == "time"
                else [*_EDGE_CASE_NUMBERS, 3, 4, 2**40, 1.5, True]
            )
            record[field] = rng.choice([*edge_values, None, None, [1], {"age": 1}])
        lines.append(json.dumps(record, ensure_ascii=rng.random() < 0.5))
    return lines
