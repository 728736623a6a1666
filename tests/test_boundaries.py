"""Boundary-value tests that check queries against hand-computed results at and next to each boundary.

A query and its reference SQL could misinterpret a definition in the same way, so these small synthetic
cases provide an independent check.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from appvitals.queries.catalog import all_queries
from tests.comparing import collect_sorted
from tests.datasets import to_datetime, feed_row, message_row, write_dataset

TICK = timedelta(microseconds=1)
QUARTER = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NOON = to_datetime("2024-03-04 12:00")

view = feed_row
like = partial(feed_row, action="like")
message = message_row


def day(offset: int = 0) -> date:
    return (NOON + offset * DAY).date()


def make_series_rows(
    counts: list[int],
    row_factory=view,
    start: datetime = NOON,
    step: timedelta = QUARTER,
) -> list[tuple]:
    return [
        row_factory(start + i * step)
        for i, count in enumerate(counts)
        for _ in range(count)
    ]


def make_report_row(
    offset: int, dimension: str, value: str, views: int, likes: int = 0
) -> tuple:
    return day(offset), dimension, value, views, likes, 0, 0, 0, 0


@dataclass(frozen=True)
class Case:
    columns: str
    expected: list[tuple]
    feed: list[tuple] = field(default_factory=list)
    messages: list[tuple] = field(default_factory=list)
    report: list[tuple] = field(default_factory=list)
    where: str = "true"


# These five counts have Q1 = 2 and Q3 = 3, giving an upper IQR fence of exactly 8.
BASELINE = [1, 2, 2, 3, 4]
SLICES = (("gender", "1"), ("age", "25"), ("os", "iOS"))

CASES = {
    "report_reconciliation": Case(
        "event_date status",
        [
            (day(0), "current"),
            (day(1), "stale"),
            (day(2), "missing"),
            (day(3), "no_logs"),
        ],
        feed=make_series_rows([1, 1, 1], step=DAY),
        report=[
            make_report_row(offset, *segment, 1)
            for offset in (0, 1, 1, 3)
            for segment in SLICES
        ],
    ),
    "report_history_repair": Case(
        "dimension_value views likes copies versions",
        [("iOS", 5, 2, 4, 3), ("iOS ", 1, 0, 1, 1)],
        report=[
            *(
                make_report_row(0, "os", "iOS", *metrics)
                for metrics in [(5, 1), (5, 2), (4, 9), (4, 9)]
            ),
            make_report_row(0, "os", "iOS ", 1),
        ],
    ),
    "late_event_restatement": Case(
        "views added_views added_messages_sent added_users_sent",
        [(2, 1, 1, 0)],
        feed=[
            view(NOON, loaded_at=NOON + 12 * HOUR + delay) for delay in (0 * TICK, TICK)
        ]
        + [view(NOON + DAY)],
        messages=[message(NOON), message(NOON, loaded_at=NOON + DAY)],
        where="dimension = 'os'",
    ),
    "feed_user_daily": Case(
        "user_id os views likes",
        [(None, "iOS", 1, 0), (1, "iOS", 2, 0), (1, "ios", 0, 0)],
        feed=[
            *[view(to_datetime("2024-04-01") - TICK)] * 2,
            view("2024-04-01"),
            view(NOON, None),
            view(NOON, 1, 1, "View", os="ios"),
        ],
    ),
    "user_daily_activity": Case(
        "user_id age views messages_received messages_sent users_received users_sent",
        [
            (None, 25, 0, 0, 0, 0, 0),
            (1, None, 1, 2, 3, 1, 2),
            (1, 25, 0, 2, 3, 1, 2),
            (2, 25, 1, 0, 0, 0, 0),
        ],
        feed=[view(NOON, age=None), view(NOON, 2)],
        messages=[
            message(NOON, 1, 2, age=None),
            message(NOON, 1, 1),
            message(NOON, 1, None),
            message(NOON, None, 1),
        ],
    ),
    "messenger_intraday": Case(
        "t_hm mssg_dau mssg_mpu",
        [("00:00", 8, 1.12), ("10:45", 0, None)],
        messages=[
            *(message("2024-03-31", user) for user in [0, *range(8)]),
            *(
                message(to_datetime(time) - TICK, None)
                for time in ("2024-03-31", "2024-04-01 11:00")
            ),
            message("2024-04-01 11:00"),
        ],
    ),
    "anomaly_incidents": Case(
        "start_time end_time alerts metrics",
        [
            (
                to_datetime("2024-03-04 23:45"),
                to_datetime("2024-03-05 00:15"),
                4,
                "mssg_messages,mssg_mpu",
            ),
            (
                to_datetime("2024-03-05 00:30"),
                to_datetime("2024-03-05 00:45"),
                2,
                "mssg_messages,mssg_mpu",
            ),
        ],
        messages=make_series_rows(
            [1, 1, 1, 1, 1, 2, 3, 0, 50], message, to_datetime("2024-03-04 22:30")
        ),
    ),
    "anomaly_parameter_sweep": Case(
        "a n judged high_alerts",
        [(1.5, 5, 1, 1), (1.5, 8, 0, 0), (3.0, 5, 1, 0), (3.0, 8, 0, 0)],
        feed=make_series_rows([*BASELINE, 6]),
        where="metric = 'feed_views' AND a < 5 AND n IN (5, 8)",
    ),
    "seasonal_anomaly_alerts": Case(
        "t_15m value upper",
        [(NOON + 5 * DAY, 9, 8)],
        feed=[
            *make_series_rows([*BASELINE, 9], step=DAY),
            *make_series_rows([*BASELINE, 8], start=NOON + HOUR, step=DAY),
            *make_series_rows([*BASELINE, 0, 30], start=NOON + 2 * HOUR, step=DAY),
        ],
        where="metric = 'feed_views'",
    ),
    "segment_anomaly_alerts": Case(
        "dimension_value metric value upper",
        [("unknown", "feed_views", 9, 8)],
        feed=[
            *make_series_rows([*BASELINE, 8]),
            *make_series_rows([*BASELINE, 8], partial(view, os=None)),
            view(NOON + 5 * QUARTER, os="unknown"),
        ],
        where="dimension = 'os'",
    ),
    "sender_burst_alerts": Case(
        "user_id event_date messages receivers upper",
        [(2, day(7), 9, 0, 8)],
        messages=make_series_rows([*BASELINE, 8], message, step=DAY)
        + make_series_rows(
            [*BASELINE, 0, 0, 9], partial(message, user=2, receiver=None), step=DAY
        ),
    ),
    "anomaly_schedule_replay": Case(
        "run_time value",
        [(to_datetime("2024-04-01 10:45"), 9), (to_datetime("2024-04-01 11:00"), 10)],
        feed=make_series_rows([*BASELINE, 8], start=to_datetime("2024-04-01 09:00"))
        + [
            view("2024-04-01 10:15", loaded_at=to_datetime("2024-04-01 10:45") + delay)
            for delay in (0 * TICK, TICK)
        ],
        where="metric = 'feed_views'",
    ),
    "outage_gaps": Case(
        "gap_start quarter_hours rows_before ongoing",
        [
            (to_datetime("2024-04-01 10:15"), 1, 2, False),
            (to_datetime("2024-04-01 10:45"), 1, 1, True),
        ],
        feed=make_series_rows(
            [1, 2, 0, 1], start=to_datetime("2024-04-01 10:00") - TICK
        )
        + [view("2024-04-01 11:00")],
    ),
    "log_quality_audit": Case(
        "row_count no_time odd_action odd_os late_rows future_rows repeated_rows",
        [(6, 2, 1, 2, 1, 1, 1)],
        feed=[
            *(
                view(time, loaded_at=NOON)
                for time in (NOON - QUARTER, NOON - QUARTER - TICK, NOON + TICK)
            ),
            *(view(None, os=None, loaded_at=time) for time in (NOON, NOON + HOUR)),
            view(NOON, action="view "),
        ],
    ),
    "time_extent": Case(
        "row_count wrong_clock_rows first_time last_time idle_seconds",
        [(3, 2, NOON, NOON, 0)],
        feed=[
            view(time, loaded_at="2024-04-01 11:07")
            for time in (NOON, "1970-01-01", "2031-01-01")
        ]
        + [view(to_datetime("2024-04-01 11:07") + TICK)],
    ),
    "feed_log_compaction": Case(
        "time os loaded_at copies",
        [(None, None, NOON, 2), (NOON, "iOS", NOON, 1), (NOON, "iOS ", NOON, 1)],
        feed=[
            *(view(None, os=None, loaded_at=time) for time in (NOON + DAY, NOON)),
            view(NOON),
            view(NOON, os="iOS "),
        ],
    ),
    "first_seen_upsert": Case(
        "source first_date inserted_in updated_in",
        [(None, date(2024, 2, 1), 2, 2), ("ads", date(2024, 1, 1), 1, 3)],
        feed=[
            view(to_datetime("2024-03-01") - TICK),
            *(
                view("2024-02-01", source=None, loaded_at=f"2024-03-{n}")
                for n in ("01", "31")
            ),
        ],
        messages=[message("2024-01-01", loaded_at="2024-03-31")],
    ),
    "user_profile_upsert": Case(
        "gender age first_time last_time feed_rows messages_sent",
        [(0, None, NOON - DAY, NOON, 2, 1)],
        feed=[
            view(NOON, gender=0, age=None),
            view(NOON - DAY, gender=1, loaded_at="2024-04-01"),
        ],
        messages=[message(NOON, gender=None, age=99, loaded_at="2024-04-01")],
    ),
    "user_attribute_history": Case(
        "version age valid_from valid_to active_days",
        [
            (1, None, day(0), day(6), 2),
            (2, 25, day(6), day(7), 1),
            (3, None, day(7), None, 1),
        ],
        feed=[
            *make_series_rows(
                [1, 0, 0, 0, 0, 1, 1, 1], partial(view, age=None), step=DAY
            ),
            view(NOON - TICK),
            view(NOON + 6 * DAY),
        ],
    ),
    "segment_trend": Case(
        "dau to_dau_day_ago to_dau_week_ago to_dau_month_ago",
        [(2, None, 1.0, 1.0)],
        feed=[view(NOON - days_ago * DAY, os=None) for days_ago in (0, 2, 7, 30)],
        messages=[message(NOON, user, os="unknown") for user in (1, 2)],
        where="dimension = 'os' AND event_date = '2024-03-04'",
    ),
    "audience_cube": Case(
        "grouped_by os users views messages",
        [("all", None, 1, 2, 1), ("os", None, 1, 0, 1), ("os", "iOS", 1, 2, 0)],
        feed=[view(NOON), view(NOON), view(NOON, None)],
        messages=[message(NOON, os=None)],
        where="grouped_by IN ('all', 'os')",
    ),
    "rolling_active_users": Case(
        "dau wau mau stickiness",
        [(1, 2, 4, 0.25)],
        feed=[view(NOON - days_ago * DAY, days_ago) for days_ago in (0, 6, 7, 29, 30)],
        where="event_date >= '2024-03-04'",
    ),
    "cohort_retention": Case(
        "source day_number cohort_size retention",
        [(None, 0, 1, 1.0), ("ads", 0, 2, 1.0), ("ads", 1, 2, 0.5)],
        feed=[view(NOON + 12 * HOUR - TICK), view(NOON, 2)],
        messages=[message(NOON + 12 * HOUR, source=None)],
    ),
    "weekly_user_flow": Case(
        "week_start new_users retained_users returned_users gone_users",
        [
            (day(-7), 1, 0, 0, 0),
            (day(0), 0, 1, 0, 0),
            (day(7), 0, 0, 0, 1),
            (day(21), 0, 0, 1, 0),
        ],
        feed=[
            view(to_datetime("2024-03-04") - TICK),
            view("2024-03-04"),
            view("2024-03-31"),
        ],
    ),
    "service_overlap": Case(
        "feed_only messenger_only both_services receive_only unreported_messages",
        [(1, 1, 1, 1, 2)],
        feed=[view(NOON, 1), view(NOON, 2), view(NOON, None)],
        messages=[
            message(NOON, 1, 2),
            message(NOON, None, 2),
            message(NOON, 3, 1),
            message(NOON, 3, None),
        ],
    ),
    "local_period_kpis": Case(
        "period_start views",
        [(date(2024, 3, 30), 1), (date(2024, 3, 31), 2), (date(2024, 4, 1), 1)],
        feed=[
            view(to_datetime(time) - n * TICK)
            for time in ("2024-03-30 23:00", "2024-03-31 22:00")
            for n in (0, 1)
        ],
        where="grain = 'day'",
    ),
    "intraday_pace": Case(
        "users_so_far views_so_far to_views_week_ago",
        [(0, 0, None), (1, 1, None), (1, 3, 2.0)],
        feed=[view(NOON - TICK), view(NOON), view(NOON), view(NOON - 7 * DAY)],
        where="t_15m BETWEEN TIMESTAMP_NTZ '2024-03-04 11:30' AND TIMESTAMP_NTZ '2024-03-04 12:00'",
    ),
    "ctr_change_breakdown": Case(
        "event_date dimension_value total_effect mix_effect rate_effect",
        [(day(1), "iOS", -0.5, -0.25, -0.25), (day(1), "unknown", 0.5, 0.0, 0.5)],
        feed=[
            *make_series_rows([2, 1, 0, 1], step=DAY),
            like(NOON),
            view(NOON + DAY, os=None),
            like(NOON + DAY, os="unknown"),
        ],
        where="dimension = 'os'",
    ),
    "ctr_confidence_interval": Case(
        "users ctr std_error ctr_low",
        [(1, 0.0, None, None), (2, 0.5, 0.5, -0.48)],
        feed=[
            view(NOON, 1),
            like(NOON, 1),
            view(NOON, 2),
            view(NOON + DAY),
            like(NOON + 2 * DAY),
        ],
    ),
    "engagement_distribution": Case(
        "users mean_value q25 q50 q99 max_value",
        [(3, 2.0, 0.5, 1.0, 4.92, 5)],
        feed=[view(NOON, 1, action="share"), view(NOON, 2), *[view(NOON, 3)] * 5],
        where="measure = 'views'",
    ),
    "user_sessions": Case(
        "start_time row_count messages",
        [(NOON, 2, 1), (NOON + HOUR + TICK, 1, 0)],
        feed=[view(NOON), view(NOON + HOUR + TICK)],
        messages=[message(NOON + HOUR / 2)],
    ),
    "activation_funnel": Case(
        "users viewed liked messaged",
        [(7, 6, 4, 3)],
        feed=[
            *(row_factory(NOON, 1) for row_factory in (view, like)),
            *(like(NOON, 2), view(NOON + TICK, 2), like(NOON + 168 * HOUR, 2)),
            *(like(NOON, 3), view(NOON + 168 * HOUR, 3)),
            *(view(NOON, 4), like(NOON + HOUR, 4)),
            *(like(NOON + hours * HOUR, 5) for hours in (0, 160, 163, 167)),
            view(NOON + 162 * HOUR, 5),
            *(view(NOON, 6), view(NOON + 167 * HOUR, 6), like(NOON + 168 * HOUR, 6)),
            *(view(NOON, 7), like(NOON + 163 * HOUR, 7)),
        ],
        messages=[
            message(NOON, 1),
            *(message(NOON + delay, 4) for delay in (HOUR - TICK, 168 * HOUR)),
            *(message(NOON + hours * HOUR, 5) for hours in (161, 164, 169)),
            *(message(NOON + hours * HOUR, 7) for hours in (161, 164, 168)),
        ],
    ),
    "like_attribution": Case(
        "like_time view_time delay_seconds prior_views",
        [
            (NOON - TICK, None, None, 0),
            (NOON, NOON, 0, 1),
            (NOON + 9 * DAY, NOON + DAY, 8 * 86_400, 2),
        ],
        feed=[
            *make_series_rows([2, 1], step=DAY),
            like(NOON - TICK),
            like(NOON),
            like(NOON),
            like(NOON + 9 * DAY),
        ],
    ),
    "top_posts_daily": Case(
        "place post_id viewers view_share",
        [
            (1, 15, 1, 0.125),
            (2, 14, 1, 0.0625),
            *((post + 2, post, 1, 0.0625) for post in range(1, 9)),
        ],
        feed=[
            *(view(NOON, post=post) for post in [*range(1, 16), 15]),
            like(NOON, post=14),
            like(NOON + DAY),
        ],
    ),
    "post_lifecycle": Case(
        "views likes viewers half_time first_day_views",
        [
            (3, 0, 1, NOON, 3),
            (3, 0, 1, NOON + QUARTER + DAY - TICK, 2),
            (4, 1, 2, NOON + DAY - TICK, 2),
        ],
        feed=[
            *(
                view(NOON),
                view(NOON + DAY - TICK),
                *[view(NOON + DAY, 2)] * 2,
                like(NOON - DAY, 3),
                like(NOON, post=2),
            ),
            *(
                view(NOON + QUARTER + delay, post=3)
                for delay in (0 * TICK, DAY - TICK, DAY)
            ),
            *make_series_rows([2, 0, 1], partial(view, post=4), step=HOUR),
        ],
    ),
    "contact_edges": Case(
        "event_date sender_id receiver_id is_new is_mutual",
        [
            (day(0), 1, 1, True, True),
            (day(0), 1, 2, True, False),
            (day(1), 1, 2, False, True),
            (day(1), 2, 1, True, True),
        ],
        messages=[
            message(NOON, 1, 1),
            *make_series_rows([1, 1], message, step=DAY),
            message(NOON + 12 * HOUR, 2, 1),
        ],
    ),
    "contact_degrees": Case(
        "user_id messages_sent messages_received users_sent users_received mutual_contacts",
        [(1, 3, 2, 2, 2, 1), (2, 1, 2, 1, 1, 1)],
        messages=[
            message(None, *pair, loaded_at=NOON)
            for pair in [(1, 1), (1, 2), (2, 1), (1, None), (None, 2)]
        ],
    ),
    "message_reply_times": Case(
        "messages answered median_seconds",
        [(5, 2, 84_600)],
        messages=[
            *(
                message(NOON, *pair)
                for pair in [(1, 2), (3, 4), (5, 6), (6, 5), (7, 7)]
            ),
            *(
                message(NOON + HOUR, 1, 2),
                message(NOON + DAY, 2, 1),
                message(NOON + DAY + TICK, 4, 3),
            ),
        ],
        where="event_date = '2024-03-04'",
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Return a future for each selected case. Cases run concurrently because a single one leaves most cores idle."""

    def run_case(name: str, output_dir) -> list[tuple]:
        case = CASES[name]
        data_dir = write_dataset(
            output_dir,
            feed_actions=case.feed,
            message_actions=case.messages,
            report_history=case.report,
        )
        return collect_sorted(
            all_queries()[name](spark.newSession(), data_dir).filter(case.where),
            *case.columns.split(),
        )

    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in case_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    actual = [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in results[name].result()
    ]
    assert actual == CASES[name].expected
