"""Tests against hand-computed results, to catch logic errors shared by the DataFrame plans and their reference SQL."""

from datetime import date, datetime

from appvitals.queries import anomalies, digests, reports
from tests.comparing import collect_sorted
from tests.datasets import WORKED_EXAMPLE_RUN_TIME


def january(day: int) -> date:
    return date(2024, 1, day)


def test_dimension_report_counts_a_sender_once_per_attribute_combination(
    spark, worked_dir
):
    report_df = reports.daily_dimension_report(
        spark, worked_dir, WORKED_EXAMPLE_RUN_TIME
    )
    assert collect_sorted(report_df) == [
        (january(31), "age", "25", 1, 1, 2, 4, 2, 3),
        (january(31), "age", "30", 2, 1, 4, 4, 2, 4),
        (january(31), "gender", "0", 1, 0, 4, 5, 2, 5),
        (january(31), "gender", "1", 2, 2, 2, 3, 2, 2),
        (january(31), "os", "Android", 2, 1, 2, 2, 1, 2),
        (january(31), "os", "iOS", 1, 1, 4, 6, 3, 5),
    ]


def test_dau_counts_user_under_each_os(spark, worked_dir):
    trend_df = digests.app_dau_trend(spark, worked_dir, WORKED_EXAMPLE_RUN_TIME)
    assert collect_sorted(
        trend_df, "event_date", "dau_total", "dau_ios", "dau_drd"
    ) == [
        (january(1), 1, 1, 0),
        (january(24), 2, 1, 1),
        (january(30), 2, 1, 1),
        (january(31), 4, 3, 2),
    ]


def test_user_counts_as_new_once_per_source(spark, worked_dir):
    trend_df = digests.new_users_trend(spark, worked_dir, WORKED_EXAMPLE_RUN_TIME)
    assert collect_sorted(
        trend_df, "event_date", "new_users", "new_users_ads", "new_users_org"
    ) == [
        (january(1), 1, 1, 0),
        (january(24), 1, 0, 1),
        (january(30), 1, 0, 1),
        (january(31), 2, 2, 0),
    ]


def test_period_changes_use_calendar_days_and_are_null_for_zero_baseline(
    spark, worked_dir
):
    trend_by_date = {
        row.event_date: row
        for row in digests.feed_trend(
            spark, worked_dir, WORKED_EXAMPLE_RUN_TIME
        ).collect()
    }

    def get_changes(day: int, metric: str) -> list:
        return [
            trend_by_date[january(day)][f"to_{metric}_{period}_ago"]
            for period in ("day", "week", "month")
        ]

    assert get_changes(31, "dau_feed") == [2.0, 0.5, 2.0]
    assert get_changes(31, "likes_feed") == [None, 1.0, None]
    assert get_changes(30, "dau_feed") == [None, None, None]


def test_overview_excludes_dates_without_messages(spark, worked_dir):
    overview_df = digests.app_week_overview(spark, worked_dir, WORKED_EXAMPLE_RUN_TIME)
    assert collect_sorted(overview_df, "event_date", "events_app") == [
        (january(30), 2),
        (january(31), 11),
    ]


def test_overview_ends_on_latest_feed_date(spark, worked_dir):
    assert collect_sorted(
        digests.app_week_overview(spark, worked_dir, datetime(2024, 2, 20)),
        "event_date",
    ) == [
        (january(30),),
        (january(31),),
    ]
    assert collect_sorted(
        digests.app_week_overview(spark, worked_dir, datetime(2024, 3, 2)), "event_date"
    ) == [(january(31),)]


def test_intraday_includes_only_closed_non_empty_buckets(spark, worked_dir):
    def collect_buckets(as_of: datetime) -> list[tuple]:
        return [
            (row.t_hm, row.feed_ctr)
            for row in anomalies.feed_intraday(spark, worked_dir, as_of).collect()
        ]

    earlier_buckets = [("23:45", 0.0), ("00:00", 1.0), ("00:15", 0.0)]
    assert collect_buckets(datetime(2024, 1, 31, 1, 7)) == earlier_buckets
    assert collect_buckets(datetime(2024, 1, 31, 1, 15)) == [
        *earlier_buckets,
        ("01:00", None),
    ]
