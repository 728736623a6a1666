"""Tests for numeric and time column expressions."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from appvitals.clock import bucket_start, resolve_run_time
from appvitals.functions.numbers import (
    abs_deviation,
    finite_or_null,
    ratio,
    relative_change,
    round_metric,
)
from appvitals.functions.times import (
    format_time,
    from_instant,
    seconds_between,
    shift_time,
    time_bucket,
    time_literal,
    to_instant,
)

# This local time does not exist in the test session's time zone because of the DST transition.
TIME_IN_DST_GAP = datetime(2024, 3, 31, 2, 44, 59, 999_999)


def evaluate(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def number(value):
    return F.lit(value).cast("double")


def test_division_by_zero_returns_null_by_default(spark):
    assert evaluate(
        spark,
        *(ratio(number(a), number(b)) for a, b in [(1, 4), (1, 0), (0, 0), (None, 1)]),
    ) == (
        0.25,
        None,
        None,
        None,
    )


def test_division_by_zero_supports_ieee_semantics(spark):
    quarter, pos_inf, neg_inf, undefined = evaluate(
        spark,
        *(
            ratio(F.lit(a), F.lit(b), on_zero="ieee")
            for a, b in [(1, 4), (1, 0), (-1, 0), (0, 0)]
        ),
    )
    assert (quarter, pos_inf, neg_inf) == (0.25, math.inf, -math.inf)
    assert math.isnan(undefined)


def test_rounding_is_half_even_on_the_scaled_double(spark):
    rounded = (
        round_metric(ratio(F.lit(a), F.lit(b)), 2)
        for a, b in [(9, 8), (203, 200), (49, 40)]
    )
    assert evaluate(spark, *rounded) == (1.12, 1.01, 1.23)


def test_relative_change_and_abs_deviation(spark):
    assert evaluate(
        spark, relative_change(F.lit(1), F.lit(4)), relative_change(F.lit(1), F.lit(0))
    ) == (-0.75, None)
    assert evaluate(
        spark, abs_deviation(F.lit(1), F.lit(4)), abs_deviation(F.lit(1), F.lit(0))
    ) == (0.75, None)


def test_finite_or_null_replaces_infinity_and_nan(spark):
    assert evaluate(
        spark, *(finite_or_null(number(value)) for value in (1, -math.inf, math.nan))
    ) == (1, None, None)


def test_time_functions_ignore_session_time_zone(spark):
    time = time_literal(TIME_IN_DST_GAP)
    assert evaluate(
        spark,
        time_bucket(time),
        from_instant(to_instant(time)),
        format_time(time, "minute"),
    ) == (
        datetime(2024, 3, 31, 2, 30),
        TIME_IN_DST_GAP,
        "2024-03-31 02:44",
    )
    assert evaluate(
        spark,
        seconds_between(shift_time(time, -timedelta(hours=2, milliseconds=500)), time),
    ) == (7200.5,)


def test_run_time_is_naive_utc():
    assert resolve_run_time(
        datetime(2024, 4, 1, 1, tzinfo=timezone(timedelta(hours=3)))
    ) == datetime(2024, 3, 31, 22)
    assert abs(resolve_run_time() - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        seconds=5
    )
    assert bucket_start(TIME_IN_DST_GAP) == datetime(2024, 3, 31, 2, 30)
