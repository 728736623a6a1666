"""Week-ahead forecast of hourly views, likes and messages.

The forecast is the product of three fitted components: a linear trend of the daily totals, a day-of-week
seasonal factor, and each hour's share of the daily total. The model is fitted on the full history. Day weights
decay with age and drop to almost zero for days far below typical volume, such as outages and spurious dates
caused by incorrect clocks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.clock import DAY, HOUR, WEEK, midnight
from appvitals.functions.aggregates import sum_columns
from appvitals.functions.columns import ColumnOrName, as_column
from appvitals.functions.events import activity_counts
from appvitals.functions.numbers import ratio
from appvitals.functions.times import time_bucket, time_literal
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.periods import filter_dates
from appvitals.workspace import checkpointed

_METRICS = ["views", "likes", "messages"]
# Days below this fraction of the typical daily total are steeply down-weighted.
_NORMAL_DAY_FRACTION = 0.5


def traffic_forecast(
    activity: DataFrame, cutoff: date, days: int = 7, half_life: timedelta = 8 * WEEK
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` counts per metric and hour for ``days`` days from ``cutoff``."""
    events = filter_dates(
        filter_valid_events(activity), None, cutoff + (days - 1) * DAY
    )
    counts = events.groupBy(time_bucket("time", HOUR).alias("hour_start")).agg(
        *activity_counts()
    )
    hourly = checkpointed(counts).unpivot("hour_start", _METRICS, "metric", "actual")

    calendar_cols = {
        "day": F.date_diff(F.to_date("hour_start"), F.lit(cutoff)),
        "hour": F.hour("hour_start"),
    }
    history = hourly.withColumns(calendar_cols).filter(F.col("day") < 0)
    weighted_days = checkpointed(_weighted_days(history, half_life))
    trend, seasonality = _fit_trend_and_seasonality(weighted_days)
    hour_shares = _hourly_shares(
        history.join(weighted_days.drop("actual"), ["metric", "day"])
    )

    start = midnight(cutoff)
    hours = F.sequence(
        time_literal(start), time_literal(start + days * DAY - HOUR), F.lit(HOUR)
    )
    grid = (
        activity.sparkSession.tvf.explode(F.lit(_METRICS))
        .toDF("metric")
        .withColumn("hour_start", F.explode(hours))
    )
    forecast = (
        _trend_value() * F.coalesce("weekday_factor", F.lit(1.0)) * F.col("hour_share")
    )
    return (
        grid.withColumns(calendar_cols)
        .withColumn("weekday", F.pmod("day", 7))
        .join(trend, "metric", "left")
        .join(seasonality, ["metric", "weekday"], "left")
        .join(hour_shares, ["metric", "hour"], "left")
        .join(hourly, ["metric", "hour_start"], "left")
        .select("metric", "hour_start", "actual", forecast.alias("forecast"))
        .fillna(0)
    )


def _weighted_days(history: DataFrame, half_life: timedelta) -> DataFrame:
    """Return daily totals with a ``weight``. The typical total is their mean, weighted by volume and recency."""
    by_metric = Window.partitionBy("metric")
    actual = F.col("actual")
    freshness = F.col("freshness")
    typical = F.sum(freshness * actual * actual).over(by_metric) / F.sum(
        freshness * actual
    ).over(by_metric)
    return (
        history.groupBy("metric", "day")
        .agg(*sum_columns("actual"))
        .filter(actual > 0)
        .withColumn(
            "freshness",
            F.pow(
                0.5, (F.max("day").over(by_metric) - F.col("day")) / (half_life / DAY)
            ),
        )
        .withColumn(
            "weight",
            freshness
            * F.pow(F.least(actual / typical / _NORMAL_DAY_FRACTION, F.lit(1.0)), 4),
        )
    )


def _fit_trend_and_seasonality(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    def mean(value: ColumnOrName) -> Column:
        return _weighted_total(value) / F.sum("weight")

    day = F.col("day").cast("double")
    actual = F.col("actual")
    # Adding 1 to the variance regularizes the slope towards zero when there are too few days to estimate a trend.
    slope = (mean(day * actual) - mean(day) * mean(actual)) / (
        mean(day * day) - mean(day) * mean(day) + 1
    )
    trend = daily.groupBy("metric").agg(
        (mean(actual) - slope * mean(day)).alias("level"), slope.alias("slope")
    )
    weekdays = (
        daily.join(trend, "metric")
        .groupBy("metric", F.pmod("day", 7).alias("weekday"))
        .agg(
            ratio(_weighted_total(actual), _weighted_total(_trend_value())).alias(
                "own"
            ),
            *sum_columns("weight")
        )
    )
    # Shrink the factor towards 1 for weekdays observed only during outages.
    confidence = F.col("weight") / (F.col("weight") + 0.01)
    return trend, weekdays.select(
        "metric",
        "weekday",
        (1 + confidence * (F.col("own") - 1)).alias("weekday_factor"),
    )


def _weighted_total(value: ColumnOrName) -> Column:
    return F.sum(F.col("weight") * as_column(value))


def _hourly_shares(history: DataFrame) -> DataFrame:
    totals = history.groupBy("metric", "hour").agg(
        _weighted_total("actual").alias("actual")
    )
    share = ratio("actual", F.sum("actual").over(Window.partitionBy("metric")))
    return totals.select("metric", "hour", share.alias("hour_share"))


def _trend_value() -> Column:
    return F.greatest(F.col("level") + F.col("slope") * F.col("day"), F.lit(0.0))
