"""Estimate the incremental effect of an ad campaign.

Users from other sources act as a control group: they share the advertised audience's growth, weekly seasonality
and outages, but are not exposed to the campaign. A regression on the control is fitted on the pre-campaign days
and applied to the days from the start onward to predict the counterfactual.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.functions.aggregates import sum_if
from appvitals.functions.events import ADS, is_view
from appvitals.functions.numbers import Z_95, ratio
from appvitals.operators.activity import filter_valid_events
from appvitals.operators.periods import filter_history


def campaign_effect(
    activity: DataFrame, start: date, as_of: datetime, source: str = ADS
) -> DataFrame:
    """Return the ``actual`` and ``expected`` active users and views for each complete day from ``start``.

    ``effect`` is their difference, reported with a 95% prediction interval and a cumulative sum. The model is fitted
    on all days before ``start``; estimates are null if there are too few of them.
    """
    events = filter_history(filter_valid_events(activity), as_of)
    is_pre_period = F.col("event_date") < start
    metric_window = Window.partitionBy("metric")
    regression_args = F.when(is_pre_period, F.col("actual")), F.col("control")
    statistics = {
        "slope": F.regr_slope,
        "intercept": F.regr_intercept,
        "size": F.regr_count,
        "control_mean": F.regr_avgx,
        "control_squares": F.regr_sxx,
        "actual_squares": F.regr_syy,
    }
    fitted = _daily_totals(events, source).withColumns(
        {
            name: statistic(*regression_args).over(metric_window)
            for name, statistic in statistics.items()
        }
    )

    slope = F.col("slope")
    sample_size = F.col("size")
    control_squares = F.col("control_squares")
    expected = F.col("intercept") + slope * F.col("control")
    residual_variance = F.when(
        sample_size > 2,
        F.abs(F.col("actual_squares") - slope * slope * control_squares)
        / (sample_size - 2),
    )
    leverage = ratio(F.lit(1), sample_size) + ratio(
        F.pow(F.col("control") - F.col("control_mean"), 2), control_squares
    )
    effect = F.col("actual") - expected
    margin = Z_95 * F.sqrt(residual_variance * (1 + leverage))
    return fitted.filter(~is_pre_period).select(
        "metric",
        "event_date",
        "actual",
        expected.alias("expected"),
        effect.alias("effect"),
        (effect - margin).alias("effect_low"),
        (effect + margin).alias("effect_high"),
        F.sum(effect)
        .over(metric_window.orderBy("event_date"))
        .alias("cumulative_effect"),
    )


def _daily_totals(events: DataFrame, source: str) -> DataFrame:
    """Sum each metric per date for all users (``actual``) and users with no ``source`` event that day (``control``)."""
    user_days = events.groupBy("event_date", "user_id").agg(
        F.lit(1).cast("long").alias("active_users"),
        F.count_if(is_view()).alias("views"),
        (F.count_if(F.col("source") == source) == 0).alias("in_control"),
    )
    return (
        user_days.unpivot(
            ["event_date", "in_control"], ["active_users", "views"], "metric", "value"
        )
        .groupBy("metric", "event_date")
        .agg(
            F.sum("value").alias("actual"),
            sum_if(F.col("in_control"), "value").alias("control"),
        )
    )
