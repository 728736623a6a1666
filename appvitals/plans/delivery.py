"""Prepare notices for delivery by attaching their titled and labelled chart data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appvitals.plans.digests import APP_SECTIONS, DIGEST_KEY
from appvitals.plans.overview import FEED_WEEK_CHART, FEED_WEEK_METRICS
from appvitals.sinks.outbox import ALERT, APP_DIGEST, FEED_DIGEST, NOTICE_KEY

POINT_COLUMNS = (
    "chart",
    "panel",
    "panel_title",
    "series",
    "series_label",
    "point_time",
    "value",
)

_ALERT_LABELS = {"value": "Observed", "lower": "Lower bound", "upper": "Upper bound"}
_DAILY_LABELS = {
    line.metric: line.label for lines in APP_SECTIONS.values() for line in lines
}
_SERIES_LABELS = {
    **_ALERT_LABELS,
    **_DAILY_LABELS,
    **{name: _DAILY_LABELS[metric] for name, metric in FEED_WEEK_METRICS.items()},
    "events_app": "Views, likes and messages",
}


def label_chart_points(charts: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the notice key, panel title and series label to stored chart points.

    Digest panels are titled by their series and alert panels by their metric. Missing labels default to the raw name.
    """
    series, chart = F.col("metric"), F.col("chart")
    is_alert = series.isin(*_ALERT_LABELS)
    label_map = F.map_from_arrays(
        F.lit(list(_SERIES_LABELS)), F.lit(list(_SERIES_LABELS.values()))
    )
    label = F.coalesce(F.try_element_at(label_map, series), series)
    panel_labels = F.sort_array(
        F.collect_set(label).over(Window.partitionBy("period_start", "chart", "panel"))
    )
    alert_title = F.concat(
        F.coalesce("metric_label", chart), F.lit(" per quarter hour")
    )
    return charts.join(
        registry.withColumnRenamed("metric", "chart"), "chart", "left"
    ).select(
        F.when(is_alert, ALERT)
        .when(chart == FEED_WEEK_CHART, FEED_DIGEST)
        .otherwise(APP_DIGEST)
        .alias("kind"),
        "period_start",
        F.when(is_alert, chart).otherwise(DIGEST_KEY).alias("item_key"),
        F.when(is_alert, ALERT).otherwise(chart).alias("chart"),
        "panel",
        F.when(is_alert, alert_title)
        .otherwise(F.array_join(panel_labels, " / "))
        .alias("panel_title"),
        F.when(series == "value", "metric").otherwise(series).alias("series"),
        label.alias("series_label"),
        "point_time",
        "value",
    )


def pending_notices(outbox: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return outbox notices not yet in the ledger, deduplicated by keeping the lexicographically greatest text."""
    return (
        outbox.join(ledger, list(NOTICE_KEY), "left_anti")
        .groupBy(*NOTICE_KEY)
        .agg(F.max("text").alias("text"))
    )


def attach_chart_points(notices: DataFrame, points: DataFrame) -> DataFrame:
    """Add a sorted ``points`` array to each notice. A notice has at most a few hundred points."""
    point = F.when(F.isnotnull("series"), F.struct(*POINT_COLUMNS))
    joined = notices.join(points, ["kind", "period_start", "item_key"], "left")
    return joined.groupBy(*notices.columns).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
