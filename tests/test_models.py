"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from appvitals.clock import midnight
from appvitals.models import recommendations
from appvitals.models.campaign import campaign_effect
from appvitals.models.churn import churn_prediction
from appvitals.models.forecast import traffic_forecast
from appvitals.models.likes import like_prediction
from appvitals.models.logistic import fit_logistic_regression
from appvitals.models.outliers import learned_anomaly_scores
from appvitals.models.recommendations import post_recommendations
from appvitals.models.segments import user_segments
from appvitals.operators import skew
from appvitals.operators.activity import union_activity, filter_valid_events
from appvitals.queries import models
from appvitals.queries.dataset import RUN_TIME, Dataset
from appvitals.queries.definitions import sql_part
from appvitals.queries.models import CUTOFF
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.datasets import (
    to_datetime,
    make_feed_df,
    feed_row,
    make_messages_df,
    message_row,
)

# Maps each model to the SQL fragment that defines all of its columns except the prediction.
OBSERVED_COLUMNS = {
    "churn_prediction": "observed_churn",
    "like_prediction": "observed_likes",
    "user_segments": "user_counts",
    "traffic_forecast": "observed_traffic",
}


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


def before_cutoff():
    return F.col("event_date") < CUTOFF


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", OBSERVED_COLUMNS)
def test_observed_columns_match_sql_and_every_row_has_a_prediction(
    spark, request, name, dataset
):
    data_dir = request.getfixturevalue(dataset)
    result = getattr(models, name)(spark, data_dir).toArrow()
    *observed_cols, prediction_col = result.schema.names
    assert_same_rows(
        result.select(observed_cols),
        run_sql(data_dir, sql_part(OBSERVED_COLUMNS[name])),
    )
    predictions = result[prediction_col].to_numpy()
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_churn_prediction_is_accurate_without_leakage(sample):
    predictions_df = churn_prediction(sample.activity(), CUTOFF)
    users = predictions_df.toPandas()
    assert roc_auc(users.churned, users.churn_probability) >= 0.8
    assert users.churn_probability.mean() == pytest.approx(
        users.churned.mean(), abs=0.1
    )

    pre_cutoff_df = churn_prediction(
        sample.activity().where(before_cutoff()).repartition(5), CUTOFF
    )
    assert_same_rows(pre_cutoff_df.drop("churned"), predictions_df.drop("churned"))


def test_like_prediction_is_accurate_without_leakage(sample):
    predictions_df = like_prediction(sample.feed(), CUTOFF)
    impressions = predictions_df.toPandas()
    assert roc_auc(impressions.liked, impressions.like_probability) >= 0.6
    assert impressions.like_probability.mean() == pytest.approx(
        impressions.liked.mean(), abs=0.08
    )

    no_future_likes_df = like_prediction(
        sample.feed().where(before_cutoff() | (F.col("action") != "like")), CUTOFF
    )
    assert_same_rows(no_future_likes_df.drop("liked"), predictions_df.drop("liked"))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(sample):
    forecast_df = traffic_forecast(sample.activity(), CUTOFF)
    hourly = forecast_df.orderBy("metric", "hour_start").toPandas()
    previous_week_df = traffic_forecast(sample.activity(), CUTOFF - timedelta(days=7))
    seasonal_naive = previous_week_df.orderBy("metric", "hour_start").toPandas().actual

    def sum_abs_errors(predicted: pd.Series) -> pd.Series:
        return (predicted - hourly.actual).abs().groupby(hourly.metric).sum()

    assert (sum_abs_errors(hourly.forecast) < sum_abs_errors(seasonal_naive)).all()
    pre_cutoff_df = traffic_forecast(sample.activity().where(before_cutoff()), CUTOFF)
    assert_same_rows(pre_cutoff_df.drop("actual"), forecast_df.drop("actual"))


def test_segments_are_compact_and_ordered_by_activity(sample):
    users = user_segments(sample.activity()).toPandas()
    log_counts = np.log1p(users[["views", "likes", "messages", "active_days"]])
    scaled = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(users.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.35 * (scaled**2).to_numpy().sum()
    centroids = scaled.groupby(users.segment).mean().to_numpy()
    assert (
        ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == users.segment
    ).mean() > 0.995
    assert list(
        scaled.sum(axis=1).groupby(users.segment).mean().sort_values().index
    ) == [0, 1, 2, 3]


def test_users_with_equal_counts_share_a_segment(spark):
    feed_df = make_feed_df(
        spark, [feed_row("2024-03-01", user) for user in (1, 2, 3, 3)]
    )
    segments_df = user_segments(union_activity(feed_df, make_messages_df(spark, [])))
    assert collect_sorted(segments_df, "user_id", "segment") == [(1, 0), (2, 0), (3, 1)]


def check_recommendations(feed_df) -> tuple[dict, dict]:
    """Validate the recommendations and return the pre-cutoff liked posts and the recommended posts by user."""
    liked = defaultdict(set)
    recommended = defaultdict(list)
    train_likes_df = filter_valid_events(feed_df, "post_id").where(
        before_cutoff() & (F.col("action") == "like")
    )
    for user, post in collect_sorted(train_likes_df, "user_id", "post_id"):
        liked[user].add(post)
    for user, *recommendation in collect_sorted(post_recommendations(feed_df, CUTOFF)):
        recommended[user].append(recommendation)

    all_posts = set().union(*liked.values())
    assert set(recommended) <= set(liked)
    for user, user_likes in liked.items():
        ranks, posts, scores = (
            [row[column] for row in recommended[user]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(all_posts - user_likes)) + 1))
        assert len(set(posts)) == len(posts) and set(posts) <= all_posts - user_likes
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return liked, {
        user: [post for _, post, _ in rows] for user, rows in recommended.items()
    }


def test_recommendations_beat_popularity_baseline(sample):
    liked, recommended = check_recommendations(sample.feed())
    holdout = set(
        collect_sorted(
            sample.feed().where(~before_cutoff() & (F.col("action") == "like")),
            "user_id",
            "post_id",
        )
    )
    like_counts = Counter(post for posts in liked.values() for post in posts)
    ranking = sorted(like_counts, key=lambda post: (-like_counts[post], post))
    baseline = {
        user: [post for post in ranking if post not in user_likes][:10]
        for user, user_likes in liked.items()
    }

    def count_hits(posts_by_user: dict) -> int:
        return sum(
            (user, post) in holdout
            for user, posts in posts_by_user.items()
            for post in posts
        )

    assert count_hits(recommended) > count_hits(baseline)
    assert len(set(map(tuple, recommended.values()))) > 0.8 * len(recommended)


@pytest.mark.parametrize("dataset", ["awkward_dir", "worked_dir", "empty_dir"])
def test_recommendations_handle_edge_cases(spark, request, dataset):
    check_recommendations(Dataset(spark, request.getfixturevalue(dataset)).feed())


def test_salting_hot_keys_preserves_model_output(spark, awkward_dir, monkeypatch):
    feed_df = Dataset(spark, awkward_dir).feed()
    unsalted_likes_df = like_prediction(feed_df, CUTOFF)
    unsalted_recs_df = post_recommendations(feed_df, CUTOFF)
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    assert_same_rows(like_prediction(feed_df, CUTOFF), unsalted_likes_df)
    assert_same_rows(post_recommendations(feed_df, CUTOFF), unsalted_recs_df)


def test_recommendations_use_only_pre_cutoff_data(sample):
    pre_cutoff_df = post_recommendations(
        sample.feed().where(before_cutoff()).repartition(5), CUTOFF
    )
    assert_same_rows(pre_cutoff_df, post_recommendations(sample.feed(), CUTOFF))


def test_recommendations_match_user_preferences(spark):
    rng = random.Random(5)
    likes = [
        feed_row("2024-03-24", user, 100 * (user % 2) + post, "like")
        for user in range(200)
        for post in rng.sample(range(20), 8)
    ]
    recommended = post_recommendations(
        make_feed_df(spark, likes), CUTOFF, size=3, tastes=2
    ).collect()
    assert (
        np.mean([row.post_id // 100 == row.user_id % 2 for row in recommended]) > 0.95
    )


def test_recommendations_match_brute_force_scoring(sample, monkeypatch):
    captured_dfs = []
    original_fit = recommendations.taste_space

    def spy_fit(likes_df, *args):
        captured_dfs.extend([likes_df, *original_fit(likes_df, *args)])
        return captured_dfs[1:]

    monkeypatch.setattr(recommendations, "taste_space", spy_fit)
    actual = set(
        collect_sorted(
            post_recommendations(sample.feed(), CUTOFF), "user_id", "post_id"
        )
    )
    likes, users, posts = (df.toPandas() for df in captured_dfs)
    users = users.set_index("user_id").filter(like="taste")
    posts = posts.set_index("post_id").filter(like="taste")
    popularity = likes.groupby("post_id").weight.sum()[posts.index]
    liked = likes.groupby("user_id").post_id.agg(list)
    expected = set()
    for user, user_factors in users.iterrows():
        scores = (
            (np.log(popularity) + np.log(np.maximum(1 + posts @ user_factors, 0.1)))
            .round(6)
            .drop(liked[user])
        )
        expected.update((user, post) for post in scores.sort_index().nlargest(10).index)
    assert len(actual & expected) == len(expected) == len(actual)


def test_scoring_blocks_emit_only_top_k_and_block_size_does_not_change_results(
    spark, monkeypatch
):
    rng = random.Random(6)
    candidate_dfs = []
    original_top_per_group = recommendations.top_per_group
    likes = [
        feed_row("2024-03-24", user, post, "like")
        for user in range(300)
        for post in rng.sample(range(60), 5)
    ]
    tied = [
        feed_row("2024-03-24 23:59", user, post, "like")
        for user in range(300, 308)
        for post in range(60, 90)
    ]
    feed_df = make_feed_df(spark, likes + tied)

    def spy_top_per_group(df, *args):
        candidate_dfs.append(df)
        return original_top_per_group(df, *args)

    monkeypatch.setattr(recommendations, "top_per_group", spy_top_per_group)
    single_block_result = post_recommendations(
        feed_df, CUTOFF, size=3, tastes=2
    ).toArrow()
    assert candidate_dfs[-1].count() == single_block_result.num_rows == 3 * 308
    monkeypatch.setattr(recommendations, "_USERS_PER_LANE", 100)
    monkeypatch.setattr(recommendations, "_RANKS_PER_PIECE", 7)
    assert_same_rows(
        post_recommendations(feed_df, CUTOFF, size=3, tastes=2), single_block_result
    )


def test_time_bucket_with_missing_likes_has_highest_anomaly_score(spark):
    rng = random.Random(2)
    anomaly_time = to_datetime("2024-03-06 12:00")
    feed_rows, message_rows = [], []
    for step in range(4 * 96 + 1):
        time, num_users = to_datetime("2024-03-04") + step * timedelta(
            minutes=15
        ), rng.randint(15, 25)
        feed_rows += [
            feed_row(time, rng.randrange(num_users)) for _ in range(2 * num_users)
        ]
        if time != anomaly_time:
            feed_rows += [
                feed_row(time, user, action="like")
                for user in range(num_users)
                if rng.random() < 0.7
            ]
        message_rows += [
            message_row(time, rng.randrange(num_users)) for _ in range(num_users)
        ]
    scores_df = learned_anomaly_scores(
        union_activity(
            make_feed_df(spark, feed_rows), make_messages_df(spark, message_rows)
        )
    )

    top_anomaly, *others = scores_df.orderBy(F.desc("score")).collect()
    assert (top_anomaly.t_15m, top_anomaly.is_unusual) == (anomaly_time, True)
    assert (
        top_anomaly.leading_metric in ("feed_likes", "feed_ctr", "feed_lpu")
        and top_anomaly.leading_deviation < 0
    )
    assert len(others) == 4 * 96 - 1 and sum(row.is_unusual for row in others) <= 2


def test_known_incidents_are_flagged_with_few_false_positives(sample):
    flags = (
        learned_anomaly_scores(sample.activity())
        .toPandas()
        .set_index("t_15m")
        .is_unusual.sort_index()
    )
    assert flags.index.equals(
        pd.date_range("2024-01-22", flags.index[-1], freq="15min")
    )
    assert (
        flags.index[-1] < to_datetime("2024-04-06")
        and flags[to_datetime("2024-04-01 10:45")]
    )
    incidents = [
        flags["2024-02-21"],
        flags["2024-03-27"],
        flags["2024-03-06 13:00":"2024-03-06 14:45"],
    ]
    assert all(incident.any() for incident in incidents)

    others = flags.drop(pd.concat(incidents).index)
    assert others.mean() < 0.02
    assert others[others.index.hour < 6].mean() <= others[others.index.hour >= 6].mean()


@pytest.mark.parametrize("metric", ["active_users", "views"])
def test_campaign_effect_recovers_synthetic_lift(spark, metric):
    rng = random.Random(4)
    start_date = date(2024, 3, 4)
    feed_rows = []
    for day in range(-28, 3):
        time, organic_users = midnight(start_date) + timedelta(
            days=day
        ), 100 + day + 20 * (day % 7 > 4)
        ad_users = organic_users // 2 + rng.randint(-2, 2) + (40 if day == 0 else 0)
        feed_rows += [
            feed_row(time, user, source=rng.choice(["organic", None]))
            for user in range(organic_users)
        ]
        feed_rows += [
            feed_row(time, -1 - user, source="ads") for user in range(ad_users)
        ]
    effects_df = campaign_effect(
        union_activity(make_feed_df(spark, feed_rows), make_messages_df(spark, [])),
        start_date,
        RUN_TIME,
    )

    launch_day, *later_days = (
        effects_df.where(F.col("metric") == metric).orderBy("event_date").collect()
    )
    assert 30 < launch_day.effect_low < 40 < launch_day.effect_high < 50
    assert all(day.effect_low < 0 < day.effect_high for day in later_days)
    assert later_days[-1].cumulative_effect == pytest.approx(
        launch_day.effect + sum(day.effect for day in later_days)
    )


def test_campaign_effect_is_null_without_baseline(spark):
    activity_df = union_activity(
        make_feed_df(spark, [feed_row("2024-03-04")]), make_messages_df(spark, [])
    )
    assert collect_sorted(
        campaign_effect(activity_df, date(2024, 3, 4), RUN_TIME), "actual", "effect"
    ) == [(1, None), (1, None)]


def test_campaign_effect_trains_on_full_history_and_reports_through_last_complete_day(
    sample,
):
    effects_df = campaign_effect(sample.activity(), models.CAMPAIGN_START, RUN_TIME)
    for _, days in effects_df.toPandas().sort_values("event_date").groupby("metric"):
        assert (
            len(days) == 28
            and days.effect_low.iloc[0] > 0
            and days.cumulative_effect.iloc[-1] > 0
        )
    missing_day_df = campaign_effect(
        sample.activity().where("event_date != '2024-01-23'"),
        models.CAMPAIGN_START,
        RUN_TIME,
    )
    assert missing_day_df.agg(F.sum("expected")).first()[0] != pytest.approx(
        effects_df.agg(F.sum("expected")).first()[0]
    )


def test_forecast_uses_old_history_and_is_robust_to_outages_and_bad_timestamps(spark):
    days = [midnight(CUTOFF) - timedelta(days=days_ago) for days_ago in range(100, 190)]
    feed_rows = [
        feed_row(day + timedelta(hours=9))
        for day in days
        for _ in range(1 if day.day == 5 else 40)
    ]
    activity_df = union_activity(
        make_feed_df(spark, [*feed_rows, feed_row("1970-01-01")]),
        make_messages_df(spark, []),
    )
    forecast_df = traffic_forecast(activity_df, CUTOFF).where(
        "metric = 'views' AND hour(hour_start) = 9"
    )
    assert (
        collect_sorted(forecast_df, "forecast") == [(pytest.approx(40, rel=0.01),)] * 7
    )


def test_churn_prediction_accounts_for_tenure_longer_than_a_month(spark):
    tenured_users = range(30)
    new_users = range(30, 60)
    visits = [
        (user, days_ago) for user in tenured_users for days_ago in (300, 10, 3)
    ] + [(user, 10) for user in new_users]
    visits += [(100, 300), (100, 3), (101, 3)]
    feed_df = make_feed_df(
        spark,
        [
            feed_row(midnight(CUTOFF) - timedelta(days=days_ago), user)
            for user, days_ago in visits
        ],
    )
    predictions_df = churn_prediction(
        union_activity(feed_df, make_messages_df(spark, [])), CUTOFF
    )
    probabilities = dict(collect_sorted(predictions_df, "user_id", "churn_probability"))
    assert probabilities[100] < 0.2 and probabilities[101] > 0.8


def test_logistic_regression_fits_three_rows_and_falls_back_to_base_rate_for_single_class(
    spark,
):
    train_df = spark.createDataFrame(
        [(0.0, False), (1.0, False), (5.0, True)], "x double, outcome boolean"
    )
    predictions_df = train_df.select(
        fit_logistic_regression(train_df, [F.col("x"), F.lit(1)], "outcome")
    )
    assert [probability > 0.5 for (probability,) in predictions_df.collect()] == [
        False,
        False,
        True,
    ]
    assert (
        train_df.select(
            fit_logistic_regression(train_df.where("x < 2"), [F.col("x")], "outcome")
        ).first()[0]
        == 0.25
    )
