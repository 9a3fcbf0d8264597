"""Evaluate each model against a simple baseline on held-out data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daymill.functions.times import timestamp_ntz_literal
from daymill.shop import queries, recommendations
from daymill.shop.events import before
from daymill.shop.forecast import forecast_hourly_demand
from daymill.shop.purchase_model import score_sessions
from daymill.shop.queries import FIRST_FORECAST_DAY, TRAINING_CUTOFF
from daymill.shop.recommendations import PRIOR_PRODUCTS, recommend_products
from daymill.sources.datasets import read_dataset
from tests.support import to_multiset, data_dir, connect_duckdb, make_event, create_df

FORECAST_START = datetime.combine(FIRST_FORECAST_DAY, time.min)

HOURLY_COUNTS_SQL = """
SELECT string_split(category_code, '.')[1], date_trunc('hour', event_time), count(*)
FROM market_events WHERE event_time IS NOT NULL GROUP BY ALL"""

SESSIONS_SQL = f"""
SELECT user_session, started_at, coalesce(bool_or(event_type = 'purchase'), false) AS purchased,
       coalesce(bool_or(event_type = 'purchase' AND event_time < '{TRAINING_CUTOFF}'), false) AS purchased_in_training,
       min(price) FILTER (event_time = started_at) AS opening_price
FROM (SELECT *, min(event_time) OVER (PARTITION BY user_session) AS started_at
      FROM market_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL)
GROUP BY user_session, started_at"""


def load_hourly_counts(dataset_dir):
    return Counter(
        {
            row[:2]: row[2]
            for row in connect_duckdb(dataset_dir).sql(HOURLY_COUNTS_SQL).fetchall()
        }
    )


def load_products_by_user(dataset_dir, comparison):
    query = f"""
        SELECT user_id, list(product_id) FROM market_events
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time {comparison} '{TRAINING_CUTOFF}'
        GROUP BY ALL"""
    return {
        user: set(products)
        for user, products in connect_duckdb(dataset_dir).sql(query).fetchall()
    }


def collect_recommendations(spark, dataset_dir):
    recs_by_user = defaultdict(list)
    for user, rank, product in sorted(
        queries.product_recommendations(spark, dataset_dir).collect()
    ):
        recs_by_user[user].append(product)
        assert rank == len(recs_by_user[user])
    return recs_by_user


def area_under_roc(scores: pd.Series, labels: pd.Series):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_forecast_covers_every_known_category_and_hour(spark, datasets):
    counts = load_hourly_counts(datasets)
    known_categories = {category for category, hour in counts if hour < FORECAST_START}
    expected_keys = [
        (category, FORECAST_START + timedelta(hours=offset))
        for category in known_categories
        for offset in range(168)
    ]
    forecasts = queries.hourly_demand_forecast(spark, datasets).collect()
    assert to_multiset([row[:3] for row in forecasts]) == to_multiset(
        [(*key, counts[key]) for key in expected_keys]
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, scale):
    counts = load_hourly_counts(data_dir(scale))
    forecasts = queries.hourly_demand_forecast(spark, data_dir(scale)).collect()
    actual = [row.actual for row in forecasts]
    baseline = [
        counts[row.cat_1, row.hour_id - timedelta(weeks=1)] for row in forecasts
    ]
    assert math.dist([row.forecast for row in forecasts], actual) < 0.85 * math.dist(
        baseline, actual
    )


def test_purchase_model_scores_every_holdout_session(spark, datasets):
    holdout_sessions = [
        row[:3]
        for row in connect_duckdb(datasets).sql(SESSIONS_SQL).fetchall()
        if row[1] >= TRAINING_CUTOFF
    ]
    predictions = queries.session_purchase_model(spark, datasets).collect()
    assert to_multiset([row[:3] for row in predictions]) == to_multiset(
        holdout_sessions
    )
    assert all(0 < row.probability < 1 for row in predictions)


def test_purchase_model_beats_base_rate_and_meets_price_baseline_auc(spark):
    sessions = connect_duckdb(data_dir("sf0.1")).sql(SESSIONS_SQL).df()
    base_rate = sessions[
        sessions.started_at < TRAINING_CUTOFF
    ].purchased_in_training.mean()
    scores = (
        queries.session_purchase_model(spark, data_dir("sf0.1"))
        .select("user_session", "probability")
        .toPandas()
    )
    holdout = sessions.merge(scores)
    assert log_loss(holdout.probability, holdout.purchased) < log_loss(
        base_rate, holdout.purchased
    )
    price_auc = area_under_roc(
        -holdout.opening_price.fillna(math.inf), holdout.purchased
    )
    assert area_under_roc(holdout.probability, holdout.purchased) >= price_auc


def test_recommends_up_to_ten_unseen_products_per_user(spark, datasets):
    seen_by_user = load_products_by_user(datasets, "<")
    catalogue = set().union(*seen_by_user.values())
    recs_by_user = collect_recommendations(spark, datasets)
    assert set(recs_by_user) <= set(seen_by_user)
    for user, seen in seen_by_user.items():
        assert (
            len(recs_by_user[user])
            == len(set(recs_by_user[user]) & (catalogue - seen))
            == min(10, len(catalogue - seen))
        )


def test_recommendations_match_brute_force_top_n(spark):
    rng = random.Random(0)
    category_by_product = {
        product: rng.choice([None, 1, 1, 2, 3]) for product in range(60)
    }
    interactions = {
        (user, int(60 * rng.random() ** 2))
        for user in range(30)
        for _ in range(1 + user * user // 4)
    }
    product_counts = Counter(product for _, product in interactions)
    category_counts = Counter(
        category_by_product[product] for _, product in interactions
    )
    user_category_counts = Counter(
        (user, category_by_product[product])
        for user, product in interactions
        if category_by_product[product]
    )

    def score(user, product):
        affinity = (
            user_category_counts[user, category_by_product[product]]
            / category_counts[category_by_product[product]]
        )
        return product_counts[product] * (affinity + PRIOR_PRODUCTS / len(interactions))

    rows = [
        make_event(
            "2019-10-01",
            user_id=user,
            product_id=item,
            category_id=category_by_product[item],
        )
        for user, item in interactions
    ]
    actual = sorted(
        recommend_products(
            create_df(spark, "market_events", rows), TRAINING_CUTOFF, n=5
        ).collect()
    )
    for user in range(30):
        ranked_scores = sorted(
            (
                score(user, product)
                for product in product_counts
                if (user, product) not in interactions
            ),
            reverse=True,
        )
        assert [
            score(user, row.product_id) for row in actual if row.user_id == user
        ] == pytest.approx(ranked_scores[:5])


def test_recommendation_partition_size_stays_bounded_as_user_count_grows(
    spark, monkeypatch
):
    def create_interactions_df(num_users):
        interactions = [
            (user, (user + step * step) % 40)
            for user in range(num_users)
            for step in range(3)
        ]
        rows = [
            make_event(
                "2019-10-01", user_id=user, product_id=item, category_id=item % 2
            )
            for user, item in interactions
        ]
        return create_df(spark, "market_events", rows)

    expected = to_multiset(
        recommend_products(create_interactions_df(2000), TRAINING_CUTOFF)
    )
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 2000)
    for num_users in (500, 2000):
        result_df = recommend_products(
            create_interactions_df(num_users), TRAINING_CUTOFF
        )
        partition_sizes = to_multiset(result_df.select(F.spark_partition_id())).values()
        assert sum(partition_sizes) == 10 * num_users
        assert max(partition_sizes) < 1000
    assert to_multiset(result_df) == expected


def test_recommendations_outperform_popularity_baseline(spark):
    train = load_products_by_user(data_dir("sf0.1"), "<")
    holdout = load_products_by_user(data_dir("sf0.1"), ">=")
    product_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        product_counts, key=lambda product: (-product_counts[product], product)
    )
    returning_users = train.keys() & holdout.keys()
    baseline = {
        user: list(islice(filterfalse(train[user].__contains__, popular_products), 10))
        for user in returning_users
    }

    def count_hits(recs_by_user):
        return sum(
            not holdout[user].isdisjoint(recs_by_user[user]) for user in returning_users
        )

    assert count_hits(
        collect_recommendations(spark, data_dir("sf0.1"))
    ) > 1.1 * count_hits(baseline)


def test_holdout_events_do_not_leak_into_forecasts_or_recommendations(spark):
    events = read_dataset(spark, data_dir("sf0.001"), "market_events")
    assert to_multiset(recommend_products(events, TRAINING_CUTOFF)) == to_multiset(
        recommend_products(before(events, TRAINING_CUTOFF), TRAINING_CUTOFF)
    )
    assert to_multiset(
        forecast_hourly_demand(events, FIRST_FORECAST_DAY).drop("actual")
    ) == to_multiset(
        forecast_hourly_demand(before(events, FORECAST_START), FIRST_FORECAST_DAY).drop(
            "actual"
        )
    )


def test_future_purchases_do_not_leak_into_session_scores(spark):
    def predict_probabilities(df):
        return dict(
            score_sessions(df, TRAINING_CUTOFF)
            .select("user_session", "probability")
            .collect()
        )

    events = read_dataset(spark, data_dir("sf0.001"), "market_events").where(
        F.col("event_time").isNotNull()
    )
    future_purchases = events.withColumns(
        {
            "event_time": timestamp_ntz_literal(datetime(2020, 1, 1)),
            "event_type": F.lit("purchase"),
        }
    )
    assert predict_probabilities(events.union(future_purchases)) == pytest.approx(
        predict_probabilities(events)
    )


def test_forecast_is_robust_to_single_outlier_day(spark):
    regular_rows = [
        make_event(f"2019-11-{day:02} 09:00", category_code="a.b")
        for day in range(1, 24)
    ] * 10
    events = create_df(
        spark, "market_events", regular_rows + [make_event("2019-11-20 03:00")] * 500
    )
    for row in forecast_hourly_demand(events, FIRST_FORECAST_DAY).collect():
        assert row.forecast == pytest.approx(
            10 if (row.cat_1, row.hour_id.hour) == ("a", 9) else 0, abs=0.01
        )


def forecast_from_daily_counts(spark, count_fn, start_date, num_days):
    """Return the 09:00 forecasts ordered by weekday, trained on ``count_fn(day)`` events at 09:00 each day."""
    training_dates = [start_date + timedelta(days=offset) for offset in range(num_days)]
    events = create_df(
        spark,
        "market_events",
        [
            make_event(f"{day} 09:00")
            for day in training_dates
            for _ in range(count_fn(day))
        ],
    )
    rows = (
        forecast_hourly_demand(events, FIRST_FORECAST_DAY)
        .where("hour(hour_id) = 9")
        .collect()
    )
    return [row.forecast for row in sorted(rows, key=lambda row: row.hour_id.weekday())]


def test_forecast_learns_weekly_seasonality(spark):
    weekday_counts = [0, 100, 100, 100, 100, 300, 300]
    forecasts = forecast_from_daily_counts(
        spark,
        lambda day: weekday_counts[day.weekday()],
        FIRST_FORECAST_DAY - timedelta(weeks=5),
        35,
    )
    assert forecasts == pytest.approx(weekday_counts, abs=0.1)


def test_forecast_handles_stale_history(spark):
    forecasts = forecast_from_daily_counts(
        spark, lambda day: 20, FIRST_FORECAST_DAY - timedelta(weeks=30), 28
    )
    assert forecasts == pytest.approx([20] * 7)
