"""Tests that models beat their baselines on held-out bookings without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests import awkward_data
from tests.golden_data import NOON_MS
from tests.support import rows, shared_tables_path, sql
from tillbook.plans import models

CUTOFF = 1572566400
EDGE_CASE_TABLES = awkward_data.generate_tables(seed=1)


@pytest.fixture(scope="module")
def shared():
    return shared_tables_path("sf0.01")


@pytest.fixture
def other_future(source_with):
    """Write the edge-case tables with deal bookings and outcomes altered from the cutoff onward."""
    deal_bookings = [
        (
            row
            if (row[-1] or 0) < CUTOFF * 1000
            else (row[0], 1, 1, 3, 99, "pending", row[-1])
        )
        for row in EDGE_CASE_TABLES["deal_bookings"]
    ]
    reservations = [
        row if (row[-1] or 0) < CUTOFF else (*row[:4], "other", "completed", row[-1])
        for row in EDGE_CASE_TABLES["reservation_bookings"]
    ]
    return source_with(
        **{
            **EDGE_CASE_TABLES,
            "deal_bookings": deal_bookings,
            "reservation_bookings": reservations,
        }
    )


def test_completion_model_beats_base_rate(spark, shared):
    ((base_rate,),) = rows(
        sql(
            shared,
            f"""SELECT count(*) FILTER (status = 'completed') / count(*)
                FROM reservation_bookings WHERE created_at < {CUTOFF}""",
        )
    )
    scored = rows(
        models.reservation_completion_model(spark, shared), "completed", "probability"
    )

    def log_loss(completed, probability):
        return -math.log(probability if completed else 1 - probability)

    baseline_loss = sum(log_loss(completed, base_rate) for completed, _ in scored)
    assert sum(log_loss(*row) for row in scored) < 0.95 * baseline_loss


def test_completion_model_scores_all_held_out_rows_without_leakage(
    spark, awkward, other_future
):
    held_out = sql(
        awkward,
        f"""SELECT * EXCLUDE (reservation_code, status), status IS NOT DISTINCT FROM 'completed'
            FROM reservation_bookings WHERE created_at >= {CUTOFF}""",
    )
    scored = rows(models.reservation_completion_model(spark, awkward))
    rescored = rows(models.reservation_completion_model(spark, other_future))

    assert [row[:-1] for row in scored] == rows(held_out)
    assert all(0 < row[-1] < 1 for row in scored)
    assert [row[-1] for row in rescored] == pytest.approx([row[-1] for row in scored])


@pytest.mark.parametrize("history", [0, 50])
def test_completion_model_handles_empty_or_single_class_training_data(
    spark, source_with, history
):
    training_rows = [
        (1, 10, 500, user_id, "K", "completed", CUTOFF - 1)
        for user_id in range(history)
    ]
    source = source_with(reservation_bookings=[*training_rows, (*[None] * 6, CUTOFF)])
    ((probability,),) = rows(
        models.reservation_completion_model(spark, source), "probability"
    )
    assert probability == pytest.approx((history + 1) / (history + 2))


def test_forecast_beats_seasonal_naive_baseline(spark, shared):
    booking_days = sql(
        shared,
        "SELECT business_id, booking_day FROM ${dated_bookings} WHERE kind = 'deal'",
    )
    demand = Counter(row for row in rows(booking_days) if None not in row)
    active_businesses = {
        business_id
        for business_id, day in demand
        if (day.year, day.month) == (2019, 10)
    }
    expected = [
        (
            business_id,
            day,
            demand[business_id, day],
            demand[business_id, date(2019, 10, 25 + n % 7)],
        )
        for business_id in sorted(active_businesses)
        for n, day in enumerate(date(2019, 11, 1) + timedelta(n) for n in range(14))
    ]

    result = rows(models.deal_demand_forecast(spark, shared))

    assert [row[:-1] for row in result] == expected
    actual, baseline, forecast = np.array([row[2:] for row in result]).T
    assert forecast.min() >= 0
    assert abs(forecast - actual).sum() < 0.85 * abs(baseline - actual).sum()


def test_forecast_ignores_held_out_bookings(spark, awkward, other_future):
    columns = ("business_id", "forecast_day", "forecast")
    forecast = rows(models.deal_demand_forecast(spark, awkward), *columns)
    assert (
        forecast
        == rows(models.deal_demand_forecast(spark, other_future), *columns)
        != []
    )


def test_forecast_trains_on_full_history(spark, source_with):
    def make_bookings(business_id, days_back, count):
        return [
            (1, business_id, 10, 100, 1, None, (CUTOFF - days_back * 86400) * 1000)
        ] * count

    def run_forecast(bookings):
        result = models.deal_demand_forecast(spark, source_with(deal_bookings=bookings))
        return set(rows(result, "forecast"))

    recent_bookings = [
        row for days_back in range(1, 29) for row in make_bookings(1, days_back, 20)
    ]
    assert run_forecast(recent_bookings) == {(20,)}
    assert run_forecast(recent_bookings + make_bookings(2, 60, 4000)) == {(16,)}


def get_validated_recommendations(spark, source):
    """Validate model output and return each user's recommended and most popular eligible deals."""
    booked_by_user = defaultdict(set)
    expiries_by_deal = defaultdict(list)
    training_query = (
        f"SELECT user_id, deal_id FROM deal_bookings WHERE created_at < {CUTOFF * 1000}"
    )
    for user_id, deal_id in rows(sql(source, training_query)):
        if None not in (user_id, deal_id):
            booked_by_user[user_id].add(deal_id)
    for deal_id, expire_at in rows(sql(source, "SELECT id, expire_at FROM deals")):
        expiries_by_deal[deal_id].append(CUTOFF if expire_at is None else expire_at)
    user_counts = Counter(
        deal_id for deals in booked_by_user.values() for deal_id in deals
    )
    active_deals = [
        deal_id
        for deal_id in user_counts
        if min(expiries_by_deal[deal_id], default=0) >= CUTOFF
    ]
    active_deals.sort(key=lambda deal_id: (-user_counts[deal_id], deal_id))

    recs_by_user = defaultdict(list)
    for user_id, *rec in rows(models.deal_recommendations(spark, source)):
        recs_by_user[user_id].append(rec)
    assert set(recs_by_user) <= set(booked_by_user)
    recommended, popular = {}, {}
    for user_id in booked_by_user:
        eligible = [
            deal_id
            for deal_id in active_deals
            if deal_id not in booked_by_user[user_id]
        ]
        ranks, deals, scores = (
            [rec[n] for rec in recs_by_user[user_id]] for n in range(3)
        )
        assert ranks == list(range(1, len(eligible[:5]) + 1))
        assert len(set(deals).intersection(eligible)) == len(deals)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        recommended[user_id], popular[user_id] = deals, eligible[:5]
    return recommended, popular


def test_recommendations_beat_popularity_baseline(spark, shared):
    held_out_query = f"SELECT user_id, deal_id FROM deal_bookings WHERE created_at >= {CUTOFF * 1000}"
    held_out = rows(sql(shared, held_out_query))
    recommended, popular = get_validated_recommendations(spark, shared)

    def count_users_with_hits(recs_by_user):
        return len(
            {
                user_id
                for user_id, deal_id in held_out
                if deal_id in recs_by_user.get(user_id, ())
            }
        )

    assert count_users_with_hits(recommended) > 1.5 * count_users_with_hits(popular)


def test_recommendations_ignore_held_out_bookings(spark, awkward, other_future):
    assert get_validated_recommendations(
        spark, awkward
    ) == get_validated_recommendations(spark, other_future)


def test_recommends_remaining_deals_when_user_booked_nearly_all(spark, source_with):
    heavy_user_bookings = [
        (1, deal_id % 3, 10, deal_id, 1, None, NOON_MS) for deal_id in range(2500)
    ]
    old_bookings = [(1, None, 10, deal_id, 2, None, 0) for deal_id in range(2500, 2503)]
    deals = [(deal_id, None, None) for deal_id in range(2503)]
    source = source_with(deal_bookings=heavy_user_bookings + old_bookings, deals=deals)
    recommended, _ = get_validated_recommendations(spark, source)
    assert recommended[1] == [2500, 2501, 2502]


PROFILES_SQL = """
    SELECT business_id, count(*) AS bookings,
           count(*) FILTER (status = 'completed') / count(*) AS completed_share,
           count(*) FILTER (kind = 'reservation') / count(*) AS reservation_share,
           count(DISTINCT user_id) / count(*) AS user_ratio
    FROM ${dated_bookings}
    WHERE business_id IS NOT NULL
    GROUP BY ALL
"""


def test_segmentation_produces_compact_non_empty_clusters(spark, shared):
    result = rows(models.merchant_segments(spark, shared))
    assert [row[:-1] for row in result] == rows(sql(shared, PROFILES_SQL))

    features = np.array([(math.log(row[1]), *row[2:5]) for row in result])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[-1] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("merchants", [0, 1, 3])
def test_segmentation_handles_few_and_identical_merchants(
    spark, source_with, merchants
):
    bookings = [
        (None, business_id, *[None] * 5) for business_id in (None, *range(merchants))
    ]
    source = source_with(deal_bookings=bookings, reservation_bookings=[])
    assert rows(models.merchant_segments(spark, source)) == [
        (business_id, 1, 0.0, 0.0, 0.0, 0) for business_id in range(merchants)
    ]
