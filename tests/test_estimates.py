"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from datetime import date

import pytest

from tests.golden_data import DAY_MS, NOON_MS
from tests.support import rows, shared_tables_path, sql
from tillbook.plans import customers, merchants


@pytest.fixture(params=["awkward", "shared"])
def source(request, awkward):
    return awkward if request.param == "awkward" else shared_tables_path("sf0.01")


def test_approx_period_users_are_close_to_exact_counts(spark, source):
    exact = sql(
        source,
        """
        SELECT business_id, grain, date_trunc(grain, booking_day)::DATE AS period_start,
               count(*) AS bookings, count(DISTINCT user_id) AS users
        FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ${dated_bookings})
        WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND created_ms IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = rows(customers.approx_period_users(spark, source))
    for (*actual, approx_users), (*expected, exact_users) in zip(
        estimated, rows(exact), strict=True
    ):
        assert actual == expected
        assert abs(approx_users - exact_users) <= max(2, 0.05 * exact_users)


def test_sketches_stay_small_and_merge_without_original_bookings(
    spark, source_with, tmp_path
):
    def make_daily_source(user_ids, created_at):
        bookings = [(1, 1, 10, 100, user_id, None, created_at) for user_id in user_ids]
        return source_with(deal_bookings=bookings, reservation_bookings=[])

    monday_source = make_daily_source(range(40_000), NOON_MS)
    tuesday = date(2019, 9, 24)
    customers.approx_period_users(spark, monday_source, str(tmp_path))
    tuesday_source = make_daily_source(range(20_000, 60_000), NOON_MS + DAY_MS)
    result = customers.approx_period_users(
        spark, tuesday_source, str(tmp_path), first_day=tuesday
    )

    assert (
        rows(result, "bookings", "approx_users")
        == [(80_000, pytest.approx(60_000, 0.05))] * 2
    )
    sketches = rows(spark.read.parquet(f"{tmp_path}/daily_user_sketches"), "users")
    assert max(len(sketch) for (sketch,) in sketches) < 9000


def test_popular_deals_have_at_least_half_percent_of_monthly_bookings(spark, source):
    exact = sql(
        source,
        """
        SELECT month_start, offer_id, count(*) AS bookings,
               sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS total
        FROM ${dated_bookings}
        WHERE kind = 'deal' AND offer_id IS NOT NULL AND created_ms IS NOT NULL
        GROUP BY month_start, offer_id
        QUALIFY bookings >= 0.005 * total
        """,
    )
    assert rows(merchants.approx_popular_deals(spark, source)) == rows(exact)


def assert_delays_within_one_percent_of_rank(spark, source):
    exact = sql(
        source,
        """
        SELECT business_id, list(delay ORDER BY delay)
        FROM (
            SELECT business_id, changed_at - created_at AS delay
            FROM deal_booking_changes
            WHERE id IS NOT NULL AND op = 'update' AND status = 'completed'
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id) = 1
        )
        WHERE business_id IS NOT NULL AND delay >= 0
        GROUP BY ALL
        """,
    )
    estimated = rows(merchants.approx_redemption_delay(spark, source))
    for (business_id, count, *quantiles), (expected_id, delays) in zip(
        estimated, rows(exact), strict=True
    ):
        assert (business_id, count) == (expected_id, len(delays))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                estimate
                in delays[min_rank - 1 : math.ceil((probability + 0.01) * count)]
            )


def test_redemption_delay_quantiles_are_within_rank_error(spark, source):
    assert_delays_within_one_percent_of_rank(spark, source)


def test_redemption_delay_quantiles_are_within_rank_error_for_large_merchant(
    spark, source_with
):
    changes = [
        (n, "update", n, 1, 10, 100, 1, "completed", NOON_MS, NOON_MS + n * n % 999_983)
        for n in range(60_000)
    ]
    assert_delays_within_one_percent_of_rank(
        spark, source_with(deal_booking_changes=changes)
    )
