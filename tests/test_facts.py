from collections import defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import golden_data as gold
from tests.golden_data import DAY_END, NOON_MS
from tests.support import list_data_files, make_df, rows, read_stored_facts
from tillbook.errors import CalendarMismatchError, SchemaMismatchError
from tillbook.model import RESERVATION, STATUSES
from tillbook.operators.facts import build_facts
from tillbook.periods import Calendar
from tillbook.plans import facts


@pytest.mark.parametrize(
    "job, expected",
    [
        (facts.daily_deal_facts, gold.DAILY_DEAL_FACTS),
        (facts.monthly_deal_facts, gold.MONTHLY_DEAL_FACTS),
        (facts.daily_reservation_facts, gold.DAILY_RESERVATION_FACTS),
        (facts.monthly_reservation_facts, gold.MONTHLY_RESERVATION_FACTS),
    ],
)
def test_fact_builds_match_golden_data_and_are_idempotent(
    spark, golden, tmp_path, job, expected
):
    assert rows(job(spark, golden, str(tmp_path))) == expected
    assert rows(job(spark, golden, str(tmp_path))) == expected


def test_whole_last_second_includes_bookings_at_period_end(spark, golden):
    daily_df = facts.daily_deal_facts(spark, golden, whole_last_second=True)
    monthly_df = facts.monthly_deal_facts(spark, golden, whole_last_second=True)
    assert rows(daily_df)[0] == (1, 10, 1, 100, 4, 3, 3, 2, DAY_END)
    assert rows(monthly_df)[0] == (1, 10, 1, 100, 6, 5, 4, 3, gold.MONTH_END)


def test_day_boundaries_use_given_time_zone(spark, golden):
    result = facts.daily_deal_facts(
        spark, golden, zone="Asia/Ho_Chi_Minh", business_id=1
    )
    assert rows(result)[0] == (1, 10, 1, 100, 3, 3, 1, 1, 1569257999)


def test_place_in_two_provinces_is_counted_fully_in_each(spark, source_with):
    source = source_with(
        places=[(20, 1, "Station"), (20, 2, "Station"), (20, None, "Station")]
    )
    result = facts.daily_deal_facts(spark, source).filter("deal_id = 200")
    assert rows(result, "province_id", "booked") == [(1, 1), (2, 1)]


def test_business_rebuild_replaces_only_its_slice(spark, golden, source_with, tmp_path):
    target = str(tmp_path)
    table_dir = tmp_path / "daily_deal_facts"
    facts.daily_deal_facts(spark, golden, target, day=date(2019, 9, 22))
    facts.daily_deal_facts(spark, golden, target)
    files_before = list_data_files(table_dir)

    updated_source = source_with(deal_bookings=[(1, 1, 11, 101, 9, "pending", NOON_MS)])
    facts.daily_deal_facts(spark, updated_source, target, business_id=1)

    stored_df = read_stored_facts(spark, tmp_path).filter(f"created_at = {DAY_END}")
    assert rows(stored_df) == [
        (1, 11, 2, 101, 1, 0, 1, 0, DAY_END),
        *gold.DAILY_DEAL_FACTS[4:],
    ]
    assert len(
        list_data_files(table_dir) - files_before
    ) == 1 and files_before < list_data_files(table_dir)


@pytest.mark.parametrize(
    "business_id, left", [(1, gold.DAILY_DEAL_FACTS[4:]), (None, [])]
)
def test_empty_result_clears_slice(
    spark, golden, source_with, tmp_path, business_id, left
):
    facts.daily_deal_facts(spark, golden, str(tmp_path))
    empty_source = source_with(deal_bookings=[])
    facts.daily_deal_facts(spark, empty_source, str(tmp_path), business_id=business_id)
    assert rows(read_stored_facts(spark, tmp_path)) == left


def test_missing_source_column_fails_without_data_loss(
    spark, golden, source_with, tmp_path
):
    facts.daily_deal_facts(spark, golden, str(tmp_path))
    files_before = list_data_files(tmp_path)
    invalid_source = source_with()
    pq.write_table(
        pa.table({"id": [10], "name": ["Harbour"]}), f"{invalid_source}/places.parquet"
    )

    with pytest.raises(
        SchemaMismatchError, match="places: column province_id is missing"
    ):
        facts.daily_deal_facts(spark, invalid_source, str(tmp_path))
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "other", [{"zone": "Europe/Paris"}, {"whole_last_second": True}]
)
def test_rebuild_rejects_calendar_mismatch(spark, golden, tmp_path, other):
    facts.daily_deal_facts(spark, golden, str(tmp_path))
    with pytest.raises(CalendarMismatchError):
        facts.daily_deal_facts(spark, golden, str(tmp_path), **other)


small_id = st.sampled_from([None, 1, 1, 1, 2])
reservation = st.tuples(
    small_id,
    small_id,
    small_id,
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, "", "K"]),
    st.sampled_from([None, "completed ", "completed", *STATUSES]),
    st.sampled_from([None, -1, 0, 86399, 86400]),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(reservation, min_size=20, max_size=60))
def test_reservation_facts_match_reference_implementation(spark, reservations):
    groups = defaultdict(list)
    for (
        business_id,
        place_id,
        offer_id,
        user_id,
        code,
        status,
        created_at,
    ) in reservations:
        if None not in (business_id, offer_id, created_at) and place_id == 1:
            groups[business_id, offer_id, created_at // 86400 * 86400 + 86399].append(
                (user_id, code, status)
            )
    expected = [
        (
            *(business_id, 1, offer_id, 7),
            sum(code is not None for _, code, _ in group),
            sum(
                code is not None and status == "completed" for _, code, status in group
            ),
            *(
                sum(status == target_status for _, _, status in group)
                for target_status in STATUSES
            ),
            len({user_id for user_id, _, _ in group} - {None}),
            len({user_id for user_id, _, status in group if status == "completed"}),
            period_end,
        )
        for (business_id, offer_id, period_end), group in groups.items()
    ]
    bookings = make_df(spark, "reservation_bookings", reservations)
    place_provinces = make_df(spark, "place_id province_id", [(1, 7)])
    assert rows(
        build_facts(bookings, place_provinces, RESERVATION, Calendar())
    ) == sorted(expected)
