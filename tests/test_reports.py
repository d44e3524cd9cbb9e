import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import golden_data as gold
from tests.golden_data import DAY_BEFORE, DAY_END, DAY_MS, MONTH_END, NOON, NOON_MS
from tests.support import (
    list_data_files,
    rows,
    shared_tables_path,
    sql,
    read_stored_facts,
)
from tillbook import statements
from tillbook.errors import ReportNotFoundError
from tillbook.model import REPORTS
from tillbook.plans import facts, reports


def summarize_entries(report_df):
    """Return a (business ID, offer ID, place IDs) tuple for each report entry."""
    return [
        (business_id, offer_id, [place["place_id"] for place in places])
        for business_id, _, offer_id, places in rows(report_df)
    ]


def test_daily_deal_report_enriches_and_nests_facts_for_unblocked_merchants(
    spark, golden
):
    entries = [
        (business_id, period_end, deal_id, [tuple(place.values()) for place in places])
        for business_id, period_end, deal_id, places in rows(
            reports.daily_deal_report(spark, golden)
        )
    ]
    harbour = (10, 3, 2, 2, 1, "North", "Coffee", "Harbour", "Alpha")
    market = (11, 2, 1, 1, 1, "South", "Coffee", "Market", "Alpha")
    lunch = (10, 1, 0, 1, 0, "North", "Lunch", "Harbour", "Alpha")
    assert entries == [(1, DAY_END, 100, [harbour, market]), (1, DAY_END, 101, [lunch])]


UNGATED_DEALS = [(1, 100, [10, 11]), (1, 101, [10]), (2, 200, [20]), (2, 201, [20])]


@pytest.mark.parametrize(
    "job, expected",
    [
        (reports.monthly_deal_report, UNGATED_DEALS),
        (reports.daily_reservation_report, [(1, 500, [10, 11])]),
        (reports.monthly_reservation_report, [(1, 500, [10, 11]), (2, 501, [20])]),
    ],
)
def test_other_reports_skip_expired_deal_check(spark, golden, job, expected):
    assert summarize_entries(job(spark, golden)) == expected


def test_expired_deal_check_can_be_disabled(spark, golden):
    assert (
        summarize_entries(reports.daily_deal_report(spark, golden, gate=False))
        == UNGATED_DEALS
    )


def test_blocked_merchant_raises_not_found_but_facts_are_refreshed(
    spark, golden, tmp_path
):
    with pytest.raises(ReportNotFoundError):
        reports.merchant_report(
            spark, golden, str(tmp_path), report="daily_deal", business_id=2
        )
    current_day_df = read_stored_facts(spark, tmp_path).filter(
        f"created_at = {DAY_END}"
    )
    assert rows(current_day_df) == gold.DAILY_DEAL_FACTS[4:]


def test_report_is_empty_for_merchant_without_bookings(spark, golden):
    assert (
        rows(
            reports.merchant_report(spark, golden, report="daily_deal", business_id=77)
        )
        == []
    )


def test_merchant_report_remains_readable_after_next_request(spark, golden, tmp_path):
    first_report_df = reports.daily_deal_report(
        spark, golden, str(tmp_path), business_id=1
    )
    reports.daily_deal_report(spark, golden, str(tmp_path), business_id=2, gate=False)
    assert summarize_entries(first_report_df) == UNGATED_DEALS[:2]


def test_expired_deal_check_covers_exactly_the_stored_days(
    spark, source_with, tmp_path
):
    active_today = (1, 1, 10, 100, 1, "pending", NOON_MS)
    expired_tomorrow = (2, 1, 10, 200, 1, "pending", NOON_MS + DAY_MS)
    source = source_with(deal_bookings=[active_today, expired_tomorrow])
    target = str(tmp_path)

    assert summarize_entries(reports.daily_deal_report(spark, source, target)) == [
        (1, 100, [10])
    ]
    facts.daily_deal_facts(spark, source, target, day=date(2019, 9, 24))
    assert summarize_entries(reports.daily_deal_report(spark, source, target)) == []


@pytest.mark.parametrize(
    "report, business_id",
    [
        ("weekly_deal", 1),
        *(("daily_deal", bad_id) for bad_id in ("1", 1.0, True, None, 2**63)),
    ],
)
def test_rejects_invalid_requests_before_writing(
    spark, golden, tmp_path, report, business_id
):
    with pytest.raises(ValueError):
        reports.merchant_report(
            spark, golden, str(tmp_path), report=report, business_id=business_id
        )
    assert list(tmp_path.iterdir()) == []


def test_monthly_report_is_read_only(spark, golden, source_with, tmp_path):
    facts.monthly_deal_facts(spark, golden, str(tmp_path))
    files_before = list_data_files(tmp_path)
    result = reports.monthly_deal_report(
        spark, source_with(deal_bookings=[]), str(tmp_path)
    )
    assert summarize_entries(result) == UNGATED_DEALS
    assert list_data_files(tmp_path) == files_before


def test_other_reports_remain_available_for_blocked_merchant(spark, golden):
    reports_df = reports.single_merchant_reports(spark, golden, business_id=2)
    assert rows(reports_df, "report", "offer_id", "amount_of_pending") == [
        ("monthly_deal", 200, None),
        ("monthly_deal", 201, None),
        ("monthly_reservation", 501, 1),
    ]


def test_history_filters_stored_facts_by_offer_and_place(spark, golden, tmp_path):
    for day in (22, 23):
        facts.daily_deal_facts(spark, golden, str(tmp_path), day=date(2019, 9, day))
    history_df = reports.offer_place_history(
        spark, golden, str(tmp_path), report="daily_deal", offer_id=100, place_id=10
    )
    assert rows(history_df, "created_at", "booked", "place_name") == [
        (DAY_BEFORE, 1, "Harbour"),
        (DAY_END, 3, "Harbour"),
    ]


def test_request_is_blocked_only_by_bookings_visible_to_requests(spark, source_with):
    source = source_with(
        deal_bookings=[
            (1, 1, 10, 200, 1, "completed", NOON_MS - DAY_MS),
            (2, 2, 20, 200, 1, "completed", NOON_MS - DAY_MS + 1),
        ],
        report_requests=[
            (
                1,
                "daily_deal",
                1,
                NOON - 86400,
            ),  # Includes the booking while the deal is active
            (2, "daily_deal", 1, NOON),
            (
                3,
                "daily_deal",
                2,
                NOON - 86400,
            ),  # Precedes the booking by 1 ms, so excludes it
            (4, "daily_deal", 2, NOON),
            (5, "daily_deal", None, NOON),
        ],
    )
    outcomes_df = reports.deal_request_outcomes(spark, source)
    assert rows(outcomes_df, "request_id", "outcome", "booked") == [
        (1, "ok", 1),
        (2, "blocked", 0),
        (3, "ok", 0),
        (4, "ok", 0),
        (5, "invalid", None),
    ]


def test_json_export_round_trips_report_entries(spark, awkward):
    expected = {}
    for report in REPORTS:
        entries = rows(sql(awkward, statements.load(f"{report.name}_report")))
        for business_id, period_end, offer_id, places in entries:
            entry = {report.kind.entry_id: offer_id, "places": places}
            expected.setdefault((report.name, business_id, period_end), []).append(
                entry
            )

    documents = rows(reports.report_json_export(spark, awkward))

    assert [document[:3] for document in documents] == sorted(expected)
    assert any("null" in document[-1] for document in documents)
    for *key, entry_count, place_count, body in documents:
        entries = expected[tuple(key)]
        assert json.loads(body) == entries
        assert entry_count == len(entries)
        assert place_count == sum(len(entry["places"]) for entry in entries)


def test_json_rerun_overwrites_files_and_preserves_nulls(
    spark, golden, source_with, tmp_path
):
    def read_documents(report, period_end):
        files = list_data_files(tmp_path / "json" / report / f"created_at={period_end}")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    reports.report_json_export(spark, golden, str(tmp_path))
    assert len(read_documents("daily_reservation", DAY_END)) == 1
    updated_source = source_with(businesses=[(1, None)], reservation_bookings=[])
    reports.report_json_export(spark, updated_source, str(tmp_path))

    (document,) = read_documents("daily_deal", DAY_END)
    assert document["body"][0]["places"][0]["business_name"] is None
    assert read_documents("daily_reservation", DAY_END) == []
    assert [
        doc["business_id"] for doc in read_documents("monthly_deal", MONTH_END)
    ] == [1]


def test_fact_export_is_sorted_across_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_df = reports.named_fact_export(
        spark, shared_tables_path("sf0.001"), str(tmp_path)
    )

    files = sorted(list_data_files(tmp_path / "named_monthly_deal_facts"))
    line_numbers = [
        n for file in files for n in pq.read_table(file)["line_number"].to_pylist()
    ]
    assert len(files) > 1
    assert line_numbers == list(range(1, export_df.count() + 1))
