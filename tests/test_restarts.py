"""Test failure recovery and reruns of multi-step jobs."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import golden_data as gold
from tests.golden_data import (
    AUGUST_END,
    DAY_BEFORE,
    DAY_END,
    DAY_MS,
    MONTH_END,
    NOON,
    NOON_MS,
)
from tests.support import assert_matches_sql, list_data_files, rows, read_stored_facts
from tillbook.errors import SchemaMismatchError
from tillbook.plans import facts, reports
from tillbook.sources.tables import PartitionedTable


class InjectedFailure(Exception):
    pass


def inject_write_failure(monkeypatch, table_name, write_number=1):
    """Fail the table's nth overwrite (`write_number`, 1-based) before it writes any data."""
    original_overwrite = PartitionedTable.overwrite
    writes = []

    def overwrite_or_fail(table, *args, **kwargs):
        if table.folder.path.endswith(table_name):
            writes.append(table)
            if len(writes) == write_number:
                raise InjectedFailure
        return original_overwrite(table, *args, **kwargs)

    monkeypatch.setattr(PartitionedTable, "overwrite", overwrite_or_fail)


def test_resumed_backfill_skips_completed_steps(spark, awkward, tmp_path, monkeypatch):
    inject_write_failure(monkeypatch, "daily_deal_facts", write_number=2)
    with pytest.raises(InjectedFailure):
        facts.fact_backfill(spark, awkward, str(tmp_path))
    files_before = list_data_files(tmp_path)

    assert_matches_sql(
        facts.fact_backfill(spark, awkward, str(tmp_path)), awkward, "fact_backfill"
    )

    new_files = list_data_files(tmp_path) - files_before
    assert files_before < list_data_files(tmp_path)
    assert new_files < list_data_files(tmp_path / "daily_deal_facts")


def test_new_backfill_overwrites_only_its_date_range(
    spark, golden, source_with, tmp_path
):
    cleared_source = source_with(deal_bookings=[])
    day = date(2019, 9, 23)
    facts.fact_backfill(spark, golden, str(tmp_path))

    result = facts.fact_backfill(
        spark, cleared_source, str(tmp_path), first_day=day, last_day=day
    )
    assert rows(result.filter("kind = 'deal'"), "grain", "created_at") == [
        ("day", DAY_BEFORE)
    ]

    result = facts.fact_backfill(spark, cleared_source, str(tmp_path))
    assert rows(result.filter("kind = 'deal'")) == []


def test_append_skips_stored_and_open_months(spark, source_with, tmp_path):
    def make_source(code):
        seconds = (AUGUST_END, MONTH_END, gold.OCTOBER_END)
        return source_with(
            reservation_bookings=[(1, 10, 500, 1, code, None, s) for s in seconds]
        )

    def run_append(source, day):
        result = facts.monthly_fact_append(spark, source, str(tmp_path), run_days=[day])
        return rows(result, "created_at", "booked")

    assert run_append(make_source("K"), date(2019, 9, 30)) == [(AUGUST_END, 1)]
    august_files = list_data_files(tmp_path)
    assert run_append(make_source(None), date(2019, 10, 1)) == [
        (AUGUST_END, 1),
        (MONTH_END, 0),
    ]
    assert august_files < list_data_files(tmp_path)


def test_requested_slice_is_cleared_when_its_bookings_are_deleted(
    spark, source_with, tmp_path
):
    source = source_with(
        deal_booking_changes=[
            (1, "delete", 5, *[None] * 7),
            (2, "delete", 11, *[None] * 7),  # No request covers this slice
        ],
        report_requests=[(1, "daily_deal", 1, NOON - 86400)],
    )
    for _ in range(2):
        result = facts.daily_slice_replace(spark, source, str(tmp_path))
        assert rows(result) == gold.DAILY_DEAL_FACTS


def test_moved_booking_restates_old_and_new_months_once(spark, source_with, tmp_path):
    august_booking = (2, 2, 20, 201, 6, "pending", NOON_MS - 30 * DAY_MS)
    moved_booking = (1, 1, 10, 100, 1, "completed", NOON_MS + 30 * DAY_MS)
    source = source_with(
        deal_bookings=[(1, 1, 10, 100, 1, "pending", NOON_MS), august_booking],
        deal_booking_changes=[(1, "update", *moved_booking, None)],
    )
    facts.monthly_deal_facts(spark, source, str(tmp_path), day=date(2019, 8, 1))
    august_files = list_data_files(tmp_path)

    restated_df = facts.incremental_monthly_refresh(spark, source, str(tmp_path))

    assert rows(facts.incremental_monthly_refresh(spark, source, str(tmp_path))) == []
    assert rows(restated_df, "change_type", "created_at", "old_booked", "new_used") == [
        ("added", gold.OCTOBER_END, None, 1),
        ("removed", MONTH_END, 1, None),
    ]
    assert august_files < list_data_files(tmp_path)


def test_booking_moved_twice_is_removed_from_intermediate_month(
    spark, source_with, tmp_path
):
    versions = [
        (1, 1, 10, 100, 1, "pending", NOON_MS + days * DAY_MS) for days in (0, 30, -30)
    ]
    change_log = [(seq, "update", *versions[seq], None) for seq in (1, 2)]
    for changes in (change_log[:1], change_log):
        source = source_with(deal_bookings=versions[:1], deal_booking_changes=changes)
        facts.incremental_monthly_refresh(spark, source, str(tmp_path))
    stored_df = read_stored_facts(spark, tmp_path, "monthly_deal")
    assert rows(stored_df, "created_at") == [(AUGUST_END,)]


def test_resumed_nightly_close_produces_same_manifest(
    spark, golden, tmp_path, monkeypatch
):
    inject_write_failure(monkeypatch, "monthly_deal_facts")
    with pytest.raises(InjectedFailure):
        reports.nightly_close(spark, golden, str(tmp_path))
    files_before = list_data_files(tmp_path)
    assert not (tmp_path / "monthly_deal_report").exists()

    assert_matches_sql(
        reports.nightly_close(spark, golden, str(tmp_path)), golden, "nightly_close"
    )

    changed_tables = {
        file.parent.parent.name for file in list_data_files(tmp_path) ^ files_before
    }
    assert changed_tables == {"monthly_deal_facts", "monthly_deal_report"}


def test_closed_day_is_reprocessed_only_when_reopened(
    spark, golden, source_with, tmp_path
):
    cleared_source = source_with(reservation_bookings=[])
    closed_rows = rows(reports.nightly_close(spark, golden, str(tmp_path)))

    assert (
        rows(reports.nightly_close(spark, cleared_source, str(tmp_path))) == closed_rows
    )
    reopened_rows = rows(
        reports.nightly_close(spark, cleared_source, str(tmp_path), reopen=True)
    )
    assert ("daily_reservation_report", DAY_END, 1, 1, 4, 1) in closed_rows
    assert ("daily_reservation_report", DAY_END, 0, 0, 0, 0) in reopened_rows


def test_nightly_close_writes_nothing_on_schema_mismatch(spark, source_with, tmp_path):
    source = source_with()
    invalid_table = pa.table({"id": ["500"], "title": ["Table for two"]})
    pq.write_table(invalid_table, f"{source}/reservation_offers.parquet")
    with pytest.raises(
        SchemaMismatchError, match="reservation_offers: column id is string"
    ):
        reports.nightly_close(spark, source, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
