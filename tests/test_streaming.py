"""Test streaming jobs with late-arriving data, replayed batches and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from tests import golden_data as gold
from tests.golden_data import DAY_AFTER, DAY_BEFORE, DAY_END, DAY_MS, NOON, NOON_MS
from tests.support import (
    assert_matches_sql,
    list_data_files,
    append_source_file,
    make_df,
    rows,
    write_source,
)
from tillbook import streaming
from tillbook.errors import SourceChangedError
from tillbook.model import DAILY_DEAL, DAILY_RESERVATION
from tillbook.plans import intake
from tillbook.sources import slices
from tillbook.streaming import journal, versions
from tillbook.streaming.alerts import match_table, redemption_events, redemption_matcher
from tillbook.streaming.bookings import fact_refresher
from tillbook.streaming.corrections import change_refresher, request_refresher
from tillbook.warehouse import Warehouse

STREAMED_TABLES = {
    "stream_daily_deal_facts": ["deal_bookings"],
    "stream_daily_reservation_facts": ["reservation_bookings"],
    "stream_monthly_deal_report": ["deal_bookings"],
    "stream_hourly_activity": ["deal_bookings", "reservation_bookings"],
    "stream_request_refresh": ["report_requests"],
    "stream_booking_changes": ["deal_booking_changes"],
    "stream_redemption_match": ["deal_bookings", "deal_booking_changes"],
}


def test_long_running_stream_picks_up_new_bookings(spark, tmp_path):
    source_dir = tmp_path / "source"
    target = tmp_path / "target"
    append_source_file(source_dir, "reservation_bookings", gold.RESERVATIONS[:1])
    (source_dir / "report_requests.parquet").mkdir()
    source = write_source(source_dir, gold.TABLES)
    commits_dir = target / "_streams" / "request_refresh" / "checkpoint" / "commits"

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_request_refresh,
            spark,
            source,
            str(target),
            interval="1 second",
        )
        try:
            for batch_id in range(2):
                if batch_id:
                    append_source_file(
                        source_dir, "reservation_bookings", gold.RESERVATIONS[1:]
                    )
                append_source_file(
                    source_dir,
                    "report_requests",
                    [(batch_id, "daily_reservation", 1, DAY_END)],
                )
                deadline = time.monotonic() + 120
                while not (commits_dir / str(batch_id)).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert rows(future.result()) == gold.DAILY_RESERVATION_FACTS


def test_replayed_batch_does_not_duplicate_alerts(spark, awkward, tmp_path):
    streaming.stream_expired_bookings(spark, awkward, str(tmp_path))
    commits_dir = tmp_path / "_streams" / "expired_bookings" / "checkpoint" / "commits"
    assert sorted(file.name for file in commits_dir.glob("[0-9]*")) == ["0", "1", "2"]
    for commit_file in (commits_dir / "2", commits_dir / ".2.crc"):
        commit_file.unlink(missing_ok=True)

    alerts_df = streaming.stream_expired_bookings(spark, awkward, str(tmp_path))

    assert (commits_dir / "2").exists()
    assert_matches_sql(alerts_df, awkward, "stream_expired_bookings")


def test_late_booking_appends_slice_without_rewriting_files(spark, golden, tmp_path):
    warehouse = Warehouse(spark, golden, str(tmp_path))
    refresh = fact_refresher(warehouse, DAILY_DEAL, str(tmp_path / "journal"))
    refresh(make_df(spark, "deal_bookings", gold.DEAL_BOOKINGS), 0)
    today_files = list_data_files(
        tmp_path / "daily_deal_facts" / f"created_at={DAY_END}"
    )
    files_before = list_data_files(tmp_path)

    late_df = make_df(
        spark, "deal_bookings", [(20, 1, 10, 100, 1, "pending", NOON_MS - DAY_MS)]
    )
    refresh(late_df, 1)
    refresh(late_df, 1)
    refresh(make_df(spark, "deal_bookings", []), 2)

    assert rows(refresh.table.read([DAY_BEFORE])) == [
        (1, 10, 1, 100, 2, 1, 1, 1, DAY_BEFORE)
    ]
    assert (
        list_data_files(tmp_path / "daily_deal_facts" / f"created_at={DAY_END}")
        == today_files
    )
    assert files_before < list_data_files(tmp_path)


def test_single_file_source_rejects_interval_trigger_and_modified_file(spark, tmp_path):
    source = write_source(tmp_path / "source", gold.TABLES)
    target = str(tmp_path / "target")
    with pytest.raises(ValueError, match="needs a folder"):
        streaming.stream_expired_bookings(spark, source, target, interval="1 second")
    streaming.stream_expired_bookings(spark, source, target)
    write_source(
        tmp_path / "source", {**gold.TABLES, "deal_bookings": gold.DEAL_BOOKINGS * 2}
    )
    with pytest.raises(SourceChangedError, match="deal_bookings"):
        streaming.stream_expired_bookings(spark, source, target)


def test_batch_size_follows_config_regardless_of_backlog(spark, tmp_path):
    source_dir = tmp_path / "source"
    target = tmp_path / "target"
    commits_dir = target / "_streams" / "expired_bookings" / "checkpoint" / "commits"
    for num_new_files, expected_total_batches in ((2, 1), (8, 5)):
        for _ in range(num_new_files):
            append_source_file(source_dir, "deal_bookings", gold.DEAL_BOOKINGS)
        file_size = (
            next((source_dir / "deal_bookings.parquet").iterdir()).stat().st_size
        )
        source = write_source(source_dir, gold.TABLES)
        streaming.stream_expired_bookings(
            spark, source, str(target), batch_bytes=2 * file_size
        )
        assert len(list(commits_dir.glob("[0-9]*"))) == expected_total_batches


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every DataFrame that is written."""
    input_files = set()
    original_init = DataFrameWriter.__init__

    def record_input_files(writer, df):
        input_files.update(df.inputFiles())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_input_files)
    return input_files


def test_files_read_per_batch_stay_bounded(
    spark, golden, tmp_path, monkeypatch, files_read
):
    monkeypatch.setattr(journal, "MOST_BATCHES", 2)
    monkeypatch.setattr(slices, "MOST_UPDATES", 3)
    warehouse = Warehouse(spark, golden, str(tmp_path))
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        files_read.clear()
        restarted_refresher = fact_refresher(
            warehouse, DAILY_DEAL, str(tmp_path / "journal")
        )
        booking = (batch_id, 1, 10, 100, batch_id % 3, "pending", NOON_MS)
        restarted_refresher(make_df(spark, "deal_bookings", [booking]), batch_id)
        # Upper bound: batches to compact, the old and new compacted files, and the current batch.
        assert (
            1
            <= sum("/journal/" in file for file in files_read)
            <= journal.MOST_BATCHES + 3
        )
    assert rows(restarted_refresher.table.read()) == [
        (1, 10, 1, 100, 7, 0, 3, 0, DAY_END)
    ]
    assert len(list_data_files(tmp_path / "daily_deal_facts")) <= 4


def test_files_read_per_change_do_not_grow_with_booking_count(
    spark, source_with, tmp_path, monkeypatch, files_read
):
    monkeypatch.setattr(versions, "IDS_PER_RANGE", 10)
    file_counts = []
    for days in (2, 12):
        bookings = [
            (n, 1, 10, 100, n, "pending", NOON_MS + n // 10 * DAY_MS)
            for n in range(10 * days)
        ]
        landing_dir = str(tmp_path / f"landing-{days}")
        intake.source_table_extract(
            spark, source_with(deal_bookings=bookings), landing_dir
        )
        warehouse = Warehouse(spark, landing_dir, str(tmp_path / f"target-{days}"))
        fact_table = warehouse.all_facts(DAILY_DEAL)
        refresh = change_refresher(warehouse, f"{warehouse.path}/stream")
        for batch_id in range(2):
            files_read.clear()
            deletion = (batch_id, "delete", batch_id, *[None] * 7)
            refresh(make_df(spark, "deal_booking_changes", [deletion]), batch_id)
        file_counts.append(len(files_read))
        assert sum("deal_bookings.parquet" in file for file in files_read) == 1
        assert rows(fact_table.read([DAY_END]), "booked") == [(8,)]
    assert file_counts[0] == file_counts[1]


def test_stale_request_does_not_overwrite_newer_refresh(spark, golden, tmp_path):
    warehouse = Warehouse(spark, golden, str(tmp_path))
    refresh = request_refresher(warehouse, DAILY_RESERVATION, str(tmp_path / "journal"))

    def process_request(batch_id, requested_at):
        request = (batch_id, "daily_reservation", 1, requested_at)
        refresh(make_df(spark, "report_requests", [request]), batch_id)
        return rows(refresh.table.read())

    assert process_request(0, gold.DAY_FROM) == [
        (1, 10, 500, 1, 1, 1, 0, 0, 0, 0, 1, 1, 1, DAY_END)
    ]
    assert process_request(1, DAY_END) == gold.DAILY_RESERVATION_FACTS
    assert process_request(2, NOON) == gold.DAILY_RESERVATION_FACTS


def test_stale_change_does_not_override_newer_update_or_delete(
    spark, source_with, tmp_path
):
    def make_booking(created_at):
        return (1, 1, 10, 100, 1, "pending", created_at)

    warehouse = Warehouse(
        spark, source_with(deal_bookings=[make_booking(NOON_MS)]), str(tmp_path)
    )
    warehouse.facts(DAILY_DEAL).append_missing()
    refresh = change_refresher(warehouse, str(tmp_path / "stream"))

    def apply_change(batch_id, change):
        refresh(make_df(spark, "deal_booking_changes", [(*change, None)]), batch_id)
        return rows(warehouse.facts(DAILY_DEAL).read(), "created_at")

    assert apply_change(0, (5, "update", *make_booking(NOON_MS + DAY_MS))) == [
        (DAY_AFTER,)
    ]
    assert apply_change(1, (4, "update", *make_booking(NOON_MS - DAY_MS))) == [
        (DAY_AFTER,)
    ]
    assert apply_change(2, (99, "noop", *make_booking(NOON_MS))) == [(DAY_AFTER,)]
    assert apply_change(3, (9, "delete", 1, *[None] * 6)) == []
    assert apply_change(4, (8, "insert", *make_booking(NOON_MS))) == []
    assert apply_change(5, (10, "insert", *make_booking(NOON_MS))) == [(DAY_END,)]


def test_match_is_appended_once_regardless_of_arrival_order(spark, golden, tmp_path):
    matches = match_table(Warehouse(spark, golden, str(tmp_path)))
    match_redemptions = redemption_matcher(
        matches, str(tmp_path / "journal"), within_days=7
    )
    booking = (1, 1, 10, 100, 1, "pending", NOON_MS)

    def process_batch(batch_id, bookings, delays_ms):
        redeemed_booking = (1, None, None, None, None, "completed", None)
        changes = [
            (delay, "update", *redeemed_booking, NOON_MS + delay) for delay in delays_ms
        ]
        events_df = redemption_events(
            make_df(spark, "deal_bookings", bookings),
            make_df(spark, "deal_booking_changes", changes),
        )
        match_redemptions(events_df, batch_id)

    process_batch(0, [], [-1, 7 * DAY_MS, 7 * DAY_MS + 1])
    process_batch(1, [booking, booking], [])
    process_batch(2, [booking], [0, 7 * DAY_MS])
    process_batch(3, [], [6 * DAY_MS])
    assert rows(matches.read(), "batch", "delay_ms") == [
        (1, 7 * DAY_MS),
        (2, 0),
        (3, 6 * DAY_MS),
    ]
