"""Refresh fact tables built from static bookings in response to request and change streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tillbook.model import DAILY_DEAL, DAILY_RESERVATION, DEAL, Report
from tillbook.operators.bookings import distinct_slices
from tillbook.operators.changes import get_latest_changes
from tillbook.operators.joins import split_join
from tillbook.operators.requests import (
    latest_per_slice,
    requested_slices,
    bookings_as_of_latest_request,
)
from tillbook.session import materialize_if_large, staged
from tillbook.streaming.journal import SliceRefresher, AffectedSlices
from tillbook.streaming.runner import BATCH_BYTES, BatchHandler, StreamRunner
from tillbook.streaming.versions import BookingVersions
from tillbook.warehouse import SLICE_KEYS, Warehouse


def stream_request_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Rebuild a merchant's reservation facts for a day whenever it requests that daily report.

    Each slice reflects the reservations as of its latest request, so a late-arriving older request
    does not roll it back. Slices that were never requested remain empty.
    """
    warehouse = Warehouse(spark, source, target, zone)
    runner = StreamRunner(warehouse, "request_refresh", batch_bytes, interval)
    refresher = request_refresher(
        warehouse, DAILY_RESERVATION, f"{runner.path}/journal"
    )
    runner.for_each_batch(runner.read("report_requests"), refresher)
    return refresher.table.read()


def stream_booking_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
    whole_last_second: bool = False,
) -> DataFrame:
    """Apply a CDC stream of booking updates, moves and deletes to the daily deal facts.

    Missing days are first backfilled from the base bookings. A late-arriving change never
    overrides a newer one or restores a deleted booking.
    """
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    runner = StreamRunner(warehouse, "booking_changes", batch_bytes, interval)
    changes = runner.read("deal_booking_changes")
    facts = warehouse.facts(DAILY_DEAL)
    facts.append_missing()
    runner.for_each_batch(changes, change_refresher(warehouse, runner.path))
    return materialize_if_large(facts.read())


def request_refresher(
    warehouse: Warehouse, report: Report, journal_path: str
) -> SliceRefresher:
    """Build a handler that refreshes the slices referenced by a stream of report requests."""
    facts = warehouse.facts(report)

    def summarise(requests: DataFrame) -> DataFrame:
        return requested_slices(requests, report, facts.calendar)

    def rebuild(touched: AffectedSlices) -> DataFrame:
        bookings = warehouse.source.bookings(
            report.kind, facts.calendar.spans_of(touched.periods)
        )
        snapshot = bookings_as_of_latest_request(
            bookings, touched.summaries, report.kind, facts.calendar
        )
        return facts.facts_of(snapshot)

    return SliceRefresher(facts, journal_path, summarise, latest_per_slice, rebuild)


def change_refresher(warehouse: Warehouse, path: str) -> BatchHandler:
    """Build a handler that applies a stream of booking changes to the stored daily deal facts.

    The table must already cover every day of the base bookings, which are never rewritten. For each
    booking in a batch, the latest change so far, including a delete, is recorded under every slice
    the booking has ever belonged to. Each slice can therefore be rebuilt from only its own bookings
    and journal entries.
    """
    facts = warehouse.facts(DAILY_DEAL)
    version_index = BookingVersions(
        warehouse.source, f"{path}/versions", facts.calendar
    )

    def summarise(versions: DataFrame) -> DataFrame:
        booking_slices = distinct_slices(versions, DEAL, facts.calendar, keep=["id"])
        latest_changes = get_latest_changes(versions).select(
            "id", struct("*").alias("change")
        )
        return split_join(booking_slices, latest_changes, ["id"])

    def merge(summaries: DataFrame) -> DataFrame:
        latest_change = max_by("change", "change.change_id").alias("change")
        return summaries.groupBy(*SLICE_KEYS, "id").agg(latest_change)

    def rebuild(touched: AffectedSlices) -> DataFrame:
        facts.mark_built(touched.periods)
        return facts.facts_of_filed_changes(
            touched.slices,
            touched.periods,
            touched.summaries,
            sample_of=touched.unmerged,
        )

    refresher = SliceRefresher(facts, f"{path}/journal", summarise, merge, rebuild)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(version_index.of_batch(batch, batch_id)) as versions:
            refresher(versions, batch_id)

    return process_batch
