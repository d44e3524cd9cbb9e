"""Streaming jobs that incrementally update facts, reports and hourly counts from new bookings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.times import HOUR, MILLIS_PER_SECOND, WEEK, floor_div, floor_to
from tillbook.model import (
    DAILY_DEAL,
    DAILY_RESERVATION,
    DEAL,
    BOOKING_KINDS,
    MONTHLY_DEAL,
    Report,
)
from tillbook.operators.bookings import counts_by_kind, union_bookings
from tillbook.operators.facts import facts_from_user_counts, merge_tallies, user_tallies
from tillbook.operators.reports import report_entries
from tillbook.session import materialize_if_large, run_concurrently
from tillbook.sources.schemas import schema_of
from tillbook.sources.slices import SliceTable
from tillbook.streaming.journal import SliceRefresher, AffectedSlices
from tillbook.streaming.runner import BATCH_BYTES, StreamRunner
from tillbook.warehouse import Warehouse


def stream_daily_deal_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
    whole_last_second: bool = False,
) -> DataFrame:
    """Update the daily deal facts by rebuilding each (merchant, day) that receives new bookings."""
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    return _stream_facts(warehouse, DAILY_DEAL, batch_bytes, interval)


def stream_daily_reservation_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Update the daily reservation facts as reservations arrive.

    Reservations have no primary key. Duplicate rows in the source are each counted, but a replayed
    batch is counted only once.
    """
    warehouse = Warehouse(spark, source, target, zone)
    return _stream_facts(warehouse, DAILY_RESERVATION, batch_bytes, interval)


def stream_monthly_deal_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
    whole_last_second: bool = False,
) -> DataFrame:
    """Update each merchant's precomputed, nested monthly deal report as bookings arrive."""
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    runner = StreamRunner(warehouse, "monthly_deal_report", batch_bytes, interval)
    refresher = entry_refresher(warehouse, MONTHLY_DEAL, f"{runner.path}/journal")
    runner.for_each_batch(runner.read(DEAL.table), refresher)
    return refresher.table.read()


def stream_hourly_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate the deal and reservation streams into running counts per merchant and UTC hour."""
    warehouse = Warehouse(spark, source, target)
    runner = StreamRunner(warehouse, "hourly_activity", batch_bytes, interval)
    refresher = hourly_refresher(warehouse, f"{runner.path}/journal")
    streams = run_concurrently(
        spark, runner.read, [kind.table for kind in BOOKING_KINDS]
    )
    runner.for_each_batch(union_bookings(*streams), refresher)
    return refresher.table.read().drop("week_start")


def fact_refresher(
    warehouse: Warehouse, report: Report, journal_path: str
) -> SliceRefresher:
    """Build a handler that updates a fact table from any stream of new bookings.

    The journal stores per-user counts, the minimum state needed for exact distinct user counts.
    """
    return SliceRefresher(
        warehouse.facts(report),
        journal_path,
        summarise=partial(
            user_tallies, kind=report.kind, calendar=warehouse.calendar(report)
        ),
        merge=partial(merge_tallies, kind=report.kind),
        rebuild=partial(_facts, warehouse, report),
    )


def entry_refresher(
    warehouse: Warehouse, report: Report, journal_path: str
) -> SliceRefresher:
    """Build a handler that updates a deal report's entries without applying an expiry filter."""

    def rebuild(touched: AffectedSlices) -> DataFrame:
        dimensions = warehouse.source.dimensions(report.kind)
        return report_entries(
            _facts(warehouse, report, touched), dimensions, report.kind
        )

    return SliceRefresher(
        warehouse.entries(report),
        journal_path,
        summarise=partial(
            user_tallies, kind=report.kind, calendar=warehouse.calendar(report)
        ),
        merge=partial(merge_tallies, kind=report.kind),
        rebuild=rebuild,
    )


def hourly_refresher(warehouse: Warehouse, journal_path: str) -> SliceRefresher:
    """Build a handler that upserts hourly counts from a stream of unified bookings."""
    keys = ["business_id", "hour_start", "week_start"]
    count_exprs = counts_by_kind()
    hour_start = floor_div(col("created_ms"), HOUR * MILLIS_PER_SECOND) * HOUR

    def summarise(bookings: DataFrame) -> DataFrame:
        return (
            bookings.dropna(subset=["business_id", "created_ms"])
            .groupBy("business_id", hour_start.alias("hour_start"))
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
            .withColumn("week_start", floor_to(col("hour_start"), WEEK))
        )

    def merge(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_exprs)
        )

    path = f"{warehouse.path}/hourly_activity"
    schema = schema_of([*keys, *count_exprs])
    table = SliceTable(warehouse.spark, path, schema, keys, partition="week_start")
    return SliceRefresher(
        table, journal_path, summarise, merge, lambda touched: touched.summaries
    )


def _facts(warehouse: Warehouse, report: Report, touched: AffectedSlices) -> DataFrame:
    return facts_from_user_counts(
        touched.summaries, warehouse.source.place_provinces(), report.kind
    )


def _stream_facts(
    warehouse: Warehouse, report: Report, batch_bytes: int, interval: str | None
) -> DataFrame:
    runner = StreamRunner(warehouse, f"{report.name}_facts", batch_bytes, interval)
    refresher = fact_refresher(warehouse, report, f"{runner.path}/journal")
    runner.for_each_batch(runner.read(report.kind.table), refresher)
    return materialize_if_large(refresher.table.read())
