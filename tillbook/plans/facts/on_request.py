"""On-demand refresh of merchant-requested slices, with support for concurrent writers."""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from tillbook.functions.times import DAY, HOUR, second_of_day
from tillbook.model import DAILY_REPORTS, Report
from tillbook.operators.requests import requested_slices, bookings_as_of_latest_request
from tillbook.periods import distinct_period_stamps
from tillbook.plans.facts.backfill import union_fact_tables
from tillbook.session import run_concurrently, staged
from tillbook.sources.shares import SourceShard, dealt
from tillbook.warehouse import Warehouse


def refresh_requested(
    spark: SparkSession,
    source: str,
    target: str,
    requests: DataFrame,
    zone: str = "UTC",
    shard: SourceShard | None = None,
) -> None:
    """Replace each (merchant, day) slice in ``requests`` in both daily fact tables.

    Each slice is built from its bookings as of its latest request. No other slice is read or
    written, so writers handling other merchants can run concurrently, in any Spark application.

    Args:
        shard: Optional subset of ``source`` that contains all bookings of the requested slices.
    """
    warehouse = Warehouse(spark, source, target, zone)
    warehouse.source = shard or warehouse.source

    def refresh_table(report: Report) -> None:
        fact_table = warehouse.facts(report)
        tables = warehouse.source
        with staged(requested_slices(requests, report, fact_table.calendar)) as slices:
            day_spans = (
                None
                if shard
                else fact_table.calendar.spans_of(distinct_period_stamps(slices))
            )
            bookings = tables.bookings(report.kind, day_spans)
            as_of_bookings = bookings_as_of_latest_request(
                bookings, slices, report.kind, fact_table.calendar
            )
            fact_table.replace_slices(fact_table.facts_of(as_of_bookings), slices)

    run_concurrently(spark, refresh_table, DAILY_REPORTS)


def concurrent_merchant_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    writers: int = 4,
) -> DataFrame:
    """Process the daily report request log with independent concurrent writers.

    Merchants are sharded across writers by id. Each writer processes two batches: requests made
    before noon, then the rest. A failed writer does not stop the others. Returns the union of both
    daily tables.
    """
    if writers < 1:
        raise ValueError("there must be at least one writer")
    warehouse = Warehouse(spark, source, target, zone)
    requests = warehouse.source.table("report_requests")
    before_noon = second_of_day(col("requested_at"), zone) < 12 * HOUR

    def get_request_batches(writer_id: int) -> Iterable[DataFrame]:
        writer_requests = requests.filter(
            pmod("business_id", lit(writers)) == writer_id
        )
        return writer_requests.filter(before_noon), writer_requests.filter(~before_noon)

    def run_writer(writer_id: int) -> None:
        for batch in get_request_batches(writer_id):
            refresh_requested(
                spark, source, warehouse.path, batch, zone, shards[writer_id]
            )

    with _split_source_by_writer(warehouse, requests, writers) as shards:
        run_concurrently(spark, run_writer, range(writers))
    facts_by_report = {
        report: warehouse.facts(report).read() for report in DAILY_REPORTS
    }
    return union_fact_tables(facts_by_report).drop("grain")


@contextmanager
def _split_source_by_writer(
    warehouse: Warehouse, requests: DataFrame, writers: int
) -> Iterator[list[SourceShard | None]]:
    """Shard the bookings by writer in one source scan, sharing a single province lookup.

    A single writer needs all the bookings, so it reads directly from the source.
    """
    if writers == 1:
        yield [None]
        return
    with ExitStack() as stack:
        province_lookup = stack.enter_context(
            staged(warehouse.source.place_provinces())
        )
        shards = {}
        for report in DAILY_REPORTS:
            bookings = _bookings_of_requested_days(warehouse, requests, report)
            shards[report.kind] = stack.enter_context(
                dealt(bookings, "business_id", writers)
            )
        yield [
            SourceShard(
                warehouse.source,
                {kind: shards[kind][writer_id] for kind in shards},
                province_lookup,
            )
            for writer_id in range(writers)
        ]


def _bookings_of_requested_days(
    warehouse: Warehouse, requests: DataFrame, report: Report
) -> DataFrame:
    calendar = warehouse.calendar(report)
    # Days outside the bookings' 64-bit timestamp range would overflow here and fail every writer.
    max_seconds = 2**63 // report.kind.ticks_per_second // DAY * DAY
    valid_requests = requests.filter(
        col("requested_at").between(-max_seconds, max_seconds - 1)
    )
    day_spans = calendar.spans_of(
        distinct_period_stamps(requested_slices(valid_requests, report, calendar))
    )
    return warehouse.source.bookings(report.kind, day_spans)
