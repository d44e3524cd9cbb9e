"""Multi-period backfills of the fact tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.model import (
    DEFAULT_DAY,
    BOOKING_KINDS,
    MONTHLY_RESERVATION,
    REPORTS,
    RESERVATION,
    BookingKind,
    Report,
)
from tillbook.operators.joins import union_all
from tillbook.periods import Calendar, distinct_period_stamps
from tillbook.session import run_concurrently, staged
from tillbook.sources.progress import Progress
from tillbook.sources.shares import SourceShard
from tillbook.warehouse import Warehouse

# Default schedule: an initial run, a later run, and a retry of the later run.
DEFAULT_RUN_DAYS = (DEFAULT_DAY, date(2019, 12, 1), date(2019, 12, 1))


def fact_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    first_day: date | None = None,
    last_day: date | None = None,
    months_per_step: int = 3,
    whole_last_second: bool = False,
) -> DataFrame:
    """Rebuild all four fact tables, in full or for the periods that overlap a date range.

    Each table is rebuilt ``months_per_step`` months at a time, with a checkpoint after each step.
    An interrupted run resumes with the remaining steps; a rerun after a complete run starts from
    scratch. Returns the union of the four stored tables.
    """
    if months_per_step < 1 or (first_day and last_day and first_day > last_day):
        raise ValueError(
            "a backfill needs a positive step and its first day before its last"
        )
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    run_name = f"backfill-{first_day or 'start'}-to-{last_day or 'end'}"
    progress = Progress(spark, f"{warehouse.path}/_progress/{run_name}")
    progress.start_over_if_finished()

    def get_booking_months(kind: BookingKind) -> list[int]:
        calendar = Calendar("month", zone)
        bookings = warehouse.source.bookings(kind, [calendar.span(first_day, last_day)])
        period_stamp = calendar.stamp(col("created_at"), kind.ticks_per_second)
        return distinct_period_stamps(bookings.select(period_stamp.alias("created_at")))

    months_by_kind = dict(
        zip(BOOKING_KINDS, run_concurrently(spark, get_booking_months, BOOKING_KINDS))
    )

    def backfill_table(report: Report) -> None:
        table = warehouse.facts(report)
        step_ends = months_by_kind[report.kind][
            months_per_step - 1 : -1 : months_per_step
        ]
        for step in table.calendar.span(first_day, last_day).cut_after(step_ends):
            progress.once(
                f"{report.name}_{step.first}_{step.last}", partial(table.rebuild, step)
            )

    # Stage the province lookup once, since every step of every table reuses it.
    with staged(warehouse.source.place_provinces()) as province_lookup:
        warehouse.source = SourceShard(warehouse.source, {}, province_lookup)
        run_concurrently(spark, backfill_table, REPORTS)
    progress.finish()
    return union_fact_tables(
        {report: warehouse.facts(report).read() for report in REPORTS}
    )


def union_fact_tables(tables: dict[Report, DataFrame]) -> DataFrame:
    """Union the fact tables, adding ``kind`` and ``grain`` as discriminator columns."""
    all_facts = union_all(
        facts.withColumnRenamed(report.kind.offer, "offer_id").withColumns(
            {"kind": lit(report.kind.name), "grain": lit(report.grain)}
        )
        for report, facts in tables.items()
    )
    id_cols = ["business_id", "place_id", "offer_id", "province_id"]
    return all_facts.select(
        "kind", "grain", *id_cols, *RESERVATION.metrics, "created_at"
    )


def monthly_fact_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_days: Sequence[date] = DEFAULT_RUN_DAYS,
    zone: str = "UTC",
) -> DataFrame:
    """Append newly closed months to the monthly reservation facts, and return the whole table.

    For each of ``run_days`` in order, appends any missing months that ended before that day.
    Existing months are never rewritten, so reruns are idempotent. A month appears in the table
    only when it is complete.
    """
    table = Warehouse(spark, source, target, zone).facts(MONTHLY_RESERVATION)
    for day in run_days:
        table.append_missing(before=day)
    return table.read()
