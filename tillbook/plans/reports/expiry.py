"""Expired and expiring deals, and their effect on merchants' daily deal reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from tillbook.functions.flags import is_booked, is_open, is_used
from tillbook.model import DAILY_DEAL, DEAL, DEFAULT_DAY
from tillbook.operators.bookings import in_periods
from tillbook.operators.expiry import (
    business_block_times,
    deals_expired_before,
    business_block_status,
    filter_expired_deal_facts,
)
from tillbook.operators.facts import attach_province
from tillbook.operators.joins import salted_join
from tillbook.operators.requests import request_outcomes
from tillbook.periods import Calendar, Span
from tillbook.session import materialize_if_large
from tillbook.sources.reader import Source
from tillbook.warehouse import Warehouse

YEAR_10000 = 253_402_300_800


def expiry_gate(
    spark: SparkSession, source: str, *, day: date = DEFAULT_DAY, zone: str = "UTC"
) -> DataFrame:
    """Return each merchant's expired deal count and whether its daily deal report is blocked.

    A merchant's deals are those in its daily facts through ``day``. Any expired deal blocks the
    report; ``all_expired`` flags merchants with no active deals left.
    """
    tables = Source(spark, source)
    calendar = Calendar("day", zone)
    span = calendar.span(last_day=day)
    bookings = in_periods(tables.bookings(DEAL, [span]), DEAL, calendar)
    booked_keys = bookings.select(*DEAL.group_ids).dropna().distinct()
    history = attach_province(booked_keys, tables.place_provinces())
    return business_block_status(history, tables.table("deals"), span.last)


def expiry_block_dates(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Return the first day on which each merchant's daily deal report was, or will be, blocked.

    ``blocked_from`` is that day's period-end timestamp. Merchants with no deal expiring before the
    year 10000 are omitted.
    """
    tables = Source(spark, source)
    calendar = Calendar("day", zone)
    bookings = tables.bookings(DEAL).dropna(subset=DEAL.group_ids)
    first_sales = (
        in_periods(bookings, DEAL, calendar)
        .groupBy(*DEAL.group_ids)
        .agg(F.min("stamp").alias("created_at"))
    )
    history = attach_province(first_sales, tables.place_provinces())
    blocked_after = col("blocked_after")
    block_times = business_block_times(history, tables.table("deals")).filter(
        blocked_after < YEAR_10000
    )
    return block_times.select(
        "business_id", calendar.stamp(blocked_after + 1).alias("blocked_from")
    )


def expired_deal_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
) -> DataFrame:
    """Return the daily facts, across all dates, of deals that expired before the end of ``day``.

    These are the rows that block a report. Missing days are backfilled first.
    """
    warehouse = Warehouse(spark, source, target, zone)
    period_end = warehouse.calendar(DAILY_DEAL).period(day).last
    facts = warehouse.all_facts(DAILY_DEAL).read()
    return materialize_if_large(
        filter_expired_deal_facts(facts, warehouse.source.table("deals"), period_end)
    )


def expiring_deals(
    spark: SparkSession,
    source: str,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    within_days: int = 7,
) -> DataFrame:
    """List each merchant's booked deals expiring within ``within_days`` and count open bookings."""
    tables = Source(spark, source)
    calendar = Calendar("day", zone)
    period_end = calendar.period(day).last
    horizon = calendar.period(day + timedelta(days=within_days)).last
    expiring = deals_expired_before(tables.table("deals"), horizon).filter(
        col("expire_at") >= period_end
    )
    bookings_to_date = tables.bookings(DEAL, [Span(None, period_end)]).filter(
        col("business_id").isNotNull()
        & (col("created_at") <= period_end * DEAL.ticks_per_second)
    )
    return (
        salted_join(bookings_to_date, expiring, ["deal_id"])
        .groupBy("business_id", "deal_id", "expire_at")
        .agg(
            count_if(is_booked(DEAL)).alias("booked"),
            count_if(is_used(DEAL)).alias("used"),
            count_if(is_open()).alias("open_bookings"),
            count_distinct(when(is_open(), col("user_id"))).alias("open_users"),
        )
    )


def deal_request_outcomes(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Classify each logged daily deal report request as ``ok``, ``blocked`` or ``invalid``.

    Each request gets its merchant's daily totals as of the second it was made. The expiry check
    sees only facts refreshed by requests, so a day that was never requested cannot cause a block.
    """
    tables = Source(spark, source)
    return request_outcomes(
        tables.table("report_requests"),
        tables.bookings(DEAL),
        tables.place_provinces(),
        tables.table("deals"),
        Calendar("day", zone),
        tables.sample(DEAL),
    )
