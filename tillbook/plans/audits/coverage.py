"""Completeness audits for bookings excluded from facts and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbook.functions import times
from tillbook.model import DAILY_DEAL, DAILY_REPORTS, DEAL, MONTHLY_DEAL, Report
from tillbook.operators.bookings import with_rejection_reason
from tillbook.operators.dimensions import place_province_status
from tillbook.operators.expiry import business_block_times
from tillbook.operators.joins import split_join, union_all
from tillbook.operators.requests import outdated_slices
from tillbook.periods import Calendar
from tillbook.session import run_concurrently
from tillbook.sources.reader import Source
from tillbook.warehouse import Warehouse


def report_coverage(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Count each day's bookings by outcome: reported, or the rule that excludes them.

    The outcome is the first of ``null_key``, ``last_second``, ``no_province``, ``gated``,
    ``unknown_business`` and ``unknown_offer`` that applies, and otherwise ``reported``. Every
    booking with a non-null timestamp is counted exactly once.
    """
    reader = Source(spark, source)
    calendar = Calendar("day", zone)
    booking_day = times.local_date(col("created_at"), zone=zone).alias("booking_day")
    return (
        union_all(_outcomes(reader, report, calendar) for report in DAILY_REPORTS)
        .groupBy("kind", booking_day, "outcome")
        .agg(F.sum("bookings").alias("bookings"))
    )


def _outcomes(reader: Source, report: Report, calendar: Calendar) -> DataFrame:
    kind, reason = report.kind, col("reason")
    places = place_province_status(reader.table("places"), reader.table("provinces"))
    bookings = reader.bookings(kind).dropna(subset=["created_at"])
    period_end = calendar.stamp(col("created_at"), kind.ticks_per_second).alias(
        "created_at"
    )
    counts = (
        with_rejection_reason(bookings, places, kind, calendar)
        .groupBy("business_id", kind.offer, period_end, "reason")
        .agg(count("*").alias("bookings"))
    )
    is_blocked = lit(False)
    if report.gated:
        block_times = business_block_times(
            counts.filter(reason.isNull()), reader.table("deals")
        )
        counts = split_join(counts, block_times, ["business_id"], "left")
        is_blocked = col("created_at") > col("blocked_after")
    for table, join_key, flag_col in (
        ("businesses", "business_id", "known_business"),
        (kind.offer_table, kind.offer, "known_offer"),
    ):
        known_ids = reader.table(table).select(col("id").alias(join_key)).distinct()
        counts = split_join(
            counts, known_ids.withColumn(flag_col, lit(True)), [join_key], "left"
        )
    outcome = (
        when(reason == "unknown_place", "no_province")
        .when(reason.isNotNull(), reason)
        .when(is_blocked, "gated")
        .when(col("known_business").isNull(), "unknown_business")
        .when(col("known_offer").isNull(), "unknown_offer")
        .otherwise("reported")
    )
    return counts.select(
        lit(kind.name).alias("kind"), "created_at", outcome.alias("outcome"), "bookings"
    )


def daily_monthly_reconciliation(
    spark: SparkSession, source: str, target: str | None = None, *, zone: str = "UTC"
) -> DataFrame:
    """Reconcile each monthly deal fact with the sum of its daily facts.

    A fact is not ``balanced`` when bookings fall in a day's last second, which is included in the
    month but not in any day. User counts are non-additive: a returning user is counted on each day
    but once per month. Missing periods are built and written first.
    """
    warehouse = Warehouse(spark, source, target, zone)
    keys = [*DEAL.fact_ids, "created_at"]
    month_end = warehouse.calendar(MONTHLY_DEAL).stamp(col("created_at"))
    daily, monthly = run_concurrently(
        spark, warehouse.all_facts, [DAILY_DEAL, MONTHLY_DEAL]
    )
    daily_rollup = (
        daily.read()
        .withColumn("created_at", month_end)
        .groupBy(*keys)
        .agg(
            count("*").alias("active_days"),
            F.sum("booked").alias("daily_booked"),
            F.sum("used").alias("daily_used"),
            F.sum("user_booked").alias("daily_user_booked"),
            F.max("user_booked").alias("peak_user_booked"),
        )
    )
    monthly_facts = monthly.read().drop("user_used")
    is_balanced = (col("booked") == col("daily_booked")) & (
        col("used") == col("daily_used")
    )
    return (
        monthly_facts.join(daily_rollup, keys, "left")
        .fillna(0)
        .withColumn("balanced", is_balanced)
    )


def stale_slice_audit(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """List the (business, day) slices that on-demand refresh never built or left out of date.

    A slice is ``missing`` if it was not requested that day, and ``stale`` if bookings were created
    after the last request. ``unseen`` counts the bookings not included in any refresh.
    """
    reader = Source(spark, source)
    calendar = Calendar("day", zone)
    requests = reader.table("report_requests")
    state = when(col("requested_at").isNull(), "missing").otherwise("stale")
    return union_all(
        outdated_slices(
            reader.bookings(report.kind), requests, report, calendar
        ).select(
            lit(report.kind.name).alias("kind"),
            "business_id",
            times.local_date(col("created_at"), zone=zone).alias("booking_day"),
            state.alias("state"),
            col("requested_at").alias("last_requested_at"),
            "bookings",
            "unseen",
        )
        for report in DAILY_REPORTS
    )
