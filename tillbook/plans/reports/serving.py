"""The four merchant reports: one entry per offer, with its places and their counts nested.

Reports are always read from stored facts. Any missing history that a report needs is built and
stored in a separate step first, so a new target returns the same result as a backfilled one.
"""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.errors import ReportNotFoundError
from tillbook.model import (
    DAILY_DEAL,
    DAILY_RESERVATION,
    DEAL,
    DEFAULT_DAY,
    MONTHLY_DEAL,
    MONTHLY_RESERVATION,
    REPORTS,
    Report,
    get_report,
)
from tillbook.operators.bookings import validate_business_id
from tillbook.operators.reports import report_lines
from tillbook.session import run_concurrently
from tillbook.sources.schemas import entry_schema
from tillbook.sources.tables import empty_dataframe
from tillbook.warehouse import Warehouse


def daily_deal_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    business_id: int | None = None,
    gate: bool = True,
    whole_last_second: bool = False,
) -> DataFrame:
    """Refresh a day's deal facts and return the report, excluding merchants with an expired deal.

    Facts are still refreshed for blocked merchants. Requesting a single blocked merchant raises
    :class:`~tillbook.errors.ReportNotFoundError`. Set ``gate=False`` to disable blocking.
    """
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    return warehouse.answer(DAILY_DEAL, day, business_id, gate)


def daily_reservation_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    business_id: int | None = None,
) -> DataFrame:
    """Refresh a day's reservation facts and return the report."""
    return Warehouse(spark, source, target, zone).answer(
        DAILY_RESERVATION, day, business_id
    )


def monthly_deal_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    business_id: int | None = None,
) -> DataFrame:
    """Return the deal report from stored monthly facts. Expired deals do not block this report."""
    return Warehouse(spark, source, target, zone).answer(MONTHLY_DEAL, day, business_id)


def monthly_reservation_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    business_id: int | None = None,
) -> DataFrame:
    """Return the reservation report from stored monthly facts."""
    return Warehouse(spark, source, target, zone).answer(
        MONTHLY_RESERVATION, day, business_id
    )


def merchant_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    report: str,
    business_id: int,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    whole_last_second: bool = False,
) -> DataFrame:
    """Return the named report for a single merchant.

    A merchant without bookings gets an empty report.

    Raises:
        ValueError: The report is unknown or the business id is not an integer. Nothing is written.
        ReportNotFoundError: An expired deal blocks the merchant's daily deal report.
    """
    report_spec = get_report(report)
    business_id = validate_business_id(business_id)
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    return warehouse.answer(report_spec, day, business_id)


def single_merchant_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    business_id: int | None = None,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    whole_last_second: bool = False,
) -> DataFrame:
    """Return all four reports for one merchant, flattened to one row per offer and place.

    Defaults to the merchant with the most deal bookings. If an expired deal blocks its daily deal
    report, the other three are still returned.
    """
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    if business_id is None:
        business_id = _busiest_business(warehouse.source.bookings(DEAL))
    else:
        validate_business_id(business_id)

    def get_entries(report: Report) -> DataFrame:
        if business_id is not None:
            with suppress(ReportNotFoundError):
                return warehouse.answer(report, day, business_id)
        return empty_dataframe(spark, entry_schema(report.kind))

    return report_lines(
        dict(zip(REPORTS, run_concurrently(spark, get_entries, REPORTS)))
    )


def _busiest_business(bookings: DataFrame) -> int | None:
    booking_counts = (
        bookings.dropna(subset=["business_id"]).groupBy("business_id").count()
    )
    top_business = booking_counts.orderBy(desc("count"), "business_id").first()
    return top_business.business_id if top_business else None
