"""Drill down from a report to the full history of its offers and places.

These jobs read the stored facts. Missing periods are backfilled first.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import DAILY_DEAL, DEFAULT_DAY, MONTHLY_RESERVATION, get_report
from tillbook.operators.bookings import filter_by_business
from tillbook.operators.dimensions import join_dimension_names
from tillbook.operators.reports import filter_by_offer_and_place, get_fact_history
from tillbook.session import materialize_if_large
from tillbook.warehouse import Warehouse


def offer_place_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    report: str,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    business_id: int | None = None,
    offer_id: int | None = None,
    place_id: int | None = None,
) -> DataFrame:
    """Return the fact history, with dimension names, of each offer and place active in a period.

    ``report`` selects the fact table. The three ids filter the result to one business, offer or
    place. Later periods are included, and expired deals do not block the result.
    """
    report_spec = get_report(report)
    warehouse = Warehouse(spark, source, target, zone)
    kind = report_spec.kind

    def apply_filters(df: DataFrame) -> DataFrame:
        return filter_by_offer_and_place(
            filter_by_business(df, business_id), kind, offer_id, place_id
        )

    facts = warehouse.all_facts(report_spec)
    history = get_fact_history(
        apply_filters(facts.read()), apply_filters(facts.read_period(day)), kind
    )
    return materialize_if_large(
        join_dimension_names(history, warehouse.source.dimensions(kind), kind)
    )


def deal_place_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
) -> DataFrame:
    """Return all daily facts, with dimension names, for each deal and place active on ``day``."""
    return offer_place_history(
        spark, source, target, report=DAILY_DEAL.name, day=day, zone=zone
    )


def reservation_place_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
) -> DataFrame:
    """Return all monthly facts, with names, for reservation offers and places active in a month."""
    report = MONTHLY_RESERVATION.name
    return offer_place_history(spark, source, target, report=report, day=day, zone=zone)
