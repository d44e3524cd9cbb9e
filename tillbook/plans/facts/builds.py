"""Daily and monthly fact builds.

A fact counts one business's bookings of one offer at one place: ``booked`` and ``used`` are row
counts, ``user_booked`` and ``user_used`` are exact distinct user counts. Builds are idempotent:
each overwrites its period in the fact table and returns the stored rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import (
    DAILY_DEAL,
    DAILY_RESERVATION,
    DEAL,
    DEFAULT_DAY,
    MONTHLY_DEAL,
    MONTHLY_RESERVATION,
)
from tillbook.operators.facts import build_facts
from tillbook.periods import Calendar
from tillbook.session import materialize_if_large
from tillbook.sources.reader import Source
from tillbook.warehouse import FactTable, Warehouse


def daily_deal_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    business_id: int | None = None,
    whole_last_second: bool = False,
) -> DataFrame:
    """Rebuild one day of deal facts, for one or all merchants."""
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    return _rebuild_period(warehouse.facts(DAILY_DEAL), day, business_id)


def daily_reservation_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    business_id: int | None = None,
) -> DataFrame:
    """Rebuild one day of reservation facts, with a count per status, for one or all merchants."""
    warehouse = Warehouse(spark, source, target, zone)
    return _rebuild_period(warehouse.facts(DAILY_RESERVATION), day, business_id)


def monthly_deal_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    whole_last_second: bool = False,
) -> DataFrame:
    """Rebuild every merchant's deal facts for the month containing ``day``."""
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    return _rebuild_period(warehouse.facts(MONTHLY_DEAL), day)


def monthly_reservation_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
) -> DataFrame:
    """Rebuild every merchant's reservation facts for the month containing ``day``."""
    return _rebuild_period(
        Warehouse(spark, source, target, zone).facts(MONTHLY_RESERVATION), day
    )


def local_zone_deal_facts(
    spark: SparkSession, source: str, *, zone: str = "America/New_York"
) -> DataFrame:
    """Compute all daily deal facts in a market's time zone, with no gaps at day boundaries.

    Days follow the zone's DST transitions, and each includes the whole of its last second.
    """
    tables = Source(spark, source)
    calendar = Calendar("day", zone, whole_last_second=True)
    return materialize_if_large(
        build_facts(tables.bookings(DEAL), tables.place_provinces(), DEAL, calendar)
    )


def _rebuild_period(
    table: FactTable, day: date, business_id: int | None = None
) -> DataFrame:
    table.refresh(day, business_id)
    return table.read_period(day, business_id)
