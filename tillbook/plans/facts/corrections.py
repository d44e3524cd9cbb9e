"""Corrections to stored facts after bookings are updated, moved or deleted."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import DAILY_DEAL, DEAL, MONTHLY_DEAL
from tillbook.operators.bookings import distinct_slices
from tillbook.operators.changes import get_affected_versions
from tillbook.operators.facts import find_restatements
from tillbook.operators.joins import split_join
from tillbook.operators.requests import requested_slices
from tillbook.periods import distinct_period_stamps
from tillbook.session import staged, store
from tillbook.warehouse import Warehouse


def daily_slice_replace(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    whole_last_second: bool = False,
) -> DataFrame:
    """Rebuild each requested (merchant, day) slice with the change log applied.

    Missing days are first built from the original bookings. Unrequested slices are left as they
    are, even if stale, and a slice without bookings becomes empty.
    Returns the whole daily deal fact table.
    """
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    tables = warehouse.source
    fact_table = warehouse.facts(DAILY_DEAL)
    changes = tables.table("deal_booking_changes")
    requested = requested_slices(
        tables.table("report_requests"), DAILY_DEAL, fact_table.calendar
    )
    fact_table.append_missing()
    with staged(requested.drop("requested_at")) as slices:
        days = distinct_period_stamps(slices)
        fact_table.correct_slices(
            fact_table.facts_of_slices(slices, days, changes), slices, days
        )
    return fact_table.read()


def incremental_monthly_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    whole_last_second: bool = False,
) -> DataFrame:
    """Rebuild the old and new (merchant, month) slices of changed bookings.

    Missing months are first built from the original bookings. The resulting monthly deal facts
    match a full rebuild. Returns the facts that this run ``added``, ``removed`` or ``changed``,
    with their old and new counts.
    """
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    tables = warehouse.source
    fact_table = warehouse.facts(MONTHLY_DEAL)
    changes = tables.table("deal_booking_changes")
    fact_table.append_missing()
    versions = get_affected_versions(
        tables.bookings(DEAL), changes, tables.sample(DEAL)
    )
    with staged(distinct_slices(versions, DEAL, fact_table.calendar)) as slices:
        months = distinct_period_stamps(slices)
        old_facts = split_join(
            fact_table.read(months), slices, slices.columns, "left_semi"
        )
        with staged(fact_table.facts_of_slices(slices, months, changes)) as new_facts:
            restatements = store(find_restatements(old_facts, new_facts, DEAL))
            fact_table.correct_slices(new_facts, slices, months)
    return restatements
