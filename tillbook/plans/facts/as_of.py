"""Point-in-time reconstruction of facts that were later restated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillbook.functions.times import MILLIS_PER_SECOND, in_spans
from tillbook.model import DEAL, DEFAULT_DAY
from tillbook.operators.changes import filter_valid_changes
from tillbook.operators.facts import build_facts
from tillbook.periods import Calendar
from tillbook.plans.intake.history import deal_booking_history
from tillbook.session import materialize_if_large
from tillbook.sources.reader import Source


def monthly_facts_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
) -> DataFrame:
    """Reconstruct the monthly deal facts as of the end of ``day`` from the booking history.

    Includes bookings created through that day, using the versions valid at the last change log
    position reached by then. The history table is updated first; no facts are written.
    """
    tables = Source(spark, source)
    as_of_spans = [Calendar("day", zone).span(last_day=day)]
    changes = filter_valid_changes(tables.table("deal_booking_changes"))
    changes = changes.filter(
        in_spans(col("changed_at"), as_of_spans, MILLIS_PER_SECOND)
    )
    (max_change_id,) = changes.select(F.max("change_id")).first()
    has_started = col("from_change_id").isNull() | (
        col("from_change_id") <= max_change_id
    )
    has_ended = coalesce(col("to_change_id") <= max_change_id, lit(False))
    created_by_cutoff = in_spans(col("created_at"), as_of_spans, DEAL.ticks_per_second)
    bookings = deal_booking_history(spark, source, target).filter(
        has_started & ~has_ended & created_by_cutoff
    )
    return materialize_if_large(
        build_facts(bookings, tables.place_provinces(), DEAL, Calendar("month", zone))
    )
