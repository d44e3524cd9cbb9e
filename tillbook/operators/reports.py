"""Report output formats: nested entries, flat lines and one document per business."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillbook.model import NAME_COLUMNS, RESERVATION, BookingKind, Report
from tillbook.operators.dimensions import Dimensions, join_dimension_names
from tillbook.operators.joins import split_join, union_all
from tillbook.session import store


def nest_places(enriched_facts: DataFrame, kind: BookingKind) -> DataFrame:
    """Build one entry per business, period and offer, with its ``places`` in ascending order.

    Each array has one element per place at which the offer was booked in that period. It does
    not grow with the number of bookings or users.
    """
    place = struct("place_id", *kind.metrics, *NAME_COLUMNS)
    offer = col(kind.offer).alias(kind.entry_id)
    return enriched_facts.groupBy("business_id", "created_at", offer).agg(
        sort_array(collect_list(place)).alias("places")
    )


def report_entries(
    facts: DataFrame, dimensions: Dimensions, kind: BookingKind
) -> DataFrame:
    """Enrich facts with dimension names and nest them into report entries."""
    return nest_places(join_dimension_names(facts, dimensions, kind), kind)


def flatten_entries(entries: DataFrame, kind: BookingKind) -> DataFrame:
    """Explode ``places`` into one row per element, with a zero-based ``place_index``."""
    key_cols = ["business_id", "created_at"]
    exploded_places = posexplode("places").alias("place_index", "place")
    lines = entries.select(
        *key_cols, col(kind.entry_id).alias("offer_id"), exploded_places
    )
    return lines.select(*key_cols, "offer_id", "place_index", "place.*")


def report_lines(entries_by_report: Mapping[Report, DataFrame]) -> DataFrame:
    """Union the flattened lines of several reports, labelled by the ``report`` column."""
    lines = union_all(
        flatten_entries(entries, report.kind).withColumn("report", lit(report.name))
        for report, entries in entries_by_report.items()
    )
    key_cols = [
        "report",
        "business_id",
        "created_at",
        "offer_id",
        "place_index",
        "place_id",
    ]
    return lines.select(*key_cols, *RESERVATION.metrics, *NAME_COLUMNS)


def merchant_documents(entries: DataFrame, kind: BookingKind) -> DataFrame:
    """Build one row per business and period, with its entries sorted by offer id in ``body``."""
    body = sort_array(collect_list(struct(kind.entry_id, "places")))
    return entries.groupBy("business_id", "created_at").agg(
        count("*").alias("entry_count"),
        F.sum(size("places")).alias("place_count"),
        body.alias("body"),
    )


def filter_by_offer_and_place(
    df: DataFrame,
    kind: BookingKind,
    offer_id: int | None = None,
    place_id: int | None = None,
) -> DataFrame:
    """Filter bookings or facts by offer, place or both."""
    for column, value in ((kind.offer, offer_id), ("place_id", place_id)):
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def get_fact_history(
    facts: DataFrame, current_facts: DataFrame, kind: BookingKind
) -> DataFrame:
    """Return facts from all periods for each business, place and offer in ``current_facts``."""
    active_keys = store(current_facts.select(*kind.group_ids).distinct())
    return split_join(facts, active_keys, kind.group_ids, "left_semi")
