"""Lookups against dimension tables, which may contain duplicate or conflicting rows.

Every dimension except provinces grows with the marketplace, so each is broadcast only when it is
small enough and falls back to a shuffle join otherwise.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillbook.model import NAME_COLUMNS, BookingKind
from tillbook.operators.joins import split_join, prefilter_by_keys, union_all


class Dimensions(NamedTuple):
    """The four dimension tables joined to facts. ``offers`` holds deals or reservation offers."""

    businesses: DataFrame
    places: DataFrame
    provinces: DataFrame
    offers: DataFrame


def place_provinces(places: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the distinct ``(place_id, province_id)`` pairs whose province is in ``provinces``."""
    pairs = places.select(col("id").alias("place_id"), "province_id").dropna()
    province_ids = provinces.select(col("id").alias("province_id"))
    return split_join(pairs, province_ids, ["province_id"], "left_semi").distinct()


def place_province_status(places: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return one row per ``place_id`` in ``places``, with a ``has_province`` flag."""
    place_ids = places.select(col("id").alias("place_id"))
    return (
        union_all([place_ids, place_provinces(places, provinces)])
        .groupBy("place_id")
        .agg((count("province_id") > 0).alias("has_province"))
    )


def join_dimension_names(
    facts: DataFrame, dimensions: Dimensions, kind: BookingKind
) -> DataFrame:
    """Enrich facts with their business, offer, place and province names.

    A fact is dropped unless it matches every dimension. Dimension rows are deduplicated, but an id
    with two different names produces one output row per name.
    """
    enriched = facts
    for table, join_key, source_col, output_col in (
        (dimensions.businesses, "business_id", "name", "business_name"),
        (dimensions.offers, kind.offer, "title", "deal_title"),
        (dimensions.places, "place_id", "name", "place_name"),
        (dimensions.provinces, "province_id", "name", "province_name"),
    ):
        lookup = table.select(
            col("id").alias(join_key), col(source_col).alias(output_col)
        )
        enriched = split_join(
            enriched,
            prefilter_by_keys(lookup, facts.select(join_key)).distinct(),
            [join_key],
        )
    return enriched.select(*facts.columns, *NAME_COLUMNS)
