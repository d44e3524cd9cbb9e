"""Monthly totals with exact distinct user counts, which are not additive across facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from tillbook.model import DEAL, BOOKING_KINDS
from tillbook.operators.bookings import counts_by_kind, with_booking_dates
from tillbook.operators.joins import salted_join, split_join, union_all
from tillbook.session import materialize_if_large
from tillbook.sources.reader import Source

# Each booking is counted at four levels: (its province, all provinces) x (its kind, all kinds).
ROLLUP_LEVELS = 4


def merchant_month_summary(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Aggregate deals and reservations into one row per merchant and month.

    ``users`` counts distinct customers, and ``users_both`` those who made both kinds of booking.
    """
    bookings = with_booking_dates(Source(spark, source).all_bookings(), zone).dropna(
        subset=["business_id"]
    )
    counts = counts_by_kind()
    deal_row_count = count_if(col("kind") == DEAL.name)
    used = col("deal_used") + col("reservation_used")
    booked = col("deal_booked") + col("reservation_booked")
    return (
        bookings.groupBy("business_id", "month_start", "user_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            ((deal_row_count > 0) & (deal_row_count < F.count("*"))).alias("both"),
        )
        .groupBy("business_id", "month_start")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("user_id").alias("users"),
            F.count(when(col("both"), col("user_id"))).alias("users_both"),
        )
        .withColumn("use_rate", try_divide(used, booked))
    )


def province_rollup(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Count bookings, merchants and users per month by province and kind, with subtotals.

    ``kind`` is ``all`` for both kinds and ``province_id`` is null for all provinces. A booking at a
    place in two provinces counts in each but only once in the total, so a plain ``ROLLUP`` cannot
    be used.
    """
    tables = Source(spark, source)
    provinces = tables.place_provinces()
    regions = union_all([provinces, provinces.select("place_id").distinct()])
    bookings = with_booking_dates(tables.all_bookings(), zone)

    place_totals = bookings.groupBy(
        "month_start", "kind", "business_id", "place_id"
    ).agg(F.sum("booked").alias("booked"), F.sum("used").alias("used"))
    region_bookings = split_join(place_totals, regions, ["place_id"]).withColumn(
        "kind", explode(array("kind", lit("all")))
    )

    # Explode by booking kind after aggregating, so each user is shuffled only once per region.
    kinds = [
        when(bool_or(col("kind") == kind.name), kind.name) for kind in BOOKING_KINDS
    ]
    region_users = (
        salted_join(bookings.dropna(subset=["user_id"]), regions, ["place_id"])
        .groupBy("month_start", "province_id", "user_id")
        .agg(array(*kinds, lit("all")).alias("kinds"))
        .withColumn("kind", explode("kinds"))
        .dropna(subset=["kind"])
    )
    totals = (
        union_all([region_bookings, region_users])
        .groupBy("month_start", "kind", "province_id")
        .agg(
            F.sum("booked").alias("booked"),
            F.sum("used").alias("used"),
            count_distinct("business_id").alias("business_count"),
            F.count("user_id").alias("users"),
        )
    )
    return materialize_if_large(totals, ROLLUP_LEVELS)
