"""Conformed views of the source: unified bookings, the period calendar and the province lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tillbook.functions import times
from tillbook.operators.joins import split_join
from tillbook.periods import Calendar
from tillbook.sources.reader import Source

MARKET_ZONES = ("UTC", "Asia/Ho_Chi_Minh", "America/New_York")


def unified_bookings(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Union both booking tables, with a common time unit, period stamps and 0/1 flags.

    No rows are dropped, and time units are never inferred from a value's magnitude.
    """
    created_ms = col("created_ms")
    bookings = Source(spark, source).all_bookings()
    return bookings.select(
        "kind",
        "id",
        "reservation_code",
        "business_id",
        "place_id",
        "offer_id",
        "user_id",
        "status",
        created_ms,
        Calendar("day", zone)
        .stamp(created_ms, times.MILLIS_PER_SECOND)
        .alias("day_end"),
        Calendar("month", zone)
        .stamp(created_ms, times.MILLIS_PER_SECOND)
        .alias("month_end"),
        "booked",
        "used",
    )


def period_calendar(
    spark: SparkSession, source: str, *, zones: Sequence[str] = MARKET_ZONES
) -> DataFrame:
    """Return the day and month bounds of every local date that has bookings, per time zone."""
    zones = list(dict.fromkeys(zones))
    local_dates = [
        struct(
            lit(zone).alias("zone_name"),
            times.local_date(col("created_ms"), times.MILLIS_PER_SECOND, zone).alias(
                "local_date"
            ),
        )
        for zone in zones
    ]
    day = col("local_date")
    bounds = [when(col("zone_name") == zone, _bounds(day, zone)) for zone in zones]
    return (
        Source(spark, source)
        .all_bookings()
        .filter(col("created_ms").isNotNull())
        .select(inline(array(*local_dates)))
        .groupBy("zone_name", "local_date")
        .agg(coalesce(*bounds).alias("bounds"), count("*").alias("bookings"))
        .select("zone_name", "local_date", "bounds.*", "bookings")
    )


def place_province_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Map each place to the ids and names of the provinces its bookings are counted under.

    Unmapped places are excluded from the facts; a place with two provinces counts fully in both.
    """
    tables = Source(spark, source)
    province_names = (
        tables.table("provinces").toDF("province_id", "province_name").distinct()
    )
    return split_join(tables.place_provinces(), province_names, ["province_id"])


def _bounds(day: Column, zone: str) -> Column:
    day_calendar = Calendar("day", zone)
    month_calendar = Calendar("month", zone)
    return struct(
        times.format_local_datetime(day, "00:00:00").alias("day_from_text"),
        times.format_local_datetime(day, "23:59:59").alias("day_end_text"),
        day_calendar.first_second(day).alias("day_from"),
        day_calendar.last_second(day).alias("day_end"),
        times.epoch_millis(day_calendar.first_second(day)).alias("day_from_ms"),
        times.epoch_millis(day_calendar.last_second(day)).alias("day_end_ms"),
        month_calendar.first_second(day).alias("month_from"),
        month_calendar.last_second(day).alias("month_end"),
    )
