"""Data quality checks that flag or quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillbook.functions.phones import is_valid_phone
from tillbook.model import BOOKING_KINDS, BookingKind
from tillbook.operators.bookings import with_rejection_reason
from tillbook.operators.dimensions import place_province_status
from tillbook.operators.joins import union_all
from tillbook.periods import Calendar
from tillbook.session import run_concurrently, scratch_folder
from tillbook.sources.reader import Source

QUARANTINE_COLUMNS = (
    "kind",
    "id",
    "reservation_code",
    "business_id",
    "place_id",
    "offer_id",
    "user_id",
    "status",
    "created_at",
    "reason",
)


def booking_quarantine(
    spark: SparkSession, source: str, target: str | None = None, *, zone: str = "UTC"
) -> DataFrame:
    """Quarantine bookings that the daily builds would silently drop, with a rejection reason.

    One pass over each table writes ``validated_<table>/verdict=accepted`` and ``verdict=rejected``.
    Unexpected statuses, guests and unknown businesses or offers are accepted, because the builds
    count them. Returns the rejected rows of both kinds with their values unchanged.
    """
    tables = Source(spark, source)
    calendar = Calendar("day", zone)
    tables.check(*(kind.table for kind in BOOKING_KINDS), "places", "provinces")
    target = target or scratch_folder(spark, "quarantine")
    places = place_province_status(tables.table("places"), tables.table("provinces"))

    def validate_bookings(kind: BookingKind) -> DataFrame:
        validated = with_rejection_reason(
            tables.bookings(kind), places, kind, calendar
        ).withColumn(
            "verdict", when(col("reason").isNull(), "accepted").otherwise("rejected")
        )
        path = f"{target}/validated_{kind.table}"
        validated.write.partitionBy("verdict").parquet(path, mode="overwrite")
        stored = spark.read.schema(validated.schema).parquet(path)
        return stored.filter(col("verdict") == "rejected").withColumns(
            {"kind": lit(kind.name), "offer_id": col(kind.offer)}
        )

    return union_all(run_concurrently(spark, validate_bookings, BOOKING_KINDS)).select(
        *QUARANTINE_COLUMNS
    )


def phone_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flag each phone number as valid or invalid, and write both counts to ``phone_counts``."""
    phones = Source(spark, source).table("user_phones")
    flagged = phones.withColumn("is_valid", is_valid_phone(col("phone")))
    counts = flagged.agg(
        count_if(col("is_valid")).alias("valid"),
        count_if(~col("is_valid")).alias("invalid"),
    )
    target = target or scratch_folder(spark, "phones")
    counts.write.parquet(f"{target}/phone_counts", mode="overwrite")
    return flagged
