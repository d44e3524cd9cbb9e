"""Booking status rates and redemption delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, percentile_approx

from tillbook.functions import times
from tillbook.functions.flags import has_status, is_booked
from tillbook.model import RESERVATION, STATUSES
from tillbook.operators.changes import filter_redemptions
from tillbook.sources.reader import Source

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def reservation_status_rates(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Compute the share of reservations in each status, and with a code, per place and month.

    ``other_share`` covers misspelt, unknown and null statuses, so the six status shares sum to 1.
    """
    reservations = Source(spark, source).bookings(RESERVATION)
    month = times.month_start(times.local_date(col("created_at"), zone=zone))
    total = F.count("*")
    counts = {status: count_if(has_status(status)) for status in STATUSES}
    counts["other"] = total - sum(counts.values())
    counts["coded"] = count_if(is_booked(RESERVATION))
    return (
        reservations.dropna(subset=["business_id", "place_id", "created_at"])
        .groupBy("business_id", "place_id", month.alias("month_start"))
        .agg(
            total.alias("reservations"),
            *((count / total).alias(f"{name}_share") for name, count in counts.items()),
        )
    )


def approx_redemption_delay(
    spark: SparkSession, source: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of deal redemption delay per merchant.

    The delay is the time from a booking's creation to the first change that completed it. Estimates
    use mergeable, bounded-size sketches with a relative rank error of at most ``1 / accuracy``.
    """
    delay = col("changed_at") - col("created_at")
    percentiles = percentile_approx("delay", list(QUANTILES.values()), accuracy)
    return (
        filter_redemptions(Source(spark, source).table("deal_booking_changes"))
        .groupBy("id")
        .agg(
            min_by("business_id", "change_id").alias("business_id"),
            min_by(delay, "change_id").alias("delay"),
        )
        .filter(col("business_id").isNotNull() & (col("delay") >= 0))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("redemptions"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
