"""Customer behaviour: deal attribution, booking bursts and customer overlap between merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from tillbook.functions.flags import is_completed, is_used
from tillbook.functions.times import DAY, HOUR, MILLIS_PER_SECOND, epoch_millis
from tillbook.model import DEAL, RESERVATION
from tillbook.operators.bookings import distinct_customers
from tillbook.operators.joins import split_join, union_all
from tillbook.operators.overlaps import PAIR_FAN_OUT, top_partners
from tillbook.operators.timelines import sessionize_events, running_extreme
from tillbook.session import materialize_if_large, materialize_in_small_tasks
from tillbook.sources.reader import Source
from tillbook.tasks import in_session, in_small_tasks


def deal_to_reservation(
    spark: SparkSession, source: str, *, within_days: int = 30
) -> DataFrame:
    """Attribute reservations to the customer's latest used deal at the merchant and total per deal.

    The deal must have been booked before the reservation, by at most ``within_days``. Ties within
    the same millisecond go to the smallest deal id.
    """
    tables = Source(spark, source)
    customer_keys = ["business_id", "user_id"]
    # Shift deals forward by 1 ms so that they only match strictly later reservations.
    deals = (
        tables.bookings(DEAL)
        .filter(is_used(DEAL))
        .select(*customer_keys, (col("created_at") + 1).alias("at"), "deal_id")
    )
    reservations = tables.bookings(RESERVATION).select(
        *customer_keys,
        epoch_millis(col("created_at")).alias("at"),
        is_completed().alias("completed")
    )
    # The max of this struct is the latest deal; bitwise NOT breaks ties by the smallest id.
    candidate = struct(
        (col("at") - 1).alias("at"), bitwise_not(F.min("deal_id")).alias("id")
    )
    events = union_all([deals.dropna(), reservations.dropna()])
    timeline = events.groupBy(*customer_keys, "at").agg(
        when(count("deal_id") > 0, candidate).alias("deal"),
        count("completed").alias("reservations"),
        count_if("completed").alias("completed"),
    )
    gap_ms = col("at") - col("deal.at")
    reservation_count = col("reservations")
    mean_gap_ms = F.sum(gap_ms.cast("double") * reservation_count) / F.sum(
        reservation_count
    )
    return (
        running_extreme(
            timeline,
            customer_keys,
            "at",
            "deal",
            F.max,
            HOUR * MILLIS_PER_SECOND,
            sample_of=events,
        )
        .filter(
            (reservation_count > 0) & (gap_ms <= within_days * DAY * MILLIS_PER_SECOND)
        )
        .groupBy("business_id", bitwise_not("deal.id").alias("deal_id"))
        .agg(
            F.sum(reservation_count).alias("reservations"),
            F.sum("completed").alias("completed"),
            count_distinct("user_id").alias("users"),
            (mean_gap_ms / (HOUR * MILLIS_PER_SECOND)).alias("mean_gap_hours"),
        )
    )


def repeat_booking_bursts(
    spark: SparkSession, source: str, *, gap_minutes: int = 30, min_bookings: int = 3
) -> DataFrame:
    """Find sessions in which a user repeatedly books the same deal.

    These sessions inflate ``booked`` relative to ``user_booked``. A session continues, across days
    and places, while bookings are at most ``gap_minutes`` apart. Exact duplicates count once.
    """
    keys = ["business_id", "deal_id", "user_id"]
    bookings = Source(spark, source).bookings(DEAL).dropna(subset=[*keys, "created_at"])
    max_gap_ms = gap_minutes * 60 * MILLIS_PER_SECOND
    return (
        sessionize_events(
            bookings.distinct(),
            keys,
            "created_at",
            max_gap_ms,
            min_bookings,
            sample_of=bookings,
        )
        .groupBy(*keys, col("run_start").alias("first_ms"))
        .agg(
            F.max("created_at").alias("last_ms"),
            count("*").alias("bookings"),
            count_if(is_used(DEAL)).alias("used"),
            count_distinct("place_id").alias("place_count"),
        )
    )


def shared_customers(spark: SparkSession, source: str, *, top: int = 5) -> DataFrame:
    """Find each merchant's top peers by number of shared customers.

    Counts are exact and ties go to the smaller id. ``jaccard`` is the intersection over union of
    the two merchants' customer sets.
    """
    customers = materialize_in_small_tasks(
        distinct_customers(Source(spark, source).all_bookings())
    )
    customers = in_small_tasks(customers, PAIR_FAN_OUT)
    user_counts = customers.groupBy("business_id").agg(count("*").alias("users"))
    peer_user_counts = user_counts.toDF("other_business_id", "other_users")
    peers = split_join(top_partners(customers, top), user_counts, ["business_id"])
    peers = split_join(peers, peer_user_counts, ["other_business_id"])
    shared_users = col("shared_users")
    jaccard = shared_users / (col("users") + col("other_users") - shared_users)
    peers = peers.select(
        "business_id",
        "peer_rank",
        "other_business_id",
        shared_users,
        jaccard.alias("jaccard"),
    )
    return in_session(materialize_if_large(peers, PAIR_FAN_OUT), spark)
