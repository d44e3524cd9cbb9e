"""Monthly rankings of offers and merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
)

from tillbook.functions import times
from tillbook.functions.flags import is_used
from tillbook.model import DEAL, BOOKING_KINDS
from tillbook.operators.bookings import with_booking_dates, in_periods
from tillbook.operators.facts import attach_province
from tillbook.operators.joins import split_join, union_all
from tillbook.operators.ranking import rank_among_peers, top_per_group
from tillbook.periods import Calendar
from tillbook.sources.reader import Source


def top_offers_per_merchant(
    spark: SparkSession, source: str, *, zone: str = "UTC", top: int = 3
) -> DataFrame:
    """List each merchant's most used deals and reservation offers per month, with their titles.

    Ties are broken by ``booked`` descending, then ``offer_id`` ascending.
    """
    tables = Source(spark, source)
    group_keys = ["kind", "business_id", "month_start"]
    offer_totals = (
        with_booking_dates(tables.all_bookings(), zone)
        .dropna(subset=["business_id", "offer_id"])
        .groupBy(*group_keys, "offer_id")
        .agg(F.sum("booked").alias("booked"), F.sum("used").alias("used"))
    )
    sort_order = [desc("used"), desc("booked"), asc("offer_id")]
    top_offers = top_per_group(offer_totals, group_keys, sort_order, top, "offer_rank")
    all_offers = union_all(
        tables.table(kind.offer_table).withColumn("kind", lit(kind.name))
        for kind in BOOKING_KINDS
    )
    titles = all_offers.groupBy("kind", col("id").alias("offer_id")).agg(
        F.min("title").alias("title")
    )
    with_titles = split_join(top_offers, titles, ["kind", "offer_id"], "left")
    return with_titles.select(
        *group_keys, "offer_rank", "offer_id", "title", "booked", "used"
    )


def merchant_peer_rank(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Rank merchants by deals used per province and month, with each one's share of the total.

    Peers are all merchants with a monthly deal fact in the same province and month. Ties share a
    rank, and ``median_used`` is exact.
    """
    tables = Source(spark, source)
    bookings = tables.bookings(DEAL).dropna(subset=DEAL.group_ids)
    place_totals = (
        in_periods(bookings, DEAL, Calendar("month", zone))
        .groupBy(col("stamp").alias("created_at"), "business_id", "place_id")
        .agg(count_if(is_used(DEAL)).alias("used"))
    )
    peer_keys = ["created_at", "province_id"]
    merchant_totals = (
        attach_province(place_totals, tables.place_provinces())
        .groupBy(*peer_keys, "business_id")
        .agg(F.sum("used").alias("used"))
    )
    return rank_among_peers(merchant_totals, peer_keys, "used").select(
        *merchant_totals.columns,
        "peers",
        "peer_rank",
        try_divide("used", "peer_total").alias("used_share"),
        col("peer_median").alias("median_used"),
    )


def approx_popular_deals(
    spark: SparkSession, source: str, *, zone: str = "UTC", one_in: int = 200
) -> DataFrame:
    """Find deals with at least ``1 / one_in`` of a month's bookings (0.5% by default).

    Callers should treat ``approx_bookings`` as an estimate. It is currently exact: map-side
    aggregation by deal reduces the data enough that a sketch would save little.
    """
    bookings = (
        Source(spark, source).bookings(DEAL).dropna(subset=["deal_id", "created_at"])
    )
    month = times.month_start(
        times.local_date(col("created_at"), DEAL.ticks_per_second, zone)
    )
    per_deal = bookings.groupBy(month.alias("month_start"), "deal_id").agg(
        count("*").alias("approx_bookings")
    )
    per_month = per_deal.groupBy("month_start").agg(
        F.sum("approx_bookings").alias("month_bookings")
    )
    # One row per calendar month is always small enough to broadcast.
    with_month_totals = per_deal.join(broadcast(per_month), "month_start")
    return with_month_totals.filter(
        col("approx_bookings") * one_in >= col("month_bookings")
    )
