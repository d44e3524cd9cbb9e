"""Recommend deals to customers.

Customers mostly return to merchants they know, and otherwise book popular deals. A deal's score is
therefore the customer's affinity for its merchant times its share of that merchant's
recency-weighted popularity, plus its share of market-wide popularity.

To avoid scoring every customer against every deal, deals are ranked by popularity in candidate
lists (the ``shelf`` column): one per merchant and one for the market. If a customer has booked n
deals from a list, their top k unbooked deals are among its first n + k. The work is therefore
proportional to the number of bookings, and the result is still exact.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillbook.functions.times import DAY, MILLIS_PER_SECOND
from tillbook.model import DEAL, DEFAULT_CUTOFF
from tillbook.operators.joins import salted_join, split_join, union_all
from tillbook.operators.ranking import number_rows, top_per_group
from tillbook.periods import Calendar, Span
from tillbook.session import materialize_if_large, store, materialize_in_small_tasks
from tillbook.sources.reader import Source
from tillbook.tasks import in_session, in_small_tasks

# A customer's contribution to a deal's popularity decays exponentially with booking age. Weights
# are scaled to integers so that sums are order-independent and recommendations are deterministic.
POPULARITY_SCALE = 1_000_000
HALF_LIFE_DAYS = 14
# The market has the same weight as a merchant from which the customer has booked this many deals.
MARKET_AFFINITY = 2.0
MARKET = "market"
POSITIONS_PER_ROW = 1024


def deal_recommendations(
    spark: SparkSession,
    source: str,
    *,
    cut_off: date = DEFAULT_CUTOFF,
    zone: str = "UTC",
    top: int = 5,
) -> DataFrame:
    """Recommend active deals that each customer has not booked, ranked by score.

    Only bookings before ``cut_off`` are used. Every customer gets ``top`` deals unless fewer are
    eligible. An eligible deal is listed, has been booked and had not expired by the cut-off.
    """
    tables = Source(spark, source)
    cutoff_ts = Calendar("day", zone).period(cut_off).first
    bookings = tables.bookings(DEAL, [Span(None, cutoff_ts - 1)]).dropna(
        subset=["user_id", "deal_id"]
    )
    half_lives = (F.max("created_at") / MILLIS_PER_SECOND - cutoff_ts) / (
        HALF_LIFE_DAYS * DAY
    )
    recency_weight = greatest(
        floor(POPULARITY_SCALE * F.pow(lit(2), half_lives)), lit(1)
    )
    history = materialize_in_small_tasks(
        bookings.groupBy("user_id", "deal_id").agg(
            F.min("business_id").alias("business_id"), recency_weight.alias("custom")
        )
    )
    # Each booked deal yields its own row, a position in two candidate lists and up to ``top`` more.
    # Size the tasks before the joins, which spread the market-wide list across all of them.
    fan_out = max(top, 0) + 3
    history = in_small_tasks(history, fan_out)
    active_deals = (
        tables.table("deals")
        .groupBy(col("id").alias("deal_id"))
        .agg(count_if(col("expire_at") < cutoff_ts).alias("expired"))
        .filter(col("expired") == 0)
    )
    popularity = store(_deal_popularity(history))
    candidates = store(
        _rank_candidates(split_join(popularity, active_deals, ["deal_id"], "left_semi"))
    )
    booked = salted_join(history.select("user_id", "deal_id"), popularity, ["deal_id"])
    scored = split_join(
        _candidate_positions(booked, candidates, top), candidates, ["position"]
    ).select("user_id", "deal_id", (col("pull") * col("custom")).alias("score"))
    # Booked deals are unioned in with a null score, which excludes them without an extra shuffle.
    unbooked = (
        union_all([scored, history.select("user_id", "deal_id")])
        .groupBy("user_id", "deal_id")
        .agg(when(count("score") == count("*"), F.max("score")).alias("score"))
        .dropna(subset=["score"])
    )
    top_deals = top_per_group(
        unbooked, ["user_id"], [desc("score"), "deal_id"], top, "deal_rank"
    )
    top_deals = top_deals.select("user_id", "deal_rank", "deal_id", "score")
    return in_session(materialize_if_large(top_deals, fan_out), spark)


def _deal_popularity(history: DataFrame) -> DataFrame:
    """Return each deal's recency-weighted popularity (``custom``) and top-selling merchant."""
    sales = history.groupBy("deal_id", "business_id").agg(
        F.sum("custom").alias("custom"), count("business_id").alias("customers")
    )
    top_merchant = F.max(struct("customers", "business_id"))["business_id"]
    return sales.groupBy("deal_id").agg(
        top_merchant.alias("business_id"), F.sum("custom").alias("custom")
    )


def _explode_candidate_lists(df: DataFrame) -> DataFrame:
    """Emit each row once for the market-wide list and once for its merchant's list, if any."""
    list_keys = array(lit(MARKET), col("business_id").cast("string"))
    return df.withColumn("shelf", explode(list_keys)).dropna(subset=["shelf"])


def _rank_candidates(popularity: DataFrame) -> DataFrame:
    """Assign each candidate a global ``position``, ordered by list and descending popularity."""
    sort_order = ["shelf", desc("custom"), "deal_id"]
    return number_rows(
        _explode_candidate_lists(popularity).drop("business_id"), sort_order, "position"
    )


def _candidate_positions(
    booked: DataFrame, candidates: DataFrame, top: int
) -> DataFrame:
    """Return the positions that can hold a customer's top deals, with list weights (``pull``)."""
    list_stats = candidates.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("custom").alias("shelf_custom"),
    )
    booked_counts = (
        _explode_candidate_lists(booked)
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("deals"))
    )
    is_market = col("shelf") == MARKET
    market_weight = (
        MARKET_AFFINITY / candidates.filter(is_market).select(F.sum("custom")).scalar()
    )
    weight = market_weight + when(is_market, 0).otherwise(
        col("deals") / col("shelf_custom")
    )
    last_position = least("last", col("first") + col("deals") + top - 1)
    # Explode in chunks to avoid a huge array for a customer who has booked nearly every deal.
    chunk_starts = sequence("first", last_position, lit(POSITIONS_PER_ROW).cast("long"))
    positions = sequence(
        "start", least(last_position, col("start") + POSITIONS_PER_ROW - 1)
    )
    return (
        salted_join(
            booked_counts,
            list_stats,
            ["shelf"],
            sample_of=_explode_candidate_lists(booked),
        )
        .withColumn("start", explode(chunk_starts))
        .select("user_id", weight.alias("pull"), explode(positions).alias("position"))
    )
