"""Find expired deals and block the daily deal report for businesses that have one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from tillbook.errors import ReportNotFoundError
from tillbook.functions.times import MILLIS_PER_SECOND, floor_div
from tillbook.operators.bookings import filter_by_business
from tillbook.operators.joins import salted_join, split_join


def deal_expiries(deals: DataFrame) -> DataFrame:
    """Return the earliest ``expire_at`` for each ``deal_id`` that has an expiry."""
    expiries = deals.select(col("id").alias("deal_id"), "expire_at").dropna()
    return expiries.groupBy("deal_id").agg(F.min("expire_at").alias("expire_at"))


def deals_expired_before(deals: DataFrame, period_ts: int) -> DataFrame:
    """Return expiries strictly before ``period_ts``. A deal expiring at period end is still active."""
    return deal_expiries(deals.filter(col("expire_at") < period_ts))


def filter_expired_deal_facts(
    facts: DataFrame, deals: DataFrame, period_ts: int
) -> DataFrame:
    """Filter to facts whose deal expired before ``period_ts`` and add its ``expire_at``."""
    return split_join(facts, deals_expired_before(deals, period_ts), ["deal_id"])


def booked_after_expiry(
    bookings: DataFrame, deals: DataFrame, sample_of: DataFrame | None = None
) -> DataFrame:
    """Return bookings created after their deal expired (in whole seconds), with ``seconds_late``."""
    seconds_late = floor_div(col("created_at"), MILLIS_PER_SECOND) - col("expire_at")
    bookings_with_expiry = salted_join(
        bookings, deal_expiries(deals), ["deal_id"], sample_of=sample_of
    )
    return bookings_with_expiry.withColumn("seconds_late", seconds_late).filter(
        col("seconds_late") > 0
    )


def blocked_businesses(
    history: DataFrame, deals: DataFrame, period_ts: int
) -> DataFrame:
    """Return each ``business_id`` with at least one expired deal anywhere in ``history``."""
    business_deals = history.select("business_id", "deal_id").distinct()
    expired = split_join(
        business_deals, deals_expired_before(deals, period_ts), ["deal_id"], "left_semi"
    )
    return expired.select("business_id").distinct()


def exclude_blocked_businesses(
    facts: DataFrame,
    history: DataFrame,
    deals: DataFrame,
    period_ts: int,
    business_id: int | None,
) -> DataFrame:
    """Exclude the facts of businesses that have an expired deal anywhere in ``history``.

    Raises:
        ReportNotFoundError: If the requested ``business_id`` is blocked. A business that only
            has no data gets an empty result instead.
    """
    blocked = blocked_businesses(
        filter_by_business(history, business_id), deals, period_ts
    )
    if business_id is None:
        return split_join(facts, blocked, ["business_id"], "left_anti")
    if not blocked.isEmpty():
        raise ReportNotFoundError(business_id)
    return facts


def business_block_times(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the epoch second after which daily reports are blocked, per affected business.

    A report is blocked once its period timestamp is at or after a fact's ``created_at`` and after
    the expiry of that fact's deal. History is append-only, so the block is permanent.
    """
    block_time = greatest(col("created_at") - 1, "expire_at")
    history_with_expiry = split_join(history, deal_expiries(deals), ["deal_id"])
    return history_with_expiry.groupBy("business_id").agg(
        F.min(block_time).alias("blocked_after")
    )


def business_block_status(
    history: DataFrame, deals: DataFrame, period_ts: int
) -> DataFrame:
    """Return total and expired deal counts and the block status of each business in ``history``."""
    business_deals = history.select("business_id", "deal_id").distinct()
    expired_count = col("expired_deals")
    deal_count = col("deal_count")
    return (
        split_join(
            business_deals, deals_expired_before(deals, period_ts), ["deal_id"], "left"
        )
        .groupBy("business_id")
        .agg(
            count("*").alias("deal_count"),
            count("expire_at").alias("expired_deals"),
            F.min("expire_at").alias("first_expire_at"),
        )
        .withColumns(
            {"blocked": expired_count > 0, "all_expired": expired_count == deal_count}
        )
    )
