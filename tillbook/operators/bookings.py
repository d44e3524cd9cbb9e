"""Filter, normalize and validate booking rows."""

from collections.abc import Callable, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.functions import times
from tillbook.functions.flags import any_null, is_booked, is_used
from tillbook.model import DEAL, BOOKING_KINDS, RESERVATION, BookingKind
from tillbook.operators.joins import salted_join, union_all
from tillbook.periods import Calendar


def validate_business_id(business_id: object) -> int:
    """Validate that the id is a 64-bit integer before Spark can implicitly cast it."""
    if isinstance(business_id, bool) or not isinstance(business_id, Integral):
        raise ValueError(f"business id must be an integer, not {business_id!r}")
    if not -(2**63) <= business_id < 2**63:
        raise ValueError(f"business id {business_id} does not fit into 64 bits")
    return int(business_id)


def filter_by_business(df: DataFrame, business_id: int | None) -> DataFrame:
    """Filter to one business, or return all rows if ``business_id`` is ``None``."""
    if business_id is None:
        return df
    return df.filter(col("business_id") == validate_business_id(business_id))


def in_periods(bookings: DataFrame, kind: BookingKind, calendar: Calendar) -> DataFrame:
    """Filter to bookings that belong to a period and add the period timestamp as ``stamp``."""
    created_at = col("created_at")
    period_ts = calendar.stamp(created_at, kind.ticks_per_second)
    period_bookings = bookings.filter(created_at.isNotNull()).withColumn(
        "stamp", period_ts
    )
    if calendar.whole_last_second or kind.ticks_per_second == 1:
        return period_bookings
    return period_bookings.filter(
        ~times.is_after_period_end(created_at, kind.ticks_per_second, col("stamp"))
    )


def period_stamp(created_at: Column, kind: BookingKind, calendar: Calendar) -> Column:
    """Return the period timestamp :func:`in_periods` assigns, or null if it drops the booking."""
    period_ts = calendar.stamp(created_at, kind.ticks_per_second)
    if calendar.whole_last_second:
        return period_ts
    return when(
        ~times.is_after_period_end(created_at, kind.ticks_per_second, period_ts),
        period_ts,
    )


def distinct_slices(
    bookings: DataFrame, kind: BookingKind, calendar: Calendar, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct combinations of ``(business_id, created_at)`` slice and ``keep`` columns."""
    period_bookings = in_periods(bookings, kind, calendar).dropna(
        subset=["business_id"]
    )
    return period_bookings.select(
        "business_id", col("stamp").alias("created_at"), *keep
    ).distinct()


def within_slices(
    bookings: DataFrame,
    slices: DataFrame,
    kind: BookingKind,
    calendar: Calendar,
    join: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Filter bookings to the given ``(business_id, created_at)`` slices."""
    slice_keys = slices.select("business_id", col("created_at").alias("stamp"))
    period_bookings = in_periods(bookings, kind, calendar)
    return join(period_bookings, slice_keys, slice_keys.columns, "left_semi").drop(
        "stamp"
    )


def union_bookings(deal_bookings: DataFrame, reservations: DataFrame) -> DataFrame:
    """Union deal bookings and reservations into a common schema, preserving every row.

    ``offer_id`` is the deal or reservation offer, ``created_ms`` is the time in milliseconds, and
    ``booked`` and ``used`` are 0/1 flags computed by the rules of the row's ``kind``.
    """

    def normalize_schema(bookings: DataFrame, kind: BookingKind) -> DataFrame:
        return bookings.select(
            lit(kind.name).alias("kind"),
            kind.key,
            "business_id",
            "place_id",
            col(kind.offer).alias("offer_id"),
            "user_id",
            "status",
            times.epoch_millis(col("created_at"), kind.ticks_per_second).alias(
                "created_ms"
            ),
            is_booked(kind).cast("int").alias("booked"),
            is_used(kind).cast("int").alias("used"),
        )

    return union_all(
        [
            normalize_schema(deal_bookings, DEAL),
            normalize_schema(reservations, RESERVATION),
        ]
    )


def with_booking_dates(
    unified_bookings: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Add the local calendar ``booking_day`` and ``month_start``, dropping rows with no date."""
    day = times.local_date(col("created_ms"), times.MILLIS_PER_SECOND, time_zone)
    return unified_bookings.filter(day.isNotNull()).withColumns(
        {"booking_day": day, "month_start": times.month_start(day)}
    )


def counts_by_kind() -> dict[str, Column]:
    """Return non-null aggregates for unified bookings: ``deal_booked``, ``deal_used``, etc."""
    return {
        f"{kind.name}_{flag}": F.sum(
            when(col("kind") == kind.name, col(flag)).otherwise(0)
        )
        for kind in BOOKING_KINDS
        for flag in ("booked", "used")
    }


def distinct_customers(unified_bookings: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(business_id, user_id)`` pairs, which excludes guests."""
    return unified_bookings.select("business_id", "user_id").dropna().distinct()


def with_rejection_reason(
    bookings: DataFrame, place_status: DataFrame, kind: BookingKind, calendar: Calendar
) -> DataFrame:
    """Add the first ``reason`` a booking is excluded from the facts, or null if it is valid.

    ``place_status`` comes from :func:`tillbook.operators.dimensions.place_province_status`.
    """
    created_at = col("created_at")
    period_ts = calendar.stamp(created_at, kind.ticks_per_second)
    after_period_end = times.is_after_period_end(
        created_at, kind.ticks_per_second, period_ts
    )
    reason = (
        when(created_at.isNull(), "null_time")
        .when(any_null(*kind.group_ids), "null_key")
        .when(after_period_end & lit(not calendar.whole_last_second), "last_second")
        .when(col("has_province").isNull(), "unknown_place")
        .when(~col("has_province"), "no_province")
    )
    joined = salted_join(bookings, place_status, ["place_id"], "left")
    return joined.withColumn("reason", reason).drop("has_province")
