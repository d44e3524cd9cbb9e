"""Aggregate bookings into facts: counts per business, place, offer and period.

Aggregation runs in two stages to handle skew. The first also groups by user, which spreads a hot
business across all tasks and reduces a hot user to one row per task before the shuffle. The second
aggregates across users, giving exact distinct counts from a single scan of the bookings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tillbook.functions.flags import has_status, is_booked, is_completed, is_used
from tillbook.model import BookingKind
from tillbook.operators.bookings import in_periods
from tillbook.operators.joins import split_join, union_all
from tillbook.periods import Calendar


def user_tallies(
    bookings: DataFrame, kind: BookingKind, calendar: Calendar
) -> DataFrame:
    """Count rows per business, place, offer, period and user. Guests are grouped as one null user.

    Bookings with a null business, place or offer are excluded. ``created_at`` is the period
    timestamp, and ``completed`` is true if any of the user's bookings in the group is completed.
    """
    return user_counts_by_period(in_periods(bookings, kind, calendar), kind)


def user_counts_by_period(period_bookings: DataFrame, kind: BookingKind) -> DataFrame:
    """Compute :func:`user_tallies` for bookings that already have a period ``stamp`` column."""
    flags = [is_booked(kind), is_used(kind), *map(has_status, kind.counted_statuses)]
    counts = [
        F.sum(flag.cast("long")).alias(name)
        for name, flag in zip(kind.row_counts, flags)
    ]
    return (
        period_bookings.dropna(subset=list(kind.group_ids))
        .groupBy(*kind.group_ids, col("stamp").alias("created_at"), "user_id")
        .agg(*counts, bool_or(is_completed()).alias("completed"))
    )


def merge_tallies(tallies: DataFrame, kind: BookingKind) -> DataFrame:
    """Merge partial counts into one row per business, place, offer, period and user."""
    return tallies.groupBy(*kind.group_ids, "created_at", "user_id").agg(
        *(F.sum(name).alias(name) for name in kind.row_counts),
        bool_or("completed").alias("completed"),
    )


def aggregate_user_counts(tallies: DataFrame, kind: BookingKind) -> DataFrame:
    """Aggregate across users. The null user counts in ``user_used`` but not in ``user_booked``."""
    return tallies.groupBy(*kind.group_ids, "created_at").agg(
        *(F.sum(name).alias(name) for name in kind.row_counts),
        count("user_id").alias("user_booked"),
        count_if("completed").alias("user_used"),
    )


def attach_province(metrics: DataFrame, place_provinces: DataFrame) -> DataFrame:
    """Join each row to every province of its place, dropping places with no province."""
    return split_join(metrics, place_provinces, ["place_id"])


def facts_from_user_counts(
    tallies: DataFrame, place_provinces: DataFrame, kind: BookingKind
) -> DataFrame:
    """Build fact rows from counts that have one row per user in each group."""
    return attach_province(
        aggregate_user_counts(tallies, kind), place_provinces
    ).select(*kind.fact_columns)


def build_facts(
    bookings: DataFrame,
    place_provinces: DataFrame,
    kind: BookingKind,
    calendar: Calendar,
) -> DataFrame:
    """Build fact rows for every business and period in ``bookings``."""
    return facts_from_user_counts(
        user_tallies(bookings, kind, calendar), place_provinces, kind
    )


def find_restatements(
    before: DataFrame, after: DataFrame, kind: BookingKind
) -> DataFrame:
    """Return the facts that were ``added``, ``removed`` or ``changed``, with old and new counts."""
    keys = [*kind.fact_ids, "created_at"]
    old, new = col("old"), col("new")
    joined = before.select(*keys, struct(*kind.metrics).alias("old")).join(
        after.select(*keys, struct(*kind.metrics).alias("new")), keys, "full"
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys,
        change_type.alias("change_type"),
        *(old[metric].alias(f"old_{metric}") for metric in kind.metrics),
        *(new[metric].alias(f"new_{metric}") for metric in kind.metrics),
    )


def find_discrepancies(
    stored_facts: DataFrame, expected_facts: DataFrame, kind: BookingKind
) -> DataFrame:
    """Return facts whose stored rows are ``missing``, ``orphan``, ``wrong`` or ``doubled``.

    Each row has the first matching ``problem``, the stored totals and the expected counts. Stored
    rows may contain duplicates and nulls in any column. Both sides are reconciled in one aggregation.
    """
    keys = [*kind.fact_ids, "created_at"]
    metrics = struct(*kind.metrics)
    actual = col("found")
    expected = F.max("truth")
    stored_row_count = count("found")
    discrepancy_type = (
        when(stored_row_count == 0, "missing")
        .when(expected.isNull(), "orphan")
        .when((F.min(actual) != expected) | (F.max(actual) != expected), "wrong")
        .when(stored_row_count > 1, "doubled")
    )
    sources = {"found": stored_facts, "truth": expected_facts}
    combined = union_all(
        facts.select(*keys, metrics.alias(name)) for name, facts in sources.items()
    )
    comparison = combined.groupBy(*keys).agg(
        discrepancy_type.alias("problem"),
        stored_row_count.alias("stored_rows"),
        *(
            coalesce(F.sum(actual[name]), lit(0)).alias(f"stored_{name}")
            for name in kind.row_counts
        ),
        *(expected[name].alias(name) for name in kind.metrics),
    )
    return comparison.dropna(subset=["problem"])
