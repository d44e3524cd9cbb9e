"""Row-level booking predicates. Every flag is true or false, never null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tillbook.model import BookingKind


def has_status(status: str) -> Column:
    """Return whether the status matches exactly, including case and whitespace."""
    return col("status").eqNullSafe(status)


def is_completed() -> Column:
    return has_status("completed")


def is_open() -> Column:
    """Return whether the booking is pending or accepted, and so can still be used."""
    return has_status("pending") | has_status("accepted")


def is_booked(kind: BookingKind) -> Column:
    """Return whether the booking key is non-null: the id for deals, the code for reservations."""
    return col(kind.key).isNotNull()


def is_used(kind: BookingKind) -> Column:
    """Return whether the booking is completed. Reservations must also have a non-null code."""
    return is_completed() & is_booked(kind) if kind.used_needs_key else is_completed()


def any_null(*columns: str) -> Column:
    has_null = lit(False)
    for column in columns:
        has_null |= col(column).isNull()
    return has_null
