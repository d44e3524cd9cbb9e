"""Column expressions for epoch times, local dates and time ranges.

The time zone is always passed as an argument. Casts between dates and timestamps are avoided
because they depend on the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    try_multiply,
    unix_date,
    unix_seconds,
    when,
)

MILLIS_PER_SECOND = 1000
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
# About 285,000 years from the epoch, just within the range of Spark timestamps.
MAX_EPOCH_SECONDS = 9 * 10**12


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, including negative (pre-1970) values."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round down, without converting to double."""
    if divisor == 1:
        return value
    return call_function("div", floor_to(value, divisor), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide and round up, without converting to double."""
    return floor_div(value + (divisor - 1), divisor)


def epoch_millis(epoch_time: Column, ticks_per_second: int = 1) -> Column:
    """Convert an epoch time to 64-bit milliseconds, returning null on overflow."""
    if ticks_per_second == MILLIS_PER_SECOND:
        return epoch_time.cast("long")
    return try_multiply(
        epoch_time.cast("long"), lit(MILLIS_PER_SECOND // ticks_per_second)
    )


def local_date(
    epoch_time: Column, ticks_per_second: int = 1, zone: str = "UTC"
) -> Column:
    """Convert an epoch time to a local date in ``zone``, returning null if it is out of range."""
    if zone == "UTC":
        days = floor_div(epoch_time, DAY * ticks_per_second)
    else:
        days = floor_div(
            _to_local_seconds(floor_div(epoch_time, ticks_per_second), zone), DAY
        )
    limit = MAX_EPOCH_SECONDS * ticks_per_second
    return when(
        epoch_time.between(-limit, limit), date_from_unix_date(days.cast("int"))
    )


def second_of_day(seconds: Column, zone: str = "UTC") -> Column:
    """Return the wall-clock time of day in ``zone``, in seconds. Out-of-range times use UTC."""
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return pmod(
        when(in_range, _to_local_seconds(seconds, zone)).otherwise(seconds), lit(DAY)
    )


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def day_start(day: Column, zone: str = "UTC") -> Column:
    """Return the first epoch second of a local date."""
    local_seconds = unix_date(day).cast("long") * DAY
    if zone == "UTC":
        return local_seconds
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), zone))


def day_end(day: Column, zone: str = "UTC") -> Column:
    """Return the last epoch second of a local date, accounting for offset changes such as DST."""
    return day_start(date_add(day, 1), zone) - 1


def format_local_datetime(day: Column, time_of_day: str) -> Column:
    """Format a date and a time of day as ``YYYY-MM-DD HH:MM:SS``."""
    return concat(day.cast("string"), lit(f" {time_of_day}"))


def is_after_period_end(
    epoch_time: Column, ticks_per_second: int, period_end: Column
) -> Column:
    """Return whether a time is after ``period_end`` (23:59:59.000 on the period's last day)."""
    return epoch_time > period_end * ticks_per_second


def in_spans(
    epoch_time: Column,
    spans: Sequence[tuple[int | None, int | None]],
    ticks_per_second: int = 1,
) -> Column:
    """Return whether a time falls within any of the inclusive ranges of whole epoch seconds.

    The raw column is compared with literals to allow predicate pushdown to Parquet and databases.
    The predicates are combined as a balanced tree to limit expression depth for long lists.
    """
    if len(spans) > 1:
        mid = len(spans) // 2
        left, right = spans[:mid], spans[mid:]
        return in_spans(epoch_time, left, ticks_per_second) | in_spans(
            epoch_time, right, ticks_per_second
        )
    if not spans:
        return lit(False)
    start, end = spans[0]
    in_range = epoch_time.isNotNull()
    if start is not None:
        in_range &= epoch_time >= start * ticks_per_second
    if end is not None:
        in_range &= epoch_time < (end + 1) * ticks_per_second
    return in_range


def _to_local_seconds(seconds: Column, zone: str) -> Column:
    clamped = least(greatest(seconds, lit(-MAX_EPOCH_SECONDS)), lit(MAX_EPOCH_SECONDS))
    return unix_seconds(from_utc_timestamp(timestamp_seconds(clamped), zone))
