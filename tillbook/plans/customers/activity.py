"""Distinct customer counts per merchant over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)
from pyspark.sql.types import BinaryType

from tillbook.functions import times
from tillbook.operators.bookings import with_booking_dates
from tillbook.periods import Calendar
from tillbook.session import scratch_folder
from tillbook.sources.reader import Source
from tillbook.sources.schemas import schema_of
from tillbook.sources.tables import PartitionedTable

# A HyperLogLog sketch with 2^13 registers takes at most 8 KiB and has a standard error near 1.2%.
SKETCH_BITS = 13
SKETCH_SCHEMA = schema_of(["business_id", "created_at", "bookings"]).add(
    "users", BinaryType()
)


def rolling_active_users(
    spark: SparkSession,
    source: str,
    *,
    zone: str = "UTC",
    windows: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Count exact distinct customers per merchant and day over rolling 1, 7 and 28-day windows.

    For an n-day window, each user's visits are sessionized on gaps of more than n days. A user is
    active from a session's first visit until n days after its last. The count is therefore the
    cumulative sessions started minus those that ended at least n days ago, which avoids holding
    sets of users in memory.
    """
    bookings = with_booking_dates(Source(spark, source).all_bookings(), zone).dropna(
        subset=["business_id"]
    )
    day = unix_date("booking_day")
    user_window = Window.partitionBy("business_id", "user_id").orderBy(day)
    merchant_window = Window.partitionBy("business_id").orderBy(day)

    def count_boundaries(gap_col: str, days: int) -> Column:
        return count(
            when(col(gap_col).isNull() | (col(gap_col) > days), col("user_id"))
        )

    def running_sum(col_name: str, days_ago: int) -> Column:
        frame = merchant_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return coalesce(F.sum(col_name).over(frame), lit(0))

    gaps = {
        "before": day - lag(day).over(user_window),
        "after": lead(day).over(user_window) - day,
    }
    user_counts = {
        f"users_{n}d": running_sum(f"begun_{n}", 0) - running_sum(f"closed_{n}", n)
        for n in windows
    }
    return (
        bookings.select("business_id", "user_id", "booking_day")
        .distinct()
        .withColumns(gaps)
        .groupBy("business_id", "booking_day")
        .agg(
            *(count_boundaries("before", n).alias(f"begun_{n}") for n in windows),
            *(count_boundaries("after", n).alias(f"closed_{n}") for n in windows),
        )
        .withColumns(user_counts)
        .select("business_id", "booking_day", *user_counts)
    )


def approx_period_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    zone: str = "UTC",
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Estimate each merchant's distinct customers per week and month from stored daily sketches.

    Overwrites the ``daily_user_sketches`` partitions from ``first_day`` to ``last_day`` (all days
    by default), then computes the estimates from that table alone.
    """
    tables = Source(spark, source)
    calendar = Calendar("day", zone)
    path = f"{target or scratch_folder(spark, 'sketches')}/daily_user_sketches"
    sketch_table = PartitionedTable(spark, path, SKETCH_SCHEMA)
    span = calendar.span(first_day, last_day)
    period_stamp = calendar.stamp(col("created_ms"), times.MILLIS_PER_SECOND)
    user_sketch = hll_sketch_agg("user_id", SKETCH_BITS)
    sketches = (
        tables.all_bookings([span])
        .dropna(subset=["business_id", "user_id"])
        .groupBy("business_id", period_stamp.alias("created_at"))
        .agg(count("*").alias("bookings"), user_sketch.alias("users"))
    )
    sketch_table.overwrite(
        sketches, clear=[day for day in sketch_table.partitions() if span.covers(day)]
    )
    return period_users(sketch_table.read(), zone)


def period_users(sketches: DataFrame, zone: str = "UTC") -> DataFrame:
    """Merge daily sketches into weekly and monthly estimates. Weeks start on Monday."""
    day = times.local_date(col("created_at"), zone=zone)
    period_starts = [
        struct(lit(grain).alias("grain"), trunc(day, grain).alias("period_start"))
        for grain in ("week", "month")
    ]
    return (
        sketches.select("*", inline(array(*period_starts)))
        .groupBy("business_id", "grain", "period_start")
        .agg(
            F.sum("bookings").alias("bookings"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def customer_cohorts(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Compute each merchant's monthly active customers and retention by first-booking cohort."""
    bookings = with_booking_dates(Source(spark, source).all_bookings(), zone)
    # In both windows, each partition holds one row per month.
    first_month = F.min("active_month").over(
        Window.partitionBy("business_id", "user_id")
    )
    cohort_size = F.max("users").over(Window.partitionBy("business_id", "cohort_month"))
    return (
        bookings.select(
            "business_id", "user_id", col("month_start").alias("active_month")
        )
        .dropna(subset=["business_id", "user_id"])
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("business_id", "cohort_month", "active_month")
        .agg(count("*").alias("users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("users") / col("cohort_users"))
    )
