"""Daily and monthly booking trends.

All windows run over daily aggregates, so window partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    unix_date,
    when,
)

from tillbook.model import RESERVATION
from tillbook.operators.bookings import with_booking_dates
from tillbook.operators.facts import attach_province, user_tallies
from tillbook.periods import Calendar
from tillbook.session import materialize_if_large, store
from tillbook.sources.reader import Source


def month_to_date_facts(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Compute month-to-date reservation facts by day, with exact distinct user counts.

    A user is added to a running count on the first day in the month on which they qualify.
    """
    tables, kind = Source(spark, source), RESERVATION
    day = col("created_at")
    metrics = ["booked", "used", "user_booked", "user_used"]
    daily_user_totals = user_tallies(tables.bookings(kind), kind, Calendar("day", zone))
    fact_keys = [*kind.group_ids, "month"]
    user_window = Window.partitionBy(*fact_keys, "user_id")
    is_first = day == F.min(day).over(user_window)
    is_first_use = day == F.min(when(col("completed"), day)).over(user_window)
    running_window = Window.partitionBy(*fact_keys).orderBy(day)
    running_totals = (
        daily_user_totals.withColumn("month", Calendar("month", zone).stamp(day))
        .withColumns({"is_first": is_first, "is_first_use": is_first_use})
        .groupBy(*fact_keys, day)
        .agg(
            F.sum("booked").alias("booked"),
            F.sum("used").alias("used"),
            count(when(col("is_first"), col("user_id"))).alias("user_booked"),
            count_if("is_first_use").alias("user_used"),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in metrics})
    )
    facts = attach_province(running_totals, tables.place_provinces())
    return materialize_if_large(facts.select(*kind.fact_ids, day, *metrics))


def month_over_month(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Compare each offer and place with the previous month, including those active in only one.

    ``booked_growth`` is the relative change, or null if nothing was booked in the previous month.
    """
    keys = ["kind", "business_id", "place_id", "offer_id"]
    bookings = with_booking_dates(Source(spark, source).all_bookings(), zone).dropna(
        subset=keys
    )
    agg_exprs = F.sum("booked").alias("booked"), F.sum("used").alias("used")
    monthly_totals = store(bookings.groupBy(*keys, "month_start").agg(*agg_exprs))
    latest_month = monthly_totals.select(F.max("month_start")).scalar()
    is_previous = col("months_back") == 1

    def sum_metric(metric: str, previous: bool) -> Column:
        return F.sum(when(is_previous == previous, col(metric)).otherwise(0))

    growth = try_divide(col("booked") - col("previous_booked"), col("previous_booked"))
    return (
        monthly_totals.withColumn("months_back", explode(lit([0, 1])))
        .groupBy(
            *keys, add_months("month_start", col("months_back")).alias("month_start")
        )
        .agg(
            sum_metric("booked", previous=False).alias("booked"),
            sum_metric("used", previous=False).alias("used"),
            sum_metric("booked", previous=True).alias("previous_booked"),
            sum_metric("used", previous=True).alias("previous_used"),
        )
        .filter(col("month_start") <= latest_month)
        .withColumn("booked_growth", growth)
    )


def booking_spikes(
    spark: SparkSession,
    source: str,
    *,
    zone: str = "UTC",
    baseline_days: int = 28,
    factor: int = 3,
    min_bookings: int = 10,
) -> DataFrame:
    """Detect days on which a merchant's bookings spike above its rolling baseline.

    A spike has at least ``min_bookings`` and exceeds ``factor`` times the daily mean of the
    preceding ``baseline_days``. Days with no bookings in that window have no baseline and are
    skipped.
    """
    all_bookings = with_booking_dates(
        Source(spark, source).all_bookings(), zone
    ).dropna(subset=["business_id"])
    window = Window.partitionBy("business_id").orderBy(unix_date("booking_day"))
    daily_count = col("bookings")
    prior_count = col("prior_bookings")
    return (
        all_bookings.groupBy("business_id", "booking_day")
        .agg(count("*").alias("bookings"))
        .withColumn(
            "prior_bookings",
            F.sum(daily_count).over(window.rangeBetween(-baseline_days, -1)),
        )
        .filter((daily_count >= min_bookings) & (prior_count > 0))
        .filter(daily_count * baseline_days > prior_count * factor)
        .withColumn("spike_ratio", daily_count / (prior_count / baseline_days))
    )
