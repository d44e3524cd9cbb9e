"""Forecast each merchant's daily deal bookings.

Most merchants have too few bookings to estimate their own weekly seasonality. The forecast
therefore uses market-wide seasonality (the median of each weekday's recent totals), scaled by the
merchant's recent market share. A campaign day raises both merchant and market volume, so it
distorts neither component. All history is used, with exponentially decaying weights.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_diff,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillbook.functions.times import local_date
from tillbook.model import DEAL, DEFAULT_CUTOFF
from tillbook.periods import Calendar
from tillbook.sources.reader import Source

ACTIVE_DAYS = 31
SEASONALITY_WEEKS = 4
HALF_LIFE_DAYS = 10


def deal_demand_forecast(
    spark: SparkSession,
    source: str,
    *,
    cut_off: date = DEFAULT_CUTOFF,
    zone: str = "UTC",
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each active merchant's daily deal bookings and return them alongside the actuals.

    A merchant is active if it had a booking in the 31 days before ``cut_off``. ``forecast`` is the
    predicted median demand, which keeps the absolute error low. ``baseline`` is the seasonal naive
    forecast: the demand on the same weekday of the last week before the cut-off.
    """
    span = Calendar("day", zone).span(last_day=cut_off + timedelta(horizon_days - 1))
    bookings = (
        Source(spark, source).bookings(DEAL, [span]).dropna(subset=["business_id"])
    )
    booking_date = local_date(col("created_at"), DEAL.ticks_per_second, zone)
    # Offsets are in days from the cut-off: history is negative and the horizon starts at 0.
    bookings = bookings.select(
        "business_id", date_diff(booking_date, lit(cut_off)).alias("offset")
    )
    offset, demand = col("offset"), col("count")

    market_totals = dict(bookings.filter(offset < 0).groupBy(offset).count().collect())
    weighted_market_total = sum(
        total * _decay_weight(day) for day, total in market_totals.items()
    )
    weighted_demand = F.sum(when(offset < 0, demand * _decay_weight(offset)))
    market_share = try_divide(weighted_demand, lit(weighted_market_total))

    def sum_demand_on(day: int) -> Column:
        return F.sum(when(offset == day, demand).otherwise(0))

    def build_forecast(day: int) -> Column:
        same_weekdays = [
            day % 7 - 7 * weeks for weeks in range(1, SEASONALITY_WEEKS + 1)
        ]
        totals = [
            market_totals.get(past, 0)
            for past in same_weekdays
            if past >= min(market_totals, default=0)
        ]
        return struct(
            lit(cut_off + timedelta(day)).alias("forecast_day"),
            sum_demand_on(day).alias("actual"),
            sum_demand_on(same_weekdays[0]).alias("baseline"),
            _poisson_median(market_share * median(totals or [0])).alias("forecast"),
        )

    return (
        bookings.groupBy("business_id", offset)
        .count()
        .groupBy("business_id")
        .agg(
            bool_or(offset.between(-ACTIVE_DAYS, -1)).alias("active"),
            array(*map(build_forecast, range(horizon_days))).alias("days"),
        )
        .filter("active")
        .select("business_id", inline("days"))
    )


def _decay_weight(offset: Column | int) -> Column | float:
    return 2.0 ** (offset / HALF_LIFE_DAYS)


def _poisson_median(mean: Column) -> Column:
    """Approximate the median of a Poisson distribution, returning 0 if counts are mostly 0."""
    return floor(mean + 0.3).cast("double")
