"""Fact table refreshes triggered by daily report requests, and the outcomes of those requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillbook.functions import times
from tillbook.functions.flags import is_booked, is_used
from tillbook.model import DAILY_DEAL, DEAL, BookingKind, Report
from tillbook.operators.bookings import in_periods
from tillbook.operators.expiry import deal_expiries
from tillbook.operators.joins import JoinType, salted_join, split_join, union_all
from tillbook.operators.sizes import Sample
from tillbook.operators.timelines import running_extreme
from tillbook.periods import Calendar
from tillbook.session import checkpoint

_COUNTS = ["booked", "used", "deal_count"]


def requested_slices(
    requests: DataFrame, report: Report, calendar: Calendar
) -> DataFrame:
    """Return the slices refreshed by ``report`` requests, each with its latest ``requested_at``."""
    valid_requests = requests.dropna(subset=["business_id", "requested_at"])
    report_requests = valid_requests.filter(col("report") == report.name)
    return latest_per_slice(
        report_requests.withColumn("created_at", calendar.stamp(col("requested_at")))
    )


def latest_per_slice(calls: DataFrame) -> DataFrame:
    latest = F.max("requested_at").alias("requested_at")
    return calls.groupBy("business_id", "created_at").agg(latest)


def bookings_as_of_latest_request(
    bookings: DataFrame,
    slices: DataFrame,
    kind: BookingKind,
    calendar: Calendar,
    sample: Sample | None = None,
) -> DataFrame:
    """Return each requested slice's bookings created at or before its ``requested_at``."""
    joined = _with_latest_request(bookings, slices, kind, calendar, "inner", sample)
    return joined.filter("seen").select(*bookings.columns)


def outdated_slices(
    bookings: DataFrame, requests: DataFrame, report: Report, calendar: Calendar
) -> DataFrame:
    """Return slices that have ``unseen`` bookings, with their latest ``requested_at`` if any."""
    slices = requested_slices(requests, report, calendar)
    valid_bookings = bookings.dropna(subset=["business_id"])
    return (
        _with_latest_request(valid_bookings, slices, report.kind, calendar, "left")
        .groupBy("business_id", col("stamp").alias("created_at"), "requested_at")
        .agg(
            count("*").alias("bookings"),
            (count("*") - count_if("seen")).alias("unseen"),
        )
        .filter(col("unseen") > 0)
    )


def _with_latest_request(
    bookings: DataFrame,
    slices: DataFrame,
    kind: BookingKind,
    calendar: Calendar,
    how: JoinType,
    sample: Sample | None = None,
) -> DataFrame:
    latest_requests = slices.withColumnRenamed("created_at", "stamp")
    period_bookings = in_periods(bookings, kind, calendar)
    sample = sample and sample.transform(in_periods, kind, calendar)
    joined = salted_join(
        period_bookings, latest_requests, ["business_id", "stamp"], how, sample
    )
    cutoff = col("requested_at") * kind.ticks_per_second
    return joined.withColumn("seen", col("created_at") <= cutoff)


def request_outcomes(
    requests: DataFrame,
    bookings: DataFrame,
    place_provinces: DataFrame,
    deals: DataFrame,
    calendar: Calendar,
    sample: Sample,
) -> DataFrame:
    """Replay daily deal report requests, as if each had refreshed its (business, day) slice.

    A request sees that day's bookings as of ``requested_at``. It is ``blocked`` if it or an earlier
    request from the business saw a deal that expires before the end of the request's day. Requests
    and bookings are unioned into one timeline to avoid join fan-out for high-volume businesses.
    """
    deal_requests = (
        requests.filter(col("report") == DAILY_DEAL.name)
        .select("request_id", "business_id", "requested_at")
        .withColumn("created_at", calendar.stamp(col("requested_at")))
    )
    slices = requested_slices(requests, DAILY_DEAL, calendar)
    valid_bookings = bookings.dropna(subset=DEAL.group_ids)
    visible_bookings = bookings_as_of_latest_request(
        valid_bookings, slices, DEAL, calendar, sample
    )
    matched_bookings = salted_join(
        visible_bookings, place_provinces, ["place_id"], "left_semi", sample
    )
    totals = checkpoint(
        _totals_as_of_requests(
            deal_requests.dropna(), _booking_events(matched_bookings, deals, calendar)
        )
    )
    totals = running_extreme(
        totals, ["business_id"], "requested_at", "expire_at", F.min, times.DAY
    )
    outcome = (
        when(col("created_at").isNull(), "invalid")
        .when(col("expire_at") < col("created_at"), "blocked")
        .otherwise("ok")
    )
    requests_with_totals = split_join(
        deal_requests.drop("created_at").distinct(),
        totals,
        ["business_id", "requested_at"],
        "left",
    )
    return requests_with_totals.select(
        *deal_requests.columns, outcome.alias("outcome"), *_COUNTS
    )


def _booking_events(
    bookings: DataFrame, deals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute per-second increments to each business's daily booking and distinct deal counts.

    ``requested_at`` is the first second at which the bookings are visible to a request.
    """
    visible_at = times.ceil_div(col("created_at"), times.MILLIS_PER_SECOND).alias(
        "requested_at"
    )
    first_seen_at = F.min("requested_at").over(
        Window.partitionBy("business_id", "stamp", "deal_id")
    )
    events = (
        in_periods(bookings, DEAL, calendar)
        .groupBy("business_id", "stamp", "deal_id", visible_at)
        .agg(
            count_if(is_booked(DEAL)).alias("booked"),
            count_if(is_used(DEAL)).alias("used"),
        )
        .withColumn("deal_count", (col("requested_at") == first_seen_at).cast("long"))
        .withColumnRenamed("stamp", "created_at")
    )
    return split_join(events, deal_expiries(deals), ["deal_id"], "left")


def _totals_as_of_requests(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Return each business's running daily totals and earliest expiry at each request time.

    Events are pre-aggregated per second, which bounds a window partition by the seconds in a day.
    """
    day_keys = ["business_id", "created_at"]
    timeline = union_all([events, calls])
    per_second = timeline.groupBy(*day_keys, "requested_at").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.min("expire_at").alias("expire_at"),
        count("request_id").alias("calls"),
    )
    running_window = Window.partitionBy(*day_keys).orderBy("requested_at")
    totals = {
        name: coalesce(F.sum(name).over(running_window), lit(0)) for name in _COUNTS
    }
    running_totals = per_second.withColumns(
        {**totals, "expire_at": F.min("expire_at").over(running_window)}
    )
    return running_totals.filter(col("calls") > 0).drop("calls")
