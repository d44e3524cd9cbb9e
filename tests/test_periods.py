from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import make_df, rows
from tillbook.functions import times
from tillbook.periods import Calendar, Span, distinct_period_stamps


@pytest.mark.parametrize(
    "zone, day, day_bounds, month_bounds",
    [
        ("UTC", "2019-09-23", (1569196800, 1569283199), (1567296000, 1569887999)),
        (
            "Asia/Ho_Chi_Minh",
            "2019-09-23",
            (1569171600, 1569257999),
            (1567270800, 1569862799),
        ),
        (
            "America/New_York",
            "2019-11-03",
            (1572753600, 1572843599),
            (1572580800, 1575176399),
        ),
        ("UTC", "2020-02-10", (1581292800, 1581379199), (1580515200, 1583020799)),
    ],
)
def test_period_bounds_match_known_values(zone, day, day_bounds, month_bounds):
    assert Calendar("day", zone).period(date.fromisoformat(day)) == day_bounds
    assert Calendar("month", zone).period(date.fromisoformat(day)) == month_bounds


# Sao Paulo and Havana had DST transitions at midnight, skipping or repeating a day boundary.
@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Sao_Paulo", "America/Havana"]
)
@pytest.mark.parametrize("grain", ["day", "month"])
def test_spark_matches_python_at_every_period_boundary_of_year(spark, zone, grain):
    calendar = Calendar(grain, zone)
    days = [date(1969, 12, 31), *(date(2018, 1, 1) + timedelta(n) for n in range(365))]
    periods = sorted({calendar.period(day) for day in days})
    boundaries = [
        (ms, end) for start, end in periods for ms in (start * 1000, end * 1000 + 999)
    ]

    result = make_df(spark, "ms expected", boundaries).withColumn(
        "created_at", calendar.stamp(col("ms"), 1000)
    )

    assert rows(result, "ms", "created_at") == boundaries
    assert [
        calendar.period_ending(ts) for ts in distinct_period_stamps(result)
    ] == periods


@pytest.mark.parametrize("second", [1569240000000, -1569240000000])
def test_milliseconds_misread_as_seconds_still_resolve_to_period(spark, second):
    calendar = Calendar("month", "America/New_York")
    day = times.local_date(lit(second), zone=calendar.zone)
    bounds = (
        spark.range(1)
        .select(calendar.first_second(day), calendar.last_second(day))
        .first()
    )
    assert calendar.period_ending(bounds[1]) == tuple(bounds)


def test_rejects_unknown_time_zone_and_grain():
    with pytest.raises(ValueError, match="time zone"):
        Calendar("day", "Atlantis/Harbour")
    with pytest.raises(ValueError, match="grain"):
        Calendar("week")


def test_32_bit_seconds_do_not_overflow_as_milliseconds(spark):
    millis = times.epoch_millis(lit(1569283199).cast("int"))
    assert rows(spark.range(1).select(millis)) == [(1569283199000,)]


def test_integer_division_is_exact_for_large_and_negative_values(spark):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 1]
    value = col("value")
    result = make_df(spark, "value", [(v,) for v in values]).select(
        times.floor_div(value, 1000).alias("floor"),
        times.ceil_div(value, 1000).alias("ceil"),
    )
    assert rows(result) == [(v // 1000, -(-v // 1000)) for v in values]


def test_filter_supports_hundreds_of_spans(spark):
    spans = [Span(second, second) for second in range(0, 1200, 2)]
    assert spark.range(1200).filter(times.in_spans(col("id"), spans)).count() == 600
    assert spark.range(10).filter(times.in_spans(col("id"), [])).count() == 0


@given(stored=st.sets(st.integers(-5, 20)), before=st.none() | st.integers(-8, 25))
def test_gaps_and_stored_periods_cover_each_second_once(stored, before):
    period_ends = [day * 86400 + 86399 for day in stored]
    cutoff_date = None if before is None else date(1970, 1, 1) + timedelta(before)
    covered = Calendar().spans_of(period_ends)
    missing = Calendar().gaps(period_ends, cutoff_date)
    for day in range(-10, 30):
        is_missing = day not in stored and (before is None or day < before)
        for second in (day * 86400, day * 86400 + 86399):
            assert sum(span.covers(second) for span in covered) == (day in stored)
            assert sum(span.covers(second) for span in missing) == is_missing


endpoints = st.integers(-12, 12)
spans = st.builds(Span, st.none() | endpoints, endpoints).filter(
    lambda span: span.covers(span.last)
)


@given(spans, st.lists(spans, max_size=5))
def test_span_subtraction_matches_set_difference(span, exclusions):
    remaining_spans = span.without(exclusions)
    for second in range(-15, 15):
        expected = span.covers(second) and not any(
            other.covers(second) for other in exclusions
        )
        assert sum(part.covers(second) for part in remaining_spans) == expected
