"""Reporting periods: local days and months, each identified by its last epoch second."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, signum

from tillbook.functions import times
from tillbook.model import Grain

# The Gregorian calendar repeats every 400 years, as do time zone rules in the far past and future.
_CYCLE_SECONDS = 146_097 * times.DAY


class Span(NamedTuple):
    """An inclusive range of epoch seconds, ``first`` through ``last``. ``None`` means unbounded."""

    first: int | None = None
    last: int | None = None

    def covers(self, timestamp: int) -> bool:
        meets_lower_bound = self.first is None or self.first <= timestamp
        return meets_lower_bound and (self.last is None or timestamp <= self.last)

    def overlaps(self, period: "Span") -> bool:
        """Return whether this span overlaps ``period``, which must be bounded at both ends."""
        meets_lower_bound = self.first is None or self.first <= period.last
        return meets_lower_bound and (self.last is None or period.first <= self.last)

    def without(self, others: Iterable["Span"]) -> list["Span"]:
        """Subtract ``others`` from this span. All spans must have an upper bound."""
        remaining, start = [], self.first
        for other in sorted(
            others, key=lambda span: (span.first is not None, span.first)
        ):
            if other.first is not None and (start is None or start < other.first):
                remaining.append(Span(start, min(other.first - 1, self.last)))
            if start is None or start <= other.last:
                start = other.last + 1
            if start > self.last:
                return remaining
        return [*remaining, Span(start, self.last)]

    def cut_after(self, ends: Sequence[int]) -> list["Span"]:
        """Split this span into consecutive spans after each timestamp in ``ends``."""
        starts = [end + 1 for end in ends]
        return list(map(Span, [self.first, *starts], [*ends, self.last]))


def distinct_period_stamps(df: DataFrame) -> list[int]:
    """Collect the sorted, distinct period ends in ``created_at``, a low-cardinality column."""
    return sorted(
        end for (end,) in df.select("created_at").dropna().distinct().collect()
    )


@dataclass(frozen=True)
class Calendar:
    """Defines reporting period boundaries, independent of the system and session time zones.

    A period closes at 23:59:59.000 on its last day, so bookings with millisecond timestamps in the
    remaining 999 ms are excluded. Set ``whole_last_second`` to include them.
    """

    grain: Grain = "day"
    zone: str = "UTC"
    whole_last_second: bool = False

    def __post_init__(self) -> None:
        if self.grain not in ("day", "month"):
            raise ValueError(f"unknown grain {self.grain!r}")
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone {self.zone!r}") from None

    def period(self, day: date) -> Span:
        """Return the period containing ``day``. Its facts use ``last`` as their timestamp."""
        if self.grain == "day":
            start, next_start = day, day + timedelta(days=1)
        else:
            start = day.replace(day=1)
            next_start = (start + timedelta(days=31)).replace(day=1)
        return Span(self._midnight(start), self._midnight(next_start) - 1)

    def period_ending(self, period_end: int) -> Span:
        """Return the period ending at ``period_end``, even for timestamps beyond the year 9999."""
        cycles = period_end // _CYCLE_SECONDS
        offset = (cycles - max(-2, min(cycles, 1))) * _CYCLE_SECONDS
        day = datetime.fromtimestamp(period_end - offset, ZoneInfo(self.zone)).date()
        return Span(self.period(day).first + offset, period_end)

    def spans_of(self, period_ends: Iterable[int]) -> list[Span]:
        """Return the spans of the given periods, merging adjacent ones to keep filters short."""
        spans: list[Span] = []
        for period in map(self.period_ending, sorted(period_ends)):
            if spans and spans[-1].last + 1 == period.first:
                period = Span(spans.pop().first, period.last)
            spans.append(period)
        return spans

    def gaps(
        self, period_ends: Iterable[int], before: date | None = None
    ) -> list[Span]:
        """Return spans outside the given periods, up to the start of ``before``'s period if set."""
        horizon = Span(None, self.period(before).first - 1 if before else None)
        uncovered, start = [], None
        for covered in self.spans_of(filter(horizon.covers, period_ends)):
            uncovered.append(Span(start, covered.first - 1))
            start = covered.last + 1
        if start is None or horizon.covers(start):
            uncovered.append(Span(start, horizon.last))
        return uncovered

    def span(self, first_day: date | None = None, last_day: date | None = None) -> Span:
        """Return the span of a date range, expanded to whole periods."""
        return Span(
            self.period(first_day).first if first_day else None,
            self.period(last_day).last if last_day else None,
        )

    def first_second(self, day: Column) -> Column:
        """Return the first epoch second of the period containing a local date."""
        return times.day_start(
            day if self.grain == "day" else times.month_start(day), self.zone
        )

    def last_second(self, day: Column) -> Column:
        """Return the last epoch second of the period containing a local date."""
        return times.day_end(day if self.grain == "day" else F.last_day(day), self.zone)

    def stamp(self, timestamp: Column, ticks_per_second: int = 1) -> Column:
        """Return the last epoch second of the period containing an epoch timestamp.

        An invalid timestamp, such as one in too fine a unit, can exceed the supported date range.
        It is shifted by whole 400-year cycles to find its period.
        """
        seconds = times.floor_div(timestamp, ticks_per_second)
        if (self.grain, self.zone) == ("day", "UTC"):
            return times.floor_to(seconds, times.DAY) + (times.DAY - 1)
        cycles = call_function("div", seconds, lit(_CYCLE_SECONDS))
        offset = (cycles - signum(cycles).cast("long")) * _CYCLE_SECONDS
        return (
            self.last_second(times.local_date(seconds - offset, 1, self.zone)) + offset
        )

    def _midnight(self, day: date) -> int:
        return int(datetime.combine(day, time.min, ZoneInfo(self.zone)).timestamp())
