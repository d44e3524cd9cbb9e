"""Definitions of the two booking kinds, the two period grains and the four resulting reports."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

Grain = Literal["day", "month"]

# Default report date and training cutoff (the first day excluded from training data).
# The CLI always requires explicit values.
DEFAULT_DAY = date(2019, 9, 23)
DEFAULT_CUTOFF = date(2019, 11, 1)

# Statuses that are counted individually. Matching is exact; other values are still valid.
STATUSES = ("pending", "canceled", "rejected", "accepted", "completed")

# Dimension name columns joined to facts, in report column order.
NAME_COLUMNS = ("province_name", "deal_title", "place_name", "business_name")


@dataclass(frozen=True)
class BookingKind:
    """Schema and counting rules that differ between deal bookings and reservations.

    Attributes:
        name: ``deal`` or ``reservation``.
        table: The source table of the bookings.
        key: The column that must be non-null for a row to count as booked.
        offer: The foreign key column identifying the booked offer.
        offer_table: The dimension table that ``offer`` references.
        entry_id: The name of the ``offer`` column in reports.
        ticks_per_second: The resolution of the bookings' ``created_at``.
        used_needs_key: Whether completed rows with a null ``key`` are excluded from ``used``.
        counted_statuses: The statuses that get an ``amount_of_*`` column in the fact table.
        fact_ids: The fact table's id columns, in schema order.
    """

    name: str
    table: str
    key: str
    offer: str
    offer_table: str
    entry_id: str
    ticks_per_second: int
    used_needs_key: bool
    counted_statuses: tuple[str, ...]
    fact_ids: tuple[str, ...]

    @property
    def group_ids(self) -> tuple[str, ...]:
        """The grouping keys used to aggregate bookings."""
        return ("business_id", "place_id", self.offer)

    @property
    def row_counts(self) -> tuple[str, ...]:
        """The row count metrics, which are additive across periods and users."""
        return (
            "booked",
            "used",
            *(f"amount_of_{status}" for status in self.counted_statuses),
        )

    @property
    def metrics(self) -> tuple[str, ...]:
        return (*self.row_counts, "user_booked", "user_used")

    @property
    def fact_columns(self) -> tuple[str, ...]:
        return (*self.fact_ids, *self.metrics, "created_at")


DEAL = BookingKind(
    name="deal",
    table="deal_bookings",
    key="id",
    offer="deal_id",
    offer_table="deals",
    entry_id="deal_id",
    ticks_per_second=1000,
    used_needs_key=False,
    counted_statuses=(),
    fact_ids=("business_id", "place_id", "province_id", "deal_id"),
)
RESERVATION = BookingKind(
    name="reservation",
    table="reservation_bookings",
    key="reservation_code",
    offer="deal_reservation_id",
    offer_table="reservation_offers",
    entry_id="reservation_id",
    ticks_per_second=1,
    used_needs_key=True,
    counted_statuses=STATUSES,
    fact_ids=("business_id", "place_id", "deal_reservation_id", "province_id"),
)
BOOKING_KINDS = (DEAL, RESERVATION)


@dataclass(frozen=True)
class Report:
    """A booking kind and grain, which together define a fact table and the report built on it."""

    name: str
    kind: BookingKind
    grain: Grain
    gated: bool = False


DAILY_DEAL = Report("daily_deal", DEAL, "day", gated=True)
DAILY_RESERVATION = Report("daily_reservation", RESERVATION, "day")
MONTHLY_DEAL = Report("monthly_deal", DEAL, "month")
MONTHLY_RESERVATION = Report("monthly_reservation", RESERVATION, "month")
DAILY_REPORTS = (DAILY_DEAL, DAILY_RESERVATION)
REPORTS = (*DAILY_REPORTS, MONTHLY_DEAL, MONTHLY_RESERVATION)


def get_report(name: str) -> Report:
    for report in REPORTS:
        if report.name == name:
            return report
    raise ValueError(
        f"unknown report {name!r}; expected one of {[r.name for r in REPORTS]}"
    )
