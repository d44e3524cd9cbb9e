"""Jobs that ingest, validate and conform the source tables."""

from tillbook.plans.intake.alignment import (
    period_calendar,
    place_province_lookup,
    unified_bookings,
)
from tillbook.plans.intake.extract import deal_booking_upsert, source_table_extract
from tillbook.plans.intake.history import deal_booking_history
from tillbook.plans.intake.validation import booking_quarantine, phone_validation

__all__ = [
    "source_table_extract",
    "deal_booking_upsert",
    "deal_booking_history",
    "booking_quarantine",
    "phone_validation",
    "unified_bookings",
    "period_calendar",
    "place_province_lookup",
]
