"""Audit jobs that explain discrepancies between bookings, facts and reports."""

from tillbook.plans.audits.coverage import (
    daily_monthly_reconciliation,
    report_coverage,
    stale_slice_audit,
)
from tillbook.plans.audits.inputs import change_log_audit, time_unit_audit
from tillbook.plans.audits.keys import dimension_audit, repeated_booking_audit

__all__ = [
    "report_coverage",
    "daily_monthly_reconciliation",
    "stale_slice_audit",
    "dimension_audit",
    "repeated_booking_audit",
    "change_log_audit",
    "time_unit_audit",
]
