"""Jobs that build merchant-facing reports from fact tables."""

from tillbook.plans.reports.close import nightly_close
from tillbook.plans.reports.expiry import (
    deal_request_outcomes,
    expired_deal_facts,
    expiring_deals,
    expiry_block_dates,
    expiry_gate,
)
from tillbook.plans.reports.exports import named_fact_export, report_json_export
from tillbook.plans.reports.history import (
    deal_place_history,
    offer_place_history,
    reservation_place_history,
)
from tillbook.plans.reports.serving import (
    daily_deal_report,
    daily_reservation_report,
    merchant_report,
    monthly_deal_report,
    monthly_reservation_report,
    single_merchant_reports,
)

__all__ = [
    "daily_deal_report",
    "daily_reservation_report",
    "monthly_deal_report",
    "monthly_reservation_report",
    "merchant_report",
    "single_merchant_reports",
    "nightly_close",
    "report_json_export",
    "named_fact_export",
    "offer_place_history",
    "deal_place_history",
    "reservation_place_history",
    "expiry_gate",
    "expiry_block_dates",
    "expired_deal_facts",
    "expiring_deals",
    "deal_request_outcomes",
]
