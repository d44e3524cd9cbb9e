"""Jobs that aggregate, rank and compare merchants and their offers."""

from tillbook.plans.merchants.rankings import (
    approx_popular_deals,
    merchant_peer_rank,
    top_offers_per_merchant,
)
from tillbook.plans.merchants.statuses import (
    approx_redemption_delay,
    reservation_status_rates,
)
from tillbook.plans.merchants.totals import merchant_month_summary, province_rollup
from tillbook.plans.merchants.trends import (
    booking_spikes,
    month_over_month,
    month_to_date_facts,
)

__all__ = [
    "merchant_month_summary",
    "province_rollup",
    "reservation_status_rates",
    "approx_redemption_delay",
    "month_to_date_facts",
    "month_over_month",
    "booking_spikes",
    "top_offers_per_merchant",
    "merchant_peer_rank",
    "approx_popular_deals",
]
