"""Jobs that build the four fact tables and keep them up to date."""

from tillbook.plans.facts.as_of import monthly_facts_as_of
from tillbook.plans.facts.backfill import fact_backfill, monthly_fact_append
from tillbook.plans.facts.builds import (
    daily_deal_facts,
    daily_reservation_facts,
    local_zone_deal_facts,
    monthly_deal_facts,
    monthly_reservation_facts,
)
from tillbook.plans.facts.corrections import (
    daily_slice_replace,
    incremental_monthly_refresh,
)
from tillbook.plans.facts.on_request import concurrent_merchant_refresh
from tillbook.plans.facts.upkeep import compact_facts, repair_monthly_facts

__all__ = [
    "daily_deal_facts",
    "daily_reservation_facts",
    "monthly_deal_facts",
    "monthly_reservation_facts",
    "local_zone_deal_facts",
    "fact_backfill",
    "monthly_fact_append",
    "daily_slice_replace",
    "incremental_monthly_refresh",
    "monthly_facts_as_of",
    "concurrent_merchant_refresh",
    "compact_facts",
    "repair_monthly_facts",
]
