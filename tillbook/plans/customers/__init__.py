"""Customer analytics jobs."""

from tillbook.plans.customers.activity import (
    approx_period_users,
    customer_cohorts,
    rolling_active_users,
)
from tillbook.plans.customers.behaviour import (
    deal_to_reservation,
    repeat_booking_bursts,
    shared_customers,
)
from tillbook.plans.customers.contacts import linked_accounts, reachable_customers

__all__ = [
    "rolling_active_users",
    "approx_period_users",
    "customer_cohorts",
    "deal_to_reservation",
    "repeat_booking_bursts",
    "shared_customers",
    "reachable_customers",
    "linked_accounts",
]
