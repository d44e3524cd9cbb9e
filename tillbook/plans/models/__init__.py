"""Machine learning jobs on booking data. Predictive models train only on data before a cut-off."""

from tillbook.plans.models.completion import reservation_completion_model
from tillbook.plans.models.demand import deal_demand_forecast
from tillbook.plans.models.recommendations import deal_recommendations
from tillbook.plans.models.segments import merchant_segments

__all__ = [
    "reservation_completion_model",
    "deal_demand_forecast",
    "deal_recommendations",
    "merchant_segments",
]
