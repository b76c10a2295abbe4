"""Models that train on the archive of past deliveries and report their evaluation metrics."""

from tillstream.models.cancellation import cancellation_risk
from tillstream.models.delivery_time import delivery_time_predictions
from tillstream.models.forecast import daily_orders_forecast
from tillstream.models.segments import customer_segments

__all__ = [
    "cancellation_risk",
    "customer_segments",
    "daily_orders_forecast",
    "delivery_time_predictions",
]
