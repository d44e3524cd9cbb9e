"""Structured Streaming jobs.

Each job reads tables from a ``source`` directory as file streams, incrementally updates a table in
``target`` and returns that table. By default a job processes the available data in micro-batches
sized by ``batch_bytes`` and stops; with an ``interval`` such as ``"5 minutes"`` it keeps running.
Rerunning a job with the same target resumes from its checkpoint.

No job uses a watermark, so late data is never dropped. State is persisted in Parquet journals
partitioned by period instead of in the state store, where it could never be evicted. The final
tables are independent of arrival order, batch boundaries and restarts.
"""

from tillbook.streaming.alerts import stream_expired_bookings, stream_redemption_match
from tillbook.streaming.bookings import (
    stream_daily_deal_facts,
    stream_daily_reservation_facts,
    stream_hourly_activity,
    stream_monthly_deal_report,
)
from tillbook.streaming.corrections import (
    stream_booking_changes,
    stream_request_refresh,
)

__all__ = [
    "stream_daily_deal_facts",
    "stream_daily_reservation_facts",
    "stream_monthly_deal_report",
    "stream_hourly_activity",
    "stream_request_refresh",
    "stream_booking_changes",
    "stream_expired_bookings",
    "stream_redemption_match",
]
