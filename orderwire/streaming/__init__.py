"""Structured Streaming jobs."""

from orderwire.streaming.events import (
    stream_attach_bodies,
    stream_ingest_and_process,
    stream_ingest_events,
    stream_process_events,
    stream_retry_on_arrival,
)
from orderwire.streaming.monitors import (
    stream_delivery_state,
    stream_hourly_event_counts,
    stream_latest_prices,
    stream_mailbox_sessions,
    stream_unanswered_alerts,
    stream_undelivered_spikes,
)

__all__ = [
    "stream_attach_bodies",
    "stream_delivery_state",
    "stream_hourly_event_counts",
    "stream_ingest_and_process",
    "stream_ingest_events",
    "stream_latest_prices",
    "stream_mailbox_sessions",
    "stream_process_events",
    "stream_retry_on_arrival",
    "stream_unanswered_alerts",
    "stream_undelivered_spikes",
]
