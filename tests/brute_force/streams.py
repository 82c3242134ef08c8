"""Expected final output tables of the streaming jobs."""

from collections import Counter
from datetime import timedelta

from tests.brute_force.analysis import get_first_exchange_times, get_quote_history
from tests.brute_force.batch import group_applied_by_order, extract_entries, envelope
from tests.brute_force.run import run, wants_body
from tests.brute_force.world import (
    get_nested,
    feed_order,
    deduplicate,
    group_by,
    drop_nulls,
)


def _sort_timestamped_events(world):
    return sorted(
        (event for event in world.events if event.time), key=lambda event: event.time
    )


def _truncate_to_hour(event):
    return event.time.replace(minute=0, second=0, microsecond=0)


def _get_ingested_events(world):
    box_ids = {box.box_id for box in world.boxes}
    return deduplicate(
        extract_entries(page for page in world.pages if page.box_id in box_ids),
        lambda row: row.event_id,
    )


def expect_stream_ingest_events(world):
    return [
        (*envelope(row), row.page_seq, row.pos) for row in _get_ingested_events(world)
    ]


def expect_stream_ingest_and_process(world):
    world.inbox = _get_ingested_events(world)
    return expect_stream_process_events(world)


def expect_stream_process_events(world):
    applied = group_applied_by_order(run(world, feed_order))
    for order in world.purchase_orders:
        results = applied[order.order_id]
        last_event_id = results[-1].event.event_id if results else None
        yield order.order_id, order.status_code, last_event_id, len(results), any(
            r.outcome == "CHANGED" for r in results
        )


def get_successes_by_run(world, arrivals):
    """Run in arrival order after each ``arrivals`` step; return (event_id, run, outcome, doc_id) per pending event."""
    successes = {event.event_id: (None, None, None) for event in world.pending}
    for run_number, _ in enumerate(arrivals, 1):
        successes |= {
            r.event.event_id: (run_number, r.outcome, r.doc_id)
            for r in run(world, feed_order)
            if r.processed
        }
    return [(event_id, *success) for event_id, success in successes.items()]


def simulate_staged_arrivals(world, is_early):
    """Make data available in stages: the inbox and early registry rows, then the bodies, then the full registry."""
    bodies, world.body = world.body, {}
    world.see(list(filter(is_early, world.registry)))
    yield
    world.body = bodies
    yield
    world.see(world.registry)
    yield


def simulate_page_arrivals(world, page_cutoffs):
    """Make events available incrementally, up to and including each page in ``page_cutoffs``."""
    events = world.events
    for max_page_seq in page_cutoffs:
        world.events = [event for event in events if event.page_seq <= max_page_seq]
        yield


def expect_stream_retry_on_arrival(world):
    return get_successes_by_run(world, ["all at once"])


def expect_stream_attach_bodies(world):
    for event in filter(wants_body, world.events):
        if body := world.body.get((event.box_id, event.message_id)):
            root_name = (
                body.document.element.documentElement.tagName if body.document else None
            )
            yield event.event_id, event.box_id, event.message_id, event.document_type, body.state == "OK", root_name


def expect_stream_hourly_event_counts(world):
    return [
        (*key, count)
        for key, count in Counter(
            (e.box_id, e.type, _truncate_to_hour(e))
            for e in _sort_timestamped_events(world)
        ).items()
    ]


def expect_stream_delivery_state(world):
    event_types = (
        "newoutboxmessage",
        "messagedelivered",
        "messagereadbypartner",
        "messageundelivered",
    )
    notifications = group_by(
        (e for e in _sort_timestamped_events(world) if e.type in event_types),
        lambda event: get_nested(event.outbox_meta, "MessageId"),
    )
    for message_id in drop_nulls(notifications):
        sent, delivered, read, failed = (
            [e.time for e in notifications[message_id] if e.type == t]
            for t in event_types
        )
        state = (
            "READ"
            if read
            else "DELIVERED" if delivered else "FAILED" if failed else "SENT"
        )
        yield message_id, *(
            min(times, default=None) for times in (sent, delivered, read)
        ), len(failed), state


def expect_stream_unanswered_alerts(world):
    sent_times, answer_times = get_first_exchange_times(world)
    max_event_time = max(drop_nulls(event.time for event in world.events), default=None)
    for circulation_id in {row.circulation_id for row in world.order_rows} & set(
        sent_times
    ):
        deadline = sent_times[circulation_id] + timedelta(hours=24)
        answered_at = answer_times.get(circulation_id)
        if deadline < max_event_time and (
            answered_at is None or answered_at > deadline
        ):
            yield circulation_id, sent_times[circulation_id], answered_at, (
                "ANSWERED_LATE" if answered_at else "UNANSWERED"
            )


def expect_stream_mailbox_sessions(world):
    sessions = []
    for events in group_by(
        (e for e in _sort_timestamped_events(world) if e.box_id is not None),
        lambda event: event.box_id,
    ).values():
        for previous, event in zip([None, *events], events):
            if previous is None or event.time - previous.time > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event)
    return [
        (
            s[0].box_id,
            s[0].time,
            s[-1].time,
            len(s),
            sum(e.type == "newinboxmessage" for e in s),
        )
        for s in sessions
    ]


def expect_stream_undelivered_spikes(world):
    notifications = [
        event
        for event in _sort_timestamped_events(world)
        if event.type in ("messagedelivered", "messageundelivered")
    ]
    windows = group_by(
        (
            (_truncate_to_hour(e) - timedelta(hours=offset), e)
            for e in notifications
            for offset in range(6)
        ),
        lambda pair: pair[0],
    )
    for window_start, pairs in windows.items():
        failed = [
            event.box_id for _, event in pairs if event.type == "messageundelivered"
        ]
        if len(failed) >= 3 and 5 * len(failed) >= len(pairs):
            yield window_start, len(pairs), len(failed), len(failed) / len(pairs), len(
                set(drop_nulls(failed))
            )


def expect_stream_latest_prices(world):
    for item_key, (*_, (day, message_id, _, line)) in get_quote_history(world).items():
        yield *item_key, day, message_id, line.price, line.vat_rate
