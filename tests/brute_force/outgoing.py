"""Expected outgoing messages and the results of processing the provider's responses."""

from tests.brute_force.batch import get_new_inbox_rows, get_due_order_ids
from tests.brute_force.run import run
from tests.brute_force.world import (
    Record,
    day,
    get_nested,
    deduplicate,
    normalize_code,
    group_by,
    parse_json_object,
    drop_nulls,
    round_decimal,
)


def split_due_orders(world, size=100):
    """Yield (order, part, msg_id, lines) for each message due for export."""
    for order_id in get_due_order_ids(world):
        lines, prior_count = world.lines_of[order_id], sum(
            row.doc_id_original == order_id for row in world.order_rows
        )
        chunks = (
            [lines[start : start + size] for start in range(0, len(lines), size)]
            if size and lines
            else [lines]
        )
        for part, chunk in enumerate(chunks, 1):
            yield world.orders[
                order_id
            ], part, f"{order_id}-{prior_count}-{part}", chunk


def build_order_content(world, order, msg_id, lines):
    """Return the expected non-null values of an ORDERS message, keyed by XML path."""
    null_party = Record(gln=None, name=None, invoicee_gln=None)
    box = world.sending_mailbox_of(order)
    seller = world.partner.get(order.partner_id, null_party)
    buyer = next((b for b in world.buyers if b.box_id == box.box_id), null_party)
    store = world.store_of(order) or null_party
    content = {
        "@id": msg_id,
        "interchangeHeader/sender": box.gln,
        "interchangeHeader/recipient": seller.gln,
        "interchangeHeader/documentType": "ORDERS",
        "order@number": order.name,
        "order@date": day(order.order_date),
        "order/deliveryInfo@date": day(order.due_date),
    }
    parties = {
        "seller": (seller.gln, seller.name),
        "buyer": (box.gln, buyer.name),
        "invoicee": (
            (box.gln, buyer.name)
            if buyer.invoicee_gln is None
            else (buyer.invoicee_gln, buyer.invoicee_name)
        ),
        "deliveryInfo/shipTo": (store.gln, store.name),
    }
    for role, (gln, name) in parties.items():
        content |= {f"order/{role}/gln": gln, f"order/{role}/name": name}
    for pos, line in enumerate(lines):
        rate = world.rate_of(line) or None
        quantity = rate and round_decimal(line.volume / rate, 6, 18)
        item = {
            "gtin": (
                line.identifier_code
                if line.identifier_type_id == world.settings.gtin_type_id
                else None
            ),
            "internalBuyerCode": line.product_id,
            "orderLineNumber": line.line_no,
            "description": line.item_name,
            "orderedQuantity": quantity,
            "orderedQuantity@unitOfMeasure": (
                None if quantity is None else world.units[line.unit_id].code
            ),
            "netPrice": (
                None
                if None in (rate, line.price)
                else round_decimal(line.price * rate, 6, 18)
            ),
            "netAmount": round_decimal(line.net_sum, 6, 18),
            "vATRate": (
                "NOT_APPLICABLE"
                if line.vat is None
                else round_decimal(line.vat * 100, 6, 18)
            ),
            "vATAmount": round_decimal(line.vat_sum, 6, 18),
        }
        content |= {
            f"order/lineItems/{pos}/{name}": value for name, value in item.items()
        }
    return {path: str(value) for path, value in content.items() if value is not None}


def expect_export_order_messages(world):
    for order, part, msg_id, lines in split_due_orders(world):
        mailboxes = world.sending_mailbox_of(order).box_id, world.mailbox_of(order)[0]
        yield order.order_id, part, msg_id, *mailboxes, len(lines)


def expect_run_exchange_cycle(world):
    world.inbox += get_new_inbox_rows(world)
    for result in run(world):
        reply_types = {
            "ACCEPTED": ["STSMSG"],
            "REJECTED": ["STSMSG"],
            "DESPATCHED": ["STSMSG", "RECADV"],
        }
        event = result.event
        to_box_id = world.mailbox_of(world.orders.get(result.doc_id))[0]
        for reply_type in reply_types.get(result.outcome, []):
            yield f"{event.event_id}-{reply_type}-1", reply_type, result.doc_id, event.event_id, event.box_id, to_box_id
    for order_id, _, msg_id, from_box_id, to_box_id, _ in expect_export_order_messages(
        world
    ):
        yield msg_id, "ORDERS", order_id, None, from_box_id, to_box_id


def group_attempts_by_message(world):
    attempts = deduplicate(
        sorted(world.send_results, key=lambda row: row.attempt_seq),
        lambda row: row.attempt_seq,
    )
    for attempt in attempts:
        attempt.ids = [
            get_nested(parse_json_object(attempt.payload), key)
            for key in ("MessageId", "DocumentCirculationId")
        ]
        attempt.confirms = attempt.http_status == 200 and None not in attempt.ids
    return group_by(attempts, lambda attempt: attempt.msg_id)


def expect_record_provider_ids(world):
    attempts = group_attempts_by_message(world)
    outbox_events = group_by(
        (
            event
            for event in world.events
            if event.type == "newoutboxmessage" and event.time
        ),
        lambda event: (
            get_nested(event.outbox_meta, "MessageId"),
            get_nested(event.outbox_meta, "DocumentCirculationId"),
        ),
    )
    for row in world.registry:
        stored_ids, confirmations = (row.message_id, row.circulation_id), [
            a for a in attempts[row.msg_id] if a.confirms
        ]
        matches = [
            a
            for a in confirmations
            if all(old in (None, new) for old, new in zip(stored_ids, a.ids))
        ]
        if matches:
            row.message_id, row.circulation_id = matches[0].ids
            status = "FILLED" if None in stored_ids else "KEPT"
            attempt_seq = matches[0].attempt_seq
        else:
            status = "CONFLICT" if confirmations else "UNCONFIRMED"
            attempt_seq = None
        ids = row.message_id, row.circulation_id
        sent_at = (
            None
            if None in ids
            else min((event.time for event in outbox_events[ids]), default=None)
        )
        yield row.msg_id, *ids, status, len(attempts[row.msg_id]), attempt_seq, sent_at


def expect_queue_resends(world):
    list(expect_record_provider_ids(world))
    attempts_by_msg = group_attempts_by_message(world)
    notifications = group_by(
        world.events, lambda event: get_nested(event.outbox_meta, "MessageId")
    )
    answered = set(
        drop_nulls(
            e.circulation_id
            for e in world.events
            if normalize_code(e.document_type) in ("ordrsp", "desadv")
        )
    )
    for row in world.registry:
        attempts, event_types = attempts_by_msg[row.msg_id], (
            []
            if row.message_id is None
            else [e.type for e in notifications[row.message_id]]
        )
        is_delivered = row.circulation_id in answered or {
            "messagedelivered",
            "messagereadbypartner",
        } & {*event_types}
        if row.doc_id is None or is_delivered:
            continue
        message = (row.msg_id, row.doc_id, row.doc_type)
        box_id = attempts[-1].box_id if attempts else None
        if (
            row.message_id is None
            and attempts
            and all(attempt.http_status != 200 for attempt in attempts)
        ):
            yield *message, "REFUSED", len(attempts), box_id
        elif "messageundelivered" in event_types:
            yield *message, "UNDELIVERED", event_types.count(
                "messageundelivered"
            ), box_id
