"""Reference implementation of a processing run that applies events sequentially."""

from copy import copy

from tests.brute_force.world import (
    Record,
    normalize_code,
    is_order_row,
    nulls_last,
    number,
    round_decimal,
)

NOTIFICATION_TYPES = """newoutboxmessage processingtimesreport messagedelivered recognizemessage messagereadbypartner
    messageundelivered""".split()
STATUS_CODES = {"CHANGED": 10, "REJECTED": 10, "ACCEPTED": 11, "DESPATCHED": 11}
SUCCESS_OUTCOMES = {"ACK_ONLY", "STATUS_APPLIED", "STATUS_IGNORED", *STATUS_CODES}


def by_event_time(event):
    return nulls_last(event.time), nulls_last(event.box_id), event.page_seq, event.pos


def route(event):
    if event.type in NOTIFICATION_TYPES:
        return "ACK_ONLY"
    if event.type != "newinboxmessage":
        return "UNKNOWN_EVENT_TYPE"
    if normalize_code(event.format) not in (None, "nativexml"):
        return "UNSUPPORTED_FORMAT"
    document_type = normalize_code(event.document_type)
    return (
        document_type.upper()
        if document_type in ("ordrsp", "desadv", "stsmsg")
        else "UNKNOWN_DOC_TYPE"
    )


def wants_body(event):
    return route(event) in ("ORDRSP", "DESADV", "STSMSG", "UNKNOWN_DOC_TYPE")


def get_line_values(line):
    return line.volume, line.price, line.net_sum, line.vat, line.vat_sum


def compute_updated_values(world, line, stored):
    rate = world.rate_of(stored)
    if line.status == "changed":
        return (
            line.confirmed and round_decimal(line.confirmed * rate, 6, 18),
            line.price and round_decimal(line.price / rate, 10, 30),
            round_decimal(line.net, 4, 18),
            line.vat_rate and round_decimal(line.vat_rate / 100, 3, 18),
            round_decimal(line.vat, 4, 18),
        )
    return (
        0 if line.status == "rejected" else stored.volume,
        *get_line_values(stored)[1:],
    )


def detect_line_changes(world, line, stored):
    """Return (quantity_changed, price_changed, note) for a response line with status Changed."""
    rate = world.rate_of(stored)
    note = "Изменено поставщиком: "
    quantity_changed = (
        line.confirmed is not None and stored.volume != line.confirmed * rate
    )
    price_changed = (
        line.price is not None
        and stored.price is not None
        and stored.price * rate != line.price
    )
    if quantity_changed:
        note += f" Кол-во [{round_decimal(stored.volume / rate, 2)}->{round_decimal(line.confirmed, 2)}]"
    if price_changed:
        note += f" Цена [{round_decimal(stored.price * rate, 2)}->{round_decimal(line.price, 2)}]"
    return quantity_changed, price_changed, note


def is_invalid(world, line, stored):
    if stored.product_id not in world.product_ids or stored.unit_id not in world.units:
        return True
    if line.status != "changed":
        return False
    raw_values = [
        line.node[name].text for name in ("netPrice", "netAmount", "vATAmount")
    ]
    if normalize_code(line.node["vATRate"].text) != "not_applicable":
        raw_values.append(line.node["vATRate"].text)
    has_parse_error = any(
        text is not None and number(text) is None for text in raw_values
    )
    return (
        has_parse_error
        or not world.rate_of(stored)
        or compute_updated_values(world, line, stored)[0] is None
    )


def _apply_changed_response(world, result):
    result.lines = [
        (line, world.order_line(result.doc_id, line.gtin))
        for line in result.document.lines
    ]
    if any(stored is None for _, stored in result.lines):
        return "LINE_NOT_FOUND"
    if any(is_invalid(world, line, stored) for line, stored in result.lines):
        return "INVALID_LINE"
    targets = [stored for _, stored in result.lines]
    result.lines = [(line, copy(stored)) for line, stored in result.lines]
    for target, (line, snapshot) in zip(targets, result.lines):
        target.volume, target.price, target.net_sum, target.vat, target.vat_sum = (
            compute_updated_values(world, line, snapshot)
        )
    result.detached = [row for row in world.order_rows if row.doc_id == result.doc_id]
    for row in result.detached:
        row.doc_id, row.doc_id_original = None, row.doc_id
    return "CHANGED"


def _apply_document(world, result, changed_order_ids):
    if result.route not in ("ORDRSP", "DESADV", "STSMSG"):
        return result.route
    if result.xml is None:
        return "BAD_BODY"
    if result.is_order and result.doc_id in changed_order_ids:
        result.doc_id = None
    if result.route == "STSMSG":
        return "STATUS_IGNORED" if result.doc_id is None else "STATUS_APPLIED"
    if result.doc_id is None:
        return "ORDER_NOT_FOUND"
    if result.route == "DESADV":
        result.order_lines = [copy(line) for line in world.lines_of[result.doc_id]]
        return "DESPATCHED"
    if result.document.status in ("accepted", "rejected"):
        return result.document.status.upper()
    return (
        _apply_changed_response(world, result)
        if result.document.status == "changed"
        else "UNKNOWN_RESPONSE_STATUS"
    )


def _resolve_event(world, event):
    result = Record(
        event=event,
        route=route(event),
        xml=None,
        document=None,
        doc_id=None,
        is_order=True,
        detached=[],
    )
    result.doc_type = "tp_storerequests"
    body = (
        world.body.get((event.box_id, event.message_id)) if wants_body(event) else None
    )
    if body:
        result.xml = body.text
        if result.route in ("ORDRSP", "DESADV"):
            result.document = getattr(body, result.route)
            result.doc_id = result.document and world.order_of(result.document)
        elif (
            result.route == "STSMSG"
            and body.status_items
            and (row := world.sent_row(body.status_items[0][2]))
        ):
            result.doc_id, result.doc_type, result.is_order = (
                row.doc_id,
                normalize_code(row.doc_type),
                is_order_row(row),
            )
            result.description = body.status_items[0][4]
    return result


def run(world, order=by_event_time):
    """Apply the pending events to ``world`` and return one result per event, in processing order."""
    results = [
        _resolve_event(world, event) for event in sorted(world.pending, key=order)
    ]
    changed_order_ids = set()
    for result in results:
        result.outcome = _apply_document(world, result, changed_order_ids)
        result.processed = result.event.is_processed = (
            result.outcome in SUCCESS_OUTCOMES
        )
        if result.outcome == "CHANGED":
            changed_order_ids.add(result.doc_id)
        if result.outcome in STATUS_CODES and result.doc_id in world.orders:
            world.orders[result.doc_id].status_code = STATUS_CODES[result.outcome]
    return results


def run_until_idle(world):
    """Alternate runs and simulated re-exports until a run processes no events. Return each run's results."""
    runs = []
    while not runs or any(result.processed for result in runs[-1]):
        runs.append(run(world))
        for result in runs[-1]:
            for row in result.detached:
                row.doc_id = row.doc_id_original
    return runs
