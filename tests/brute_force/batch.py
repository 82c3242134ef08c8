"""Expected rows of the batch jobs. Columns that hold derived IDs or re-serialised JSON are excluded."""

import json
import re
from collections import Counter
from datetime import UTC, datetime
from xml.sax.saxutils import escape

from tests.brute_force.run import (
    STATUS_CODES,
    detect_line_changes,
    run_until_idle,
    is_invalid,
    compute_updated_values,
    route,
    run,
    get_line_values,
    wants_body,
)
from tests.brute_force.world import (
    Record,
    get_nested,
    deduplicate,
    normalize_code,
    group_by,
    parse_utc_time,
    looks_like_json_object,
    parse_json_object,
    parse_local_time,
    number,
    drop_nulls,
    round_decimal,
)


def extract_entries(pages):
    return [
        Record(
            event_id=entry["EventId"],
            box_id=entry.get("BoxId"),
            party_id=entry.get("PartyId"),
            event_datetime=entry.get("EventDateTime"),
            event_type=entry.get("EventType"),
            event_raw=json.dumps(entry),
            is_processed=False,
            page_seq=page.page_seq,
            pos=pos,
        )
        for page in pages
        for pos, entry in enumerate(page.entries)
        if get_nested(entry, "EventId") is not None
    ]


def envelope(row):
    return row.event_id, row.box_id, row.party_id, row.event_datetime, row.event_type


def get_new_inbox_rows(world):
    unread, existing_ids = [], {row.event_id for row in world.inbox}
    for box in world.boxes:
        entries = extract_entries(
            page for page in world.pages if page.box_id == box.box_id
        )
        ids = [entry.event_id for entry in entries]
        unread += (
            entries[ids.index(box.last_event_id) + 1 :]
            if box.last_event_id in ids
            else entries
        )
    unread.sort(key=lambda row: (row.page_seq, row.pos))
    return [
        row
        for row in deduplicate(unread, lambda row: row.event_id)
        if row.event_id not in existing_ids
    ]


def expect_ingest_events(world):
    return [
        (*envelope(row), False, row.page_seq, row.pos)
        for row in get_new_inbox_rows(world)
    ]


def expect_advance_mailbox_offsets(world):
    for box in world.boxes:
        offset, page_seq = box.last_event_id, None
        for page in world.pages:
            if (
                page.box_id == box.box_id
                and get_nested(page.content, "LastEventId") is not None
            ):
                offset = page.content["LastEventId"]
                page_seq = page.page_seq
        yield box.box_id, box.last_event_id, offset, page_seq, offset != box.last_event_id


def expect_rewind_mailboxes(world):
    box_id_by_page = {page.page_seq: page.box_id for page in world.pages}
    for load in 1, 2:
        offsets = {box.box_id: box.last_event_id for box in world.boxes}
        new_rows = get_new_inbox_rows(world)
        world.inbox += new_rows
        for row in new_rows:
            yield row.event_id, load, row.box_id, row.page_seq, row.pos, offsets[
                box_id_by_page[row.page_seq]
            ]
        for box, (_, _, new_offset, _, _) in zip(
            world.boxes, list(expect_advance_mailbox_offsets(world))
        ):
            box.last_event_id, previous_event_id = new_offset, None
            for entry in extract_entries(
                page for page in world.pages if page.box_id == box.box_id
            ):
                if (time := parse_utc_time(entry.event_datetime)) and time >= datetime(
                    2024, 3, 20, tzinfo=UTC
                ):
                    box.last_event_id = previous_event_id
                    break
                previous_event_id = entry.event_id


def build_expected_receipt_lines(world, results):
    for result in (result for result in results if result.outcome == "DESPATCHED"):
        event_id, order_id, advised = (
            result.event.event_id,
            result.doc_id,
            result.document.advised,
        )
        matches = [world.order_line(order_id, gtin) for gtin, _ in advised]
        for pos, (gtin, quantity) in enumerate(advised):
            if matches[pos] is None:
                yield event_id, None, pos, order_id, gtin, None, None, None, None, quantity, "NOT_ORDERED"
        for line in result.order_lines:
            quantities = [
                qty
                for (_, qty), match in zip(advised, matches)
                if match and match.line_id == line.line_id
            ]
            despatched = (
                round_decimal(sum(quantities), 6, 18)
                if quantities and None not in quantities
                else None
            )
            confirmed = (
                round_decimal(line.volume / world.rate_of(line), 6, 18)
                if world.rate_of(line)
                else None
            )
            if not quantities:
                status = "OMITTED" if advised else "NOT_ITEMISED"
            elif despatched is None or confirmed is None:
                status = "UNKNOWN"
            else:
                status = (
                    "EQUAL"
                    if despatched == confirmed
                    else "SHORT" if despatched < confirmed else "OVER"
                )
            gtin = None if world.gtin_of(line) is None else line.identifier_code
            line_values = line.product_id, line.volume, line.price
            yield event_id, line.line_id, None, order_id, gtin, *line_values, confirmed, despatched, status


def expect_goods_receipt_lines(world):
    return build_expected_receipt_lines(world, run(world))


def get_due_order_ids(world):
    replaced = {
        order.previous_order_id
        for order in world.purchase_orders
        if order.previous_order_id != order.order_id
    }
    return set(world.orders) - {row.doc_id for row in world.order_rows} - replaced


def expect_list_fetch_requests(world):
    counts = Counter(
        (event.box_id, event.message_id) for event in world.pending if wants_body(event)
    )
    missing = [key for key in counts if None not in key and key not in world.body]
    pages = [("PAGE", box.box_id, box.last_event_id, None, None) for box in world.boxes]
    return pages + [
        ("BODY", box_id, None, message_id, counts[box_id, message_id])
        for box_id, message_id in missing
    ]


def expect_compact_inbox(world):
    row_counts = Counter(row.event_id for row in world.inbox)
    max_event_time = max(drop_nulls(event.time for event in world.events), default=None)
    for event in world.events:
        day = event.time and event.time.date()
        tier = (
            "archive"
            if event.is_processed and day and (max_event_time.date() - day).days > 70
            else "live"
        )
        yield event.event_id, event.page_seq, event.pos, event.is_processed, row_counts[
            event.event_id
        ], day, tier


def expect_process_events(world):
    return [(r.event.event_id, r.outcome, r.doc_id, r.processed) for r in run(world)]


def group_applied_by_order(results):
    return group_by(
        (result for result in results if result.outcome in STATUS_CODES),
        lambda result: result.doc_id,
    )


def filter_by_outcome(results, *outcomes):
    return [result for result in results if result.outcome in outcomes]


def expect_ingest_and_process(world):
    world.inbox += get_new_inbox_rows(world)
    applied = group_applied_by_order(run(world))
    for order in world.purchase_orders:
        outcomes = [result.outcome for result in applied[order.order_id]]
        volumes = [line.volume for line in world.lines_of[order.order_id]]
        sums = drop_nulls(line.net_sum for line in world.lines_of[order.order_id])
        activity = (
            outcomes[-1] if outcomes else None,
            len(outcomes),
            outcomes.count("DESPATCHED"),
        )
        yield (
            order.order_id,
            order.status_code,
            *activity,
            sum(volumes) if volumes else None,
            sum(sums) if sums else None,
        )


def expect_retry_pending_events(world):
    world.see(
        [
            row
            for row in world.registry
            if row.doc_date and row.doc_date < datetime(2024, 2, 15)
        ]
    )
    initial_results = run(world)
    world.see(world.registry)
    retry_results = {result.event.event_id: result for result in run(world)}
    for result in initial_results:
        retry = retry_results.get(result.event.event_id)
        last = retry or result
        yield (
            result.event.event_id,
            result.outcome,
            retry and retry.outcome,
            last.doc_id,
            last.processed,
            1 + bool(retry),
        )


def expect_drain_backlog_with_reexport(world):
    last_attempts = {
        result.event.event_id: (
            run_number if result.processed else None,
            result.outcome,
            result.doc_id,
        )
        for run_number, results in enumerate(run_until_idle(world), 1)
        for result in results
    }
    return [(event_id, *attempt) for event_id, attempt in last_attempts.items()]


def expect_apply_order_status(world):
    previous_statuses = {
        order.order_id: order.status_code for order in world.purchase_orders
    }
    applied = group_applied_by_order(run(world))
    for order in world.purchase_orders:
        last_applied = [
            (None, None),
            *((r.event.event_id, r.outcome) for r in applied[order.order_id]),
        ][-1]
        yield order.order_id, previous_statuses[
            order.order_id
        ], order.status_code, *last_applied


def expect_apply_line_changes(world):
    event_ids = {
        stored.line_id: r.event.event_id
        for r in filter_by_outcome(run(world), "CHANGED")
        for _, stored in r.lines
    }
    return [
        (line.line_id, event_ids.get(line.line_id), *get_line_values(line))
        for line in world.order_lines
    ]


def expect_detach_registry(world):
    detached_ids = {row.msg_id for result in run(world) for row in result.detached}
    return [
        (row.msg_id, row.doc_id, row.doc_id_original, row.msg_id in detached_ids)
        for row in world.registry
    ]


def build_expected_notes(world, results):
    status_notes = {
        "rejected": "Отвергнута поставщиком",
        "accepted": "Принята поставщиком",
    }
    note_type = world.settings.log_note_type_id
    object_type = world.settings.order_object_type_id
    for result in filter_by_outcome(results, "CHANGED"):
        for line, stored in result.lines:
            note = (
                detect_line_changes(world, line, stored)[2]
                if line.status == "changed"
                else status_notes.get(line.status, stored.comment)
            )
            yield (
                result.event.event_id,
                line.pos,
                note_type,
                stored.order_id,
                stored.line_id,
                note and note[:4000],
                object_type,
            )


def expect_write_change_notes(world):
    return build_expected_notes(world, run(world))


def expect_document_status_history(world):
    outcome_texts = {
        "CHANGED": "Пришли изменения от поставщика",
        "REJECTED": "Отвергнута",
        "ACCEPTED": "Принята",
    }
    results = filter_by_outcome(run(world), "STATUS_APPLIED", *STATUS_CODES)
    latest = {(result.doc_type, result.doc_id): result for result in results}
    for result in results:
        text = (
            result.description
            if result.outcome == "STATUS_APPLIED"
            else outcome_texts.get(result.outcome)
        )
        if (
            result.outcome == "DESPATCHED"
            and result.document.number is not None
            and result.document.day
        ):
            text = f"Создана приходная накладная N{result.document.number} дата {result.document.day:%d.%m.%Y}"
        yield (
            result.event.event_id,
            result.doc_id,
            result.doc_type,
            text,
            latest[result.doc_type, result.doc_id] is result,
        )


def expect_queue_acknowledgements(world):
    results = filter_by_outcome(run(world), "ACCEPTED", "REJECTED", "DESPATCHED")
    return [
        (r.event.event_id, r.event.box_id, r.outcome, "Ok", "Сообщение доставлено")
        for r in results
    ]


def expect_change_acknowledgements(world):
    failure_ack = (
        "Fail",
        "При обработке сообщения произошла ошибка",
        "Изменение заказов не поддерживается учетной системой",
    )
    for result in filter_by_outcome(run(world), "CHANGED"):
        yield result.event.event_id, True, result.event.box_id, result.doc_id, "Ok", "Сообщение доставлено", None
        yield result.event.event_id, False, result.event.box_id, result.doc_id, *failure_ack


def _build_error_messages(result):
    event, document = result.event, result.document
    if result.outcome == "LINE_NOT_FOUND":
        template = "Не найдена позиция заявки c GTIN [{}]. Пока ошибка, возможно нужно делать создание новой позиции?"
        unmatched_lines = [line for line, stored in result.lines if stored is None]
        return [
            (line.pos, None if line.gtin is None else template.format(line.gtin))
            for line in unmatched_lines
        ]
    if result.outcome == "ORDER_NOT_FOUND":
        if document is None or None in (document.origin_number, document.origin_date):
            return [(None, None)]
        return [
            (
                None,
                f"{event.document_type} Не найден документ N{document.origin_number} от {document.origin_date}",
            )
        ]
    template, value = {
        "UNKNOWN_EVENT_TYPE": ('Неизвестный тип сообщения "{}"', event.event_type),
        "UNSUPPORTED_FORMAT": ('Формат сообщения "{}" не поддерживается', event.format),
        "UNKNOWN_DOC_TYPE": ('Неизвестный тип документа "{}"', event.document_type),
        "UNKNOWN_RESPONSE_STATUS": (
            'Неизвестное событие "{}"',
            document and document.raw_status,
        ),
    }.get(result.outcome, ("{}", result.outcome))
    return [(None, template.format("<null>" if value is None else value))]


def expect_write_error_log(world):
    failed = [result for result in run(world) if not result.processed]
    return [
        (r.event.event_id, pos, r.outcome, 50001, message)
        for r in failed
        for pos, message in _build_error_messages(r)
    ]


def expect_mark_processed(world):
    results = run(world)
    processed = {result.event.event_id for result in results if result.processed}
    fetched = {result.event.event_id for result in results if result.xml is not None}
    return {
        (
            row.page_seq,
            row.pos,
            row.event_id,
            row.event_id in processed or row.is_processed,
            row.event_id in fetched,
        )
        for row in world.inbox
    }


def expect_create_goods_receipts(world):
    results = filter_by_outcome(run(world), "DESPATCHED")
    return [
        (
            r.event.event_id,
            r.doc_id,
            r.document.number,
            parse_local_time(r.document.date),
            r.event.box_id,
        )
        for r in results
    ]


def expect_message_audit_log(world):
    audited_outcomes = (
        "ACCEPTED",
        "REJECTED",
        "CHANGED",
        "UNKNOWN_RESPONSE_STATUS",
        "LINE_NOT_FOUND",
        "INVALID_LINE",
    )
    results = filter_by_outcome(run(world), *audited_outcomes)
    return [
        (
            r.event.event_id,
            r.event.message_id,
            r.doc_id,
            "Получено подтверждение заказа",
            r.xml,
        )
        for r in results
    ]


def expect_match_outbox_events(world):
    registry_by_ids = group_by(
        world.registry, lambda row: (row.message_id, row.circulation_id)
    )
    for event in world.pending:
        if event.type == "newoutboxmessage":
            ids = get_nested(event.outbox_meta, "MessageId"), get_nested(
                event.outbox_meta, "DocumentCirculationId"
            )
            rows = [
                row
                for row in registry_by_ids[ids]
                if None not in (*ids, row.doc_id, row.doc_type)
            ]
            row = max(rows, key=lambda row: (row.doc_id, row.msg_id), default=None)
            if row:
                yield event.event_id, event.time, row.doc_id, row.doc_type, "Отправка исходящего сообщения", None
            else:
                yield event.event_id, event.time, None, None, None, 50001


def expect_revise_orders(world):
    for result in filter_by_outcome(run(world), "CHANGED"):
        if order := world.orders.get(result.doc_id):
            matched = [
                row
                for row in world.fitting_rows(result.document)
                if any(row is d for d in result.detached)
            ]
            old_name = None if order.name is None else f"{order.name}_20240501000000"
            new_name = max(matched, key=lambda row: row.msg_id).doc_name
            shared_fields = 10, order.order_date, order.partner_id
            yield order.order_id, "OLD", old_name, *shared_fields, "Пришли изменения от поставщика. СОздана новая заявка"
            yield order.order_id, "NEW", new_name, *shared_fields, old_name and f"Создана на основе заявки N {old_name}"


def expect_revise_order_lines(world):
    for result in filter_by_outcome(run(world), "CHANGED"):
        for line, stored in result.lines:
            state = 2 if line.status == "rejected" else 0
            yield stored.order_id, line.pos, stored.line_id, stored.product_id, state, *compute_updated_values(
                world, line, stored
            )


def expect_reexport_queue(world):
    msg_counts = Counter(
        order_id
        for row in world.order_rows
        for order_id in {row.doc_id, row.doc_id_original}
    )
    changed = {result.doc_id for result in filter_by_outcome(run(world), "CHANGED")}
    attached = {row.doc_id for row in world.order_rows}
    for order_id, order in world.orders.items():
        if order_id not in attached:
            reason = (
                "CHANGED_NOW"
                if order_id in changed
                else "DETACHED_BEFORE" if msg_counts[order_id] else "NEVER_SENT"
            )
            yield order_id, reason, msg_counts[order_id], world.mailbox_of(order)[0]


def expect_resolve_partner_mailboxes(world):
    return [
        (order.order_id, order.partner_id, *world.mailbox_of(order))
        for order in world.purchase_orders
    ]


def expect_validate_payloads(world):
    records = [
        ("event_pages", str(page.page_seq), page.payload) for page in world.event_pages
    ]
    records += [("bodies", body.message_id, body.payload) for body in world.bodies]
    for (source, record_id, payload), row_count in Counter(records).items():
        status = (
            "NON_OBJECT"
            if not looks_like_json_object(payload)
            else "MALFORMED" if parse_json_object(payload) is None else "VALID"
        )
        yield source, record_id, status, row_count


def _to_xml_elements(key, value):
    if not re.fullmatch(r"[^\W\d][\w.:-]*", key):
        raise ValueError(key)
    if isinstance(value, list):
        return "".join(_to_xml_elements(key, item) for item in value)
    if isinstance(value, tuple):
        return (
            f"<{key}>{''.join(_to_xml_elements(*member) for member in value)}</{key}>"
        )
    return (
        ""
        if value is None
        else f"<{key}>{escape(str(value).lower() if isinstance(value, bool) else value)}</{key}>"
    )


def payload_to_xml(payload):
    if not looks_like_json_object(payload):
        return "<root></root>"
    members = parse_json_object(
        payload, object_pairs_hook=tuple, parse_int=str, parse_float=str
    )
    try:
        return None if members is None else _to_xml_elements("root", members)
    except ValueError:
        return None


def expect_convert_json_to_xml(world):
    return [(page.page_seq, payload_to_xml(page.payload)) for page in world.pages]


def expect_route_inbox_events(world):
    return [
        (
            e.event_id,
            e.time,
            e.message_id,
            e.circulation_id,
            e.format,
            e.document_type,
            route(e),
        )
        for e in world.pending
    ]


def expect_decode_message_bodies(world):
    for event in filter(wants_body, world.pending):
        body = world.body.get(
            (event.box_id, event.message_id), Record(state="MISSING", text=None)
        )
        yield event.event_id, event.message_id, body.state, body.text


def expect_order_response_headers(world):
    return [
        (
            r.message_id,
            *r.envelope,
            r.number,
            r.date,
            r.raw_status,
            r.origin_number,
            r.origin_date,
        )
        for r in world.responses
    ]


def expect_despatch_advice_headers(world):
    for a in world.advices:
        yield a.message_id, *a.envelope, a.number, parse_local_time(
            a.date
        ), a.raw_status, a.origin_number, a.origin_date


def expect_order_response_lines(world):
    text_tags = "gtin internalBuyerCode internalSupplierCode serialNumber orderLineNumber typeOfUnit description comment"
    numeric_tags = (
        "netPrice netPriceWithVAT netAmount exciseDuty vATRate vATAmount amount"
    )
    for response in world.responses:
        for line in response.lines:
            node = line.node
            ordered = node["orderedQuantity"]
            confirmed = node["confirmedQuantity"]
            pack = node["onePlaceQuantity"]
            yield (
                *(response.message_id, line.pos, node.attribute("status")),
                *(node[name].text for name in text_tags.split()),
                *(
                    line.ordered,
                    ordered.attribute("unitOfMeasure"),
                    line.confirmed,
                    confirmed.attribute("unitOfMeasure"),
                ),
                *(
                    pack.text,
                    pack.attribute("unitOfMeasure"),
                    node["expireDate"].text,
                    node["manufactoringDate"].text,
                ),
                *(number(node[name].text) for name in numeric_tags.split()),
            )


def expect_status_report_items(world):
    for body in world.body.values():
        for pos, item in enumerate(body.status_items):
            row = world.sent_row(item[2])
            yield body.message_id, *item, pos == 0, row and row.doc_id, row and row.doc_type


def expect_match_documents_to_orders(world):
    for document in world.responses + world.advices:
        conditions = {
            "MATCHED": world.order_of(document) is not None,
            "NO_REFERENCE": document.origin_number is None
            or document.origin_day is None,
            "DETACHED": world.fitting_rows(document),
            "WRONG_DATE": world.namesakes(document),
            "UNKNOWN_NUMBER": True,
        }
        yield document.message_id, document.kind, world.order_of(document), next(
            filter(conditions.get, conditions)
        )


def expect_supplier_line_changes(world):
    for response, order_id in world.changes:
        for line in response.lines:
            stored = world.order_line(order_id, line.gtin)
            if (
                line.status == "changed"
                and stored
                and stored.product_id in world.product_ids
                and world.rate_of(stored)
            ):
                volume, price, _, vat, _ = compute_updated_values(world, line, stored)
                key = response.message_id, line.pos, order_id, stored.line_id
                yield *key, stored.volume, volume, stored.price, price, vat, *detect_line_changes(
                    world, line, stored
                )


def expect_gate_changed_responses(world):
    for response, order_id in world.changes:
        pairs = [
            (line, world.order_line(order_id, line.gtin)) for line in response.lines
        ]
        unmatched_count = sum(stored is None for _, stored in pairs)
        invalid_count = sum(
            is_invalid(world, line, stored) for line, stored in pairs if stored
        )
        status = (
            "LINE_NOT_FOUND"
            if unmatched_count
            else "INVALID_LINE" if invalid_count else "PASS"
        )
        yield response.message_id, order_id, len(
            pairs
        ), unmatched_count, invalid_count, status


def expect_line_coverage_by_gtin(world):
    for response, order_id in world.changes:
        omitted_lines = {stored.line_id: stored for stored in world.lines_of[order_id]}
        for line in response.lines:
            line_id = (
                stored := world.order_line(order_id, line.gtin)
            ) and stored.line_id
            omitted_lines.pop(line_id, None)
            yield response.message_id, line.pos, line_id, order_id, line.gtin, (
                "MATCHED" if stored else "ADDED"
            )
        for stored in omitted_lines.values():
            yield response.message_id, None, stored.line_id, order_id, stored.identifier_code, "OMITTED"


def expect_line_coverage_by_buyer_code(world):
    for response, order_id in world.changes:
        omitted_ids = {stored.line_id for stored in world.lines_of[order_id]}
        for line in response.lines:
            code = normalize_code(line.node["internalBuyerCode"].text)
            matches = {
                stored.line_id
                for stored in world.lines_of[order_id]
                if normalize_code(stored.product_id) == code
            }
            omitted_ids -= matches
            for line_id in matches or [None]:
                yield response.message_id, line.pos, line_id, order_id, (
                    "MATCHED" if matches else "ADDED"
                )
        for line_id in omitted_ids:
            yield response.message_id, None, line_id, order_id, "OMITTED"


def _get_unmatched_lines(world):
    lines = (
        (response.message_id, line, order_id)
        for response, order_id in world.changes
        for line in response.lines
    )
    return [
        (message_id, line, order_id)
        for message_id, line, order_id in lines
        if not world.order_line(order_id, line.gtin)
    ]


def expect_match_by_catalog(world):
    catalogs = group_by(world.partner_items, lambda item: item.partner_id)
    for message_id, line, order_id in _get_unmatched_lines(world):
        catalog = (
            catalogs[world.orders[order_id].partner_id]
            if order_id in world.orders
            else []
        )
        products = set(
            drop_nulls(
                item.product_id
                for item in catalog
                if normalize_code(line.gtin) in world.gtins_of(item)
            )
        )
        product_id = min(products, default=None)
        line_id = next(
            (
                stored.line_id
                for stored in world.lines_of[order_id]
                if stored.product_id == product_id
            ),
            None,
        )
        yield message_id, line.pos, order_id, line.gtin, len(
            products
        ), product_id, line_id


def _words(text):
    return set(
        "".join(
            c if c.isalpha() or c.isdecimal() else " " for c in (text or "").lower()
        ).split()
    )


def expect_suggest_lines_by_description(world):
    for message_id, line, order_id in _get_unmatched_lines(world):
        tokens = _words(line.node["description"].text)
        best_match = (None, None)
        for stored in world.lines_of[order_id]:
            similarity = len(tokens & _words(stored.item_name)) / (
                len(tokens | _words(stored.item_name)) or 1
            )
            if similarity >= 0.5 and similarity > (best_match[1] or 0):
                best_match = stored.line_id, similarity
        yield message_id, line.pos, order_id, *best_match
