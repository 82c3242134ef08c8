"""In-memory tables and value and document parsers for the brute-force reference implementations."""

import base64
import decimal
import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from types import SimpleNamespace as Record
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

decimal.DefaultContext.prec = decimal.getcontext().prec = 80

TABLES = """event_pages inbox bodies registry purchase_orders order_lines boxes partners partner_items products
    measure_units edi_settings stores buyers send_results""".split()


def normalize_code(code):
    return None if code is None else code.rstrip(" ").lower()


def round_decimal(value, scale, precision=38):
    if value is None:
        return None
    value = Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP) + 0
    return value if abs(value) < 10 ** (precision - scale) else None


def number(text):
    return (
        round_decimal(text.strip(), 6, 18)
        if text and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text)
        else None
    )


def _parse_timestamp(text):
    if text and re.fullmatch(
        r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", text, re.ASCII
    ):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    return None


def parse_local_time(text):
    return (timestamp := _parse_timestamp(text)) and timestamp.replace(tzinfo=None)


def parse_utc_time(text):
    return (timestamp := _parse_timestamp(text)) and (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def day(timestamp):
    return timestamp and timestamp.date()


def days_between(end, start):
    return (end - start).days if end and start else None


def nulls_last(value):
    return (1,) if value is None else (0, value)


def nulls_first(value):
    return () if value is None else (value,)


def drop_nulls(values):
    return [value for value in values if value is not None]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate(rows, key):
    return [group[0] for group in group_by(rows, key).values()]


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json_object(text, **options):
    """Parse a JSON object, keeping the first value of duplicate keys. Return None for any other input."""
    options.setdefault("object_pairs_hook", lambda pairs: dict(reversed(pairs)))
    try:
        return (
            json.loads(text, parse_constant=_reject_json_constant, **options)
            if looks_like_json_object(text)
            else None
        )
    except ValueError:
        return None


def looks_like_json_object(text):
    return bool(re.fullmatch(r"[ \t\r\n]*\{.*\}[ \t\r\n]*", text or "", re.DOTALL))


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


class XmlNode:
    """Null-safe wrapper around an XML element that may be missing."""

    def __init__(self, element=None):
        self.element = element

    def __bool__(self):
        return self.element is not None

    def all(self, name):
        return [
            XmlNode(child)
            for child in (self.element.childNodes if self else [])
            if child.nodeName == name
        ]

    def __getitem__(self, name):
        return next(iter(self.all(name)), XmlNode())

    def attribute(self, name):
        return (
            self.element.getAttribute(name)
            if self and self.element.hasAttribute(name)
            else None
        )

    @property
    def text(self):
        return (
            "".join(
                c.data for c in self.element.childNodes if isinstance(c, minidom.Text)
            )
            if self
            else None
        )


def decode(payload):
    """Decode a message body's payload into (state, text, XML document)."""
    encoded = get_nested(parse_json_object(payload), "Data", "MessageBody")
    if encoded is None:
        return "BAD_ENVELOPE", None, XmlNode()
    encoded = re.sub("[\r\n]", "", encoded)
    if not re.fullmatch(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", encoded
    ):
        return "BAD_BASE64", None, XmlNode()
    try:
        text = base64.b64decode(encoded).decode().removeprefix("﻿")
    except UnicodeDecodeError:
        return "BAD_TEXT", None, XmlNode()
    try:
        return "OK", text, XmlNode(minidom.parseString(text))
    except ExpatError:
        return "BAD_XML", None, XmlNode()


def _parse_line_item(pos, node):
    return Record(
        pos=pos,
        node=node,
        status=normalize_code(node.attribute("status")),
        gtin=node["gtin"].text,
        ordered=number(node["orderedQuantity"].text),
        confirmed=number(node["confirmedQuantity"].text),
        price=number(node["netPrice"].text),
        net=number(node["netAmount"].text),
        vat_rate=number(node["vATRate"].text),
        vat=number(node["vATAmount"].text),
    )


def _parse_business_document(body, kind, element_name):
    root = body.document["eDIMessage"]
    node = root[element_name]
    header = root["interchangeHeader"]
    if not node:
        return None
    items = [item for group in node.all("lineItems") for item in group.all("lineItem")]
    return Record(
        message_id=body.message_id,
        kind=kind,
        text=body.text,
        envelope=(
            root.attribute("id"),
            header["sender"].text,
            header["recipient"].text,
            header["documentType"].text,
        ),
        sender=normalize_code(header["sender"].text),
        number=node.attribute("number"),
        date=node.attribute("date"),
        day=day(parse_local_time(node.attribute("date"))),
        raw_status=node.attribute("status"),
        status=normalize_code(node.attribute("status")),
        origin_number=node["originOrder"].attribute("number"),
        origin_date=node["originOrder"].attribute("date"),
        origin_day=day(parse_local_time(node["originOrder"].attribute("date"))),
        lines=(
            [_parse_line_item(pos, item) for pos, item in enumerate(items)]
            if kind == "ORDRSP"
            else []
        ),
        advised=[
            (item["gtin"].text, number(item["despatchedQuantity"].text))
            for item in items
        ],
    )


def parse_event(row):
    payload = parse_json_object(row.event_raw)
    inbox_meta = get_nested(payload, "EventContent", "InboxMessageMeta")
    new_message_meta = (
        inbox_meta if normalize_code(row.event_type) == "newinboxmessage" else None
    )
    document_type = get_nested(new_message_meta, "DocumentDetails", "DocumentType")
    return Record(
        **vars(row),
        type=normalize_code(row.event_type),
        time=parse_utc_time(row.event_datetime),
        inbox_meta=inbox_meta,
        outbox_meta=get_nested(payload, "EventContent", "OutboxMessageMeta"),
        message_id=get_nested(new_message_meta, "MessageId"),
        circulation_id=get_nested(new_message_meta, "DocumentCirculationId"),
        format=get_nested(new_message_meta, "MessageFormat"),
        document_type=document_type and document_type.upper(),
    )


def feed_order(row):
    return row.page_seq, row.pos


def is_order_row(row):
    return normalize_code(row.doc_type) == "tp_storerequests"


class World:
    """In-memory copy of a directory's tables. Runs mutate the records, so load a new instance for each use."""

    def __init__(self, data_dir):
        for table in TABLES:
            setattr(
                self,
                table,
                [
                    Record(**row)
                    for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
                ],
            )
        (self.settings,) = self.edi_settings
        self.orders = {order.order_id: order for order in self.purchase_orders}
        self.units = {unit.unit_id: unit for unit in self.measure_units}
        self.product_ids = {product.product_id for product in self.products}
        self.partner = {partner.partner_id: partner for partner in self.partners}
        self.lines_of = group_by(
            sorted(
                self.order_lines,
                key=lambda line: (nulls_last(line.line_no), line.line_id),
            ),
            lambda line: line.order_id,
        )
        self.see(self.registry)

    def see(self, registry):
        """Rebuild the indexes used to resolve documents from the given registry rows."""
        self.order_rows = [row for row in registry if is_order_row(row)]
        self._rows_by_name = group_by(
            self.order_rows, lambda row: normalize_code(row.doc_name)
        )
        self._rows_by_msg_id = group_by(
            registry, lambda row: normalize_code(row.msg_id)
        )

    @cached_property
    def events(self):
        return [
            parse_event(row)
            for row in deduplicate(
                sorted(self.inbox, key=feed_order), lambda row: row.event_id
            )
        ]

    @property
    def pending(self):
        return [event for event in self.events if event.is_processed is False]

    @cached_property
    def pages(self):
        pages = deduplicate(
            sorted(self.event_pages, key=lambda page: page.page_seq),
            lambda page: page.page_seq,
        )
        for page in pages:
            page.content = parse_json_object(page.payload)
            events = get_nested(page.content, "Events")
            page.entries = (
                [events]
                if isinstance(events, dict)
                else events if isinstance(events, list) else []
            )
        return pages

    @cached_property
    def body(self):
        bodies = deduplicate(self.bodies, lambda body: body.message_id)
        for body in bodies:
            body.state, body.text, body.document = decode(body.payload)
            body.ORDRSP = _parse_business_document(body, "ORDRSP", "orderResponse")
            body.DESADV = _parse_business_document(body, "DESADV", "despatchAdvice")
            body.status_items = [
                (
                    report_pos,
                    item_pos,
                    report["messageId"].text,
                    item["dateTime"].text,
                    item["description"].text,
                )
                for report_pos, report in enumerate(
                    body.document["statusReport"].all("reportItem")
                )
                for item_pos, item in enumerate(report.all("statusItem"))
            ]
        return {(body.box_id, body.message_id): body for body in bodies}

    @cached_property
    def responses(self):
        return drop_nulls(body.ORDRSP for body in self.body.values())

    @cached_property
    def advices(self):
        return drop_nulls(body.DESADV for body in self.body.values())

    def namesakes(self, document):
        return (
            []
            if document.origin_number is None
            else self._rows_by_name[normalize_code(document.origin_number)]
        )

    def fitting_rows(self, document):
        return [
            row
            for row in self.namesakes(document)
            if row.doc_date and day(row.doc_date) == document.origin_day
        ]

    def order_of(self, document):
        return max(
            drop_nulls(row.doc_id for row in self.fitting_rows(document)), default=None
        )

    def historic_order_of(self, document):
        order_ids = (
            row.doc_id_original if row.doc_id is None else row.doc_id
            for row in self.fitting_rows(document)
        )
        return max(drop_nulls(order_ids), default=None)

    def sent_row(self, msg_id):
        return max(
            self._rows_by_msg_id[normalize_code(msg_id)],
            key=lambda row: row.msg_id,
            default=None,
        )

    def gtin_of(self, line):
        return (
            normalize_code(line.identifier_code)
            if line.identifier_type_id == self.settings.gtin_type_id
            else None
        )

    def gtins_of(self, item):
        entries = drop_nulls(item.identifiers or [])
        return drop_nulls(
            normalize_code(e["code"])
            for e in entries
            if e["identifier_type_id"] == self.settings.gtin_type_id
        )

    def order_line(self, order_id, gtin):
        matches = (
            line
            for line in self.lines_of[order_id]
            if gtin is not None and self.gtin_of(line) == normalize_code(gtin)
        )
        return next(matches, None)

    def rate_of(self, line):
        return self.units[line.unit_id].rate if line.unit_id in self.units else None

    def mailbox_of(self, order):
        partner_box_id = (
            self.partner[order.partner_id].box_id
            if order and order.partner_id in self.partner
            else None
        )
        return (
            (self.settings.default_box_id, True)
            if partner_box_id is None
            else (partner_box_id, False)
        )

    def store_of(self, order):
        return next(
            (store for store in self.stores if store.store_id == order.store_id), None
        )

    def sending_mailbox_of(self, order):
        boxes_with_gln = {box.box_id: box for box in self.boxes if box.gln is not None}
        store = self.store_of(order)
        fallbacks = sorted(
            (b.fallback_rank, b.box_id)
            for b in self.buyers
            if b.fallback_rank is not None
        )
        candidate_ids = [store and store.box_id, *(box_id for _, box_id in fallbacks)]
        return next(
            (
                boxes_with_gln[box_id]
                for box_id in candidate_ids
                if box_id in boxes_with_gln
            ),
            Record(box_id=None, gln=None),
        )

    @property
    def changes(self):
        """Return (response, order ID) for each Changed response that matches an order."""
        resolved = (
            (response, self.order_of(response))
            for response in self.responses
            if response.status == "changed"
        )
        return [
            (response, order_id)
            for response, order_id in resolved
            if order_id is not None
        ]
