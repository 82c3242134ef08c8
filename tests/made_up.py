"""Builders for small input tables. All IDs, names and documents are synthetic test data."""

import base64
import json
import os
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderwire.sources.schemas import INPUT_TABLES, RUN_COLUMNS

GTIN = "0000000000031"


def element(name, *content, **attributes):
    """Build an XML element from serialized ``content``, omitting attributes and fragments that are None."""
    attrs_xml = "".join(
        f" {key}={quoteattr(value)}"
        for key, value in attributes.items()
        if value is not None
    )
    return f"<{name}{attrs_xml}>{''.join(fragment for fragment in content if fragment is not None)}</{name}>"


def make_line_item(status="Changed", **overrides):
    """Build a response line item. By default it confirms 8 of 10 units at a price of 55 instead of 50."""
    defaults = {
        "gtin": GTIN,
        "confirmedQuantity": "8",
        "netPrice": "55",
        "netAmount": "440",
        "vATRate": "18",
    }
    children = defaults | {"vATAmount": "79.2"} | overrides
    return element(
        "lineItem",
        *(element(name, text) for name, text in children.items() if text is not None),
        status=status,
    )


def make_business_message(
    *documents, sender="0000000000017", recipient="0000000000024", root="eDIMessage"
):
    parties = [
        element(name, gln)
        for name, gln in [("sender", sender), ("recipient", recipient)]
        if gln is not None
    ]
    return element(
        root, element("interchangeHeader", *parties), *documents, id="their-1"
    )


def make_order_response(
    status,
    *lines,
    order="PO-1",
    order_date="2024-01-01",
    date="2024-01-02",
    sender="0000000000017",
):
    origin = element("originOrder", number=order, date=order_date)
    document = element(
        "orderResponse",
        origin,
        element("lineItems", *lines),
        number="R-1",
        date=date,
        status=status,
    )
    return make_business_message(document, sender=sender)


def make_despatch_advice(order="PO-1", order_date="2024-01-01", date="2024-01-03"):
    origin = element("originOrder", number=order, date=order_date)
    return make_business_message(
        element("despatchAdvice", origin, number="D-2", date=date, status="Original")
    )


def make_status_report(msg_id, *descriptions):
    items = [
        element("statusItem", element("description", text)) for text in descriptions
    ]
    return element(
        "statusReport", element("reportItem", element("messageId", msg_id), *items)
    )


def make_body_payload(document):
    """Build the JSON payload of a message body, base64-encoding ``document`` (text or bytes)."""
    raw = document.encode() if isinstance(document, str) else document
    return json.dumps({"Data": {"MessageBody": base64.b64encode(raw).decode()}})


def entry(
    event_id,
    event_type="MessageDelivered",
    time="2024-01-02T10:00:00Z",
    box_id="box-1",
    content=None,
):
    return {
        "BoxId": box_id,
        "PartyId": "party-1",
        "EventId": event_id,
        "EventDateTime": time,
        "EventType": event_type,
        "EventContent": content,
    }


def make_inbox_content(
    message_id, document_type, message_format="NativeXml", circulation_id="circ-1"
):
    meta = {
        "MessageId": message_id,
        "DocumentCirculationId": circulation_id,
        "MessageFormat": message_format,
    }
    return {
        "InboxMessageMeta": meta | {"DocumentDetails": {"DocumentType": document_type}}
    }


def make_outbox_content(message_id, circulation_id="circ-1"):
    return {
        "OutboxMessageMeta": {
            "MessageId": message_id,
            "DocumentCirculationId": circulation_id,
        }
    }


@cache
def _get_arrow_schema(table):
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table].columns))
    return pa.schema([field for field in schema if field.name not in RUN_COLUMNS])


def write_rows(path, table, rows):
    schema = _get_arrow_schema(table)
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    typed_rows = [
        row
        | {
            name: Decimal(row[name])
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def land_file(input_dir, table, number, rows, name=None):
    """Add a Parquet file to a table's directory, setting its mtime so that streams read files in ``number`` order."""
    path = f"{input_dir}/{table}.parquet/{name or f'part-{number}.parquet'}"
    write_rows(path, table, rows)
    os.utime(path, (1_700_000_000 + number,) * 2)


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and timestamps, so that any job reading it fails."""
    original_stat = os.stat(path)
    Path(path).write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class Tables:
    """Builder for input tables, seeded with reference data only: one mailbox, supplier and product, and a few units."""

    def __init__(self):
        self.rows = {table: [] for table in INPUT_TABLES}
        self.add("boxes", box_id="box-1", gln="0000000000024")
        self.add(
            "partners",
            partner_id="partner-1",
            name="Tea House",
            gln="0000000000017",
            box_id="their-box",
        )
        self.add("products", product_id="tea", name="Tea")
        for unit_id, rate in [
            ("piece", 1),
            ("three", 3),
            ("ten", 10),
            ("zero", 0),
            ("unrated", None),
        ]:
            self.add(
                "measure_units",
                unit_id=unit_id,
                code="PCE" if rate == 1 else "BX",
                rate=rate,
            )
        ids = {
            "log_note_type_id": "log",
            "order_object_type_id": "order",
            "default_box_id": "default-box",
        }
        self.add("edi_settings", gtin_type_id="gtin", **ids)

    def add(self, table, **row):
        self.rows[table].append(row)
        return row

    def order(
        self,
        order_id,
        number=None,
        date=datetime(2024, 1, 1, 9, 30),
        registered=True,
        **columns,
    ):
        """Add an order without lines. The order number defaults to ``order_id``."""
        defaults = {
            "status_code": 1,
            "name": number or order_id,
            "order_date": date,
            "partner_id": "partner-1",
        }
        self.add("purchase_orders", order_id=order_id, **defaults | columns)
        if registered:
            self.register(order_id, number, date)

    def register(
        self, order_id, number=None, date=datetime(2024, 1, 1, 9, 30), **columns
    ):
        defaults = {
            "msg_id": f"out-{order_id}",
            "doc_id": order_id,
            "doc_type": "tp_StoreRequests",
        }
        return self.add(
            "registry",
            **defaults | {"doc_name": number or order_id, "doc_date": date} | columns,
        )

    def line(self, order_id, line_id=None, **columns):
        """Add an order line for 10 boxes of 10 pieces at 50 per box, unless overridden by ``columns``."""
        defaults = {
            "product_id": "tea",
            "unit_id": "ten",
            "state_code": 0,
            "identifier_type_id": "gtin",
            "line_no": 1,
        }
        values = {
            "volume": 100,
            "price": 5,
            "net_sum": 500,
            "vat": "0.18",
            "vat_sum": 90,
            "identifier_code": GTIN,
        }
        self.add(
            "order_lines",
            line_id=line_id or f"{order_id}/1",
            order_id=order_id,
            **defaults | values | columns,
        )

    def event(self, entry, is_processed=False):
        """Append a feed entry to the inbox."""
        return self.add(
            "inbox",
            event_id=entry["EventId"],
            box_id=entry.get("BoxId"),
            party_id=entry.get("PartyId"),
            event_datetime=entry.get("EventDateTime"),
            event_type=entry.get("EventType"),
            event_raw=json.dumps(entry),
            is_processed=is_processed,
            page_seq=len(self.rows["inbox"]) // 4,
            pos=len(self.rows["inbox"]) % 4,
        )

    def message(
        self, event_id, document, document_type="Ordrsp", time="2024-01-02T10:00:00Z"
    ):
        """Add a pending event and its message body."""
        self.add(
            "bodies",
            message_id=f"in-{event_id}",
            box_id="box-1",
            payload=make_body_payload(document),
        )
        return self.event(
            entry(
                event_id,
                "NewInboxMessage",
                time,
                content=make_inbox_content(f"in-{event_id}", document_type),
            )
        )

    def page(self, page_seq, *entries, box_id="box-1", **overrides):
        last_event_id = entries[-1].get("EventId") if entries else None
        payload = json.dumps(
            {"Events": entries, "LastEventId": last_event_id} | overrides
        )
        return self.add(
            "event_pages", page_seq=page_seq, box_id=box_id, payload=payload
        )

    def attempt(self, msg_id, message_id=None, circulation_id=None, **columns):
        """Append a provider send result. It is a confirmation if both IDs are set, unless overridden by ``columns``."""
        payload = json.dumps(
            {"MessageId": message_id, "DocumentCirculationId": circulation_id}
        )
        defaults = {
            "attempt_seq": len(self.rows["send_results"]),
            "box_id": "box-1",
            "http_status": 200,
        }
        return self.add(
            "send_results", msg_id=msg_id, **defaults | {"payload": payload} | columns
        )

    def write(self, input_dir, *tables):
        """Write each of ``tables`` (default: all) as a single Parquet file and return the directory."""
        for table in tables or self.rows:
            write_rows(f"{input_dir}/{table}.parquet", table, self.rows[table])
        return str(input_dir)
