"""Generate small, randomized input tables in which nearly every row covers an edge case.

Keys are drawn from small pools to force collisions, and malformed payloads are corrupted on purpose.
All data is synthetic.
"""

import base64
import json
import random
from datetime import datetime, timedelta

from tests.made_up import (
    Tables,
    make_business_message,
    element,
    entry,
    make_inbox_content,
    make_outbox_content,
    make_body_payload,
)

GTINS = [
    "0000000000031",
    "0000000000048",
    "00000055",
    "4600000000001",
    "abc-Я",
    "123",
    "",
    " 0000000000031",
]
PRODUCTS = ["tea", "Tea ", "milk", "crate", "salt", "rye", "oats"]
NAMES = [
    "Чай чёрный 100г",
    "чай  ЗЕЛЁНЫЙ 100г",
    "Milk 3.2% <fresh> & cold",
    "milk 3 2",
    "100г",
    "--",
    "",
    None,
]
UNITS = (
    ["piece"] * 8
    + ["three"] * 8
    + ["ten"] * 8
    + ["third", "third", "minus", "zero", "unrated", "lost"]
)
BOXES = ["box-1"] * 6 + ["box-2"] * 3 + ["box-3", "stray"]
VALID_NUMBERS = [
    "0",
    "1",
    "1",
    "1.005",
    "3",
    "8",
    "8.50",
    " 10 ",
    "+12",
    "55",
    "165",
    "-2.5",
    "0.0000005",
    "999999999999.5",
]
INVALID_NUMBERS = ["", "1,5", "1e3", ".5", "5.", "7\n", "\t7", "١٢", "9" * 13, "NaN"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-02-30",
    "2024-1-5",
    "2024-02-10 10:00:00",
    "2024-02-10T25:00:00",
    "2024-02-10\n",
]
ORDER_DATES = [
    datetime(2024, 2, 14, 23, 59),
    datetime(2024, 2, 15),
    datetime(2024, 3, 31, 1),
    datetime(2024, 4, 1),
]
NOTIFICATION_TYPES = (
    ["NewOutboxMessage"] * 3
    + ["MessageDelivered", "MessageUndelivered"] * 2
    + ["MessageReadByPartner"]
)
MALFORMED_JSON = [
    *[
        None,
        "",
        "null",
        "[]",
        "<html>busy</html>",
        '{"Events":[',
        '{"a" 1}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ],
    *[
        '{"a":1} {"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}] {}',
        '{"a":1,}',
        '{/**/"a":1}',
        '{"a":"\n"}',
        '{"a":"\\q"}',
    ],
]
EDGE_CASE_JSON = [
    *[
        "{}",
        ' {"Events":null}\n',
        '{"Events":7}',
        '{"Events":[1,null,[],{},"x"]}',
        '{"Events":{}}',
        '{"1st":null}',
    ],
    '{"b":1.50,"a":[[1e2,-0],[],null,{"c":""}],"b":"x<y&\\u0416\\"","имя":{},"t":true}',
    '{"LastEventId":"a","LastEventId":"b"}',
]


class _FuzzRandom(random.Random):
    def rarely(self, default, *alternatives, chance=0.08):
        return self.choice(alternatives) if self.random() < chance else default

    def spelled(self, code):
        """Return ``code`` or a case or trailing-space variant that normalizes to the same value."""
        return code and self.rarely(
            code, code.upper(), code.lower(), code + "  ", chance=0.25
        )

    def number(self, chance=0.04):
        return self.rarely(
            self.choice(VALID_NUMBERS),
            None,
            None,
            None,
            *INVALID_NUMBERS,
            chance=chance,
        )

    def written_date(self, timestamp):
        suffix = self.rarely(
            "",
            "T00:00:00+14:00",
            "T23:59:59.9999999-12:00",
            "T02:30:00",
            "T12:00:01Z",
            chance=0.3,
        )
        return self.rarely(
            f"{timestamp:%Y-%m-%d}{suffix}", *INVALID_TIMESTAMPS, chance=0.06
        )

    def event_time(self):
        timestamp = self.choice(
            [
                datetime(2024, 1, 1),
                datetime(2024, 3, 9, 22),
                datetime(2024, 3, 10, 22),
                datetime(2024, 3, 17),
            ]
        )
        timestamp += timedelta(minutes=30 * self.randrange(8))
        suffix = self.choice(["Z", "Z", "Z", "", "+03:00", "-00:30", ".0000019Z", ".5"])
        return self.rarely(
            f"{timestamp:%Y-%m-%dT%H:%M:%S}{suffix}",
            f"{timestamp:%Y-%m-%d}",
            *INVALID_TIMESTAMPS,
        )


def _add_master_data(tables, rng):
    tables.add(
        "boxes", box_id="box-2", last_event_id=f"new-{rng.randrange(30)}", gln="GLN-2 "
    )
    tables.add("boxes", box_id="box-3", last_event_id="never landed")
    tables.add("boxes", box_id="idle", last_event_id="kept")
    tables.add(
        "stores",
        store_id="store-1",
        box_id="box-2",
        name=' "A" & <B> ',
        gln="0000000000048",
    )
    tables.add("stores", store_id="store-2", box_id="stray")
    tables.add(
        "buyers",
        box_id="box-1",
        name=" Main & Co ",
        invoicee_name="unused",
        fallback_rank=2,
    )
    tables.add(
        "buyers", box_id="box-2", name="", invoicee_gln="0000000000055", fallback_rank=2
    )
    tables.add("buyers", box_id="box-3", name="Cannot send", fallback_rank=1)
    tables.add("partners", partner_id="partner-2", gln="Sender-2 ", box_id="")
    tables.add("partners", partner_id="partner-3", name="No Box")
    tables.add("measure_units", unit_id="third", code="bx ", rate="0.333333")
    tables.add("measure_units", unit_id="minus", rate=-7)
    for product_id in PRODUCTS[1:] + ["alone", "pair-1", "pair-2"]:
        tables.add("products", product_id=product_id)
    for product_id in "pair-1", "pair-2", "gone":
        identifiers = [
            {"identifier_type_id": "gtin", "code": rng.spelled("shared")},
            None,
        ]
        tables.add(
            "partner_items",
            item_id=product_id,
            partner_id="partner-1",
            product_id=product_id,
            identifiers=identifiers,
        )
    for index in range(14):
        identifiers = [
            {
                "identifier_type_id": rng.rarely("gtin", "sku", None),
                "code": rng.rarely(rng.spelled(gtin), None),
            }
            for gtin in rng.choices(GTINS, k=rng.randrange(3))
        ]
        item = {
            "partner_id": f"partner-{1 + index % 2}",
            "product_id": rng.rarely(rng.choice(PRODUCTS), None, "gone"),
        }
        tables.add(
            "partner_items",
            item_id=f"item-{index}",
            identifiers=rng.rarely(identifiers, None),
            **item,
        )


def _add_order(tables, rng, order_id, order_ids):
    order_number = f"Зак-{rng.randrange(22)}"
    order_date = rng.choice(ORDER_DATES)
    if rng.random() < 0.93:
        tables.order(
            order_id,
            name=rng.rarely(order_number, None),
            date=rng.rarely(order_date, None),
            registered=False,
            status_code=rng.rarely(1, None, 10, 11, chance=0.3),
            due_date=rng.rarely(order_date + timedelta(days=rng.randrange(4)), None),
            partner_id=rng.choice(
                ["partner-1", "partner-1", "partner-2", "partner-3", "unknown", None]
            ),
            store_id=rng.choice(["store-1", "store-2", None]),
            previous_order_id=rng.rarely(
                None, "deleted", order_id, *order_ids, chance=0.75
            ),
        )
    for registration_index in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 3])):
        doc_ids = rng.rarely(
            (order_id, None),
            (None, order_id),
            (None, None),
            (order_id, order_id),
            chance=0.15,
        )
        tables.register(
            order_id,
            date=rng.rarely(order_date, None, *ORDER_DATES, chance=0.12),
            msg_id=[f"out-{order_id}", f"OUT-{order_id} ", f"again-{order_id}"][
                registration_index
            ],
            doc_id=doc_ids[0],
            doc_id_original=doc_ids[1],
            doc_type=rng.rarely(
                rng.spelled("tp_StoreRequests"), "tp_Receipts", None, chance=0.15
            ),
            doc_name=rng.rarely(rng.spelled(order_number), None, f" {order_number}"),
            message_id=rng.rarely(f"sent-{rng.randrange(6)}", None),
            circulation_id=rng.rarely(f"circ-{rng.randrange(40)}", None),
        )
    gtins = rng.choices(GTINS, k=rng.randrange(7))
    for line_index, gtin in enumerate(gtins):
        tables.line(
            order_id,
            f"{order_id}/{line_index}",
            product_id=rng.rarely(rng.choice(PRODUCTS), "gone", chance=0.03),
            unit_id=rng.choice(UNITS),
            identifier_code=rng.rarely(rng.spelled(gtin), None, chance=0.03),
            identifier_type_id=rng.rarely("gtin", "GTIN", None, chance=0.04),
            item_name=rng.choice(NAMES),
            remains=rng.choice([None, -4, 0, 2, 50]),
            consumption_per_day=rng.choice([None, 0, 1, 2, "0.4", 30]),
            volume=rng.choice([0, 1, 3, 24, 100, "2.675"]),
            price=rng.choice(
                [
                    None,
                    1,
                    5,
                    "5.5",
                    "0.3333333333",
                    "0.3349999999",
                    "-0.3349999999",
                    "1e12",
                ]
            ),
            net_sum=rng.choice([None, 500, "0.0001"]),
            comment=rng.choice([None, "", "ring first", "😀" * 4001]),
            line_no=rng.choice([None, 1, 2, 2]),
        )
    return order_number, order_date, gtins


def _generate_line_item(rng, gtins):
    def make_field(name, text, **attributes):
        if text is None:
            return None
        content = rng.rarely(
            text.replace("&", "&amp;").replace("<", "&lt;"), f"<![CDATA[{text}]]>"
        )
        content = (
            rng.rarely(content, f"{content[:1]}<!-- c -->{content[1:]}")
            if content.isalnum()
            else content
        )
        return element(name, content, **attributes) + rng.rarely(
            "", element(name, "77"), element(name.upper(), "66")
        )

    unit = rng.choice(["PCE", "bx", "BX ", "", None])
    dates = [
        rng.written_date(rng.choice(ORDER_DATES) + timedelta(days=rng.randrange(-9, 9)))
        for _ in range(2)
    ]
    fields = [
        make_field(
            "gtin",
            rng.rarely(
                rng.spelled(rng.choice(gtins or GTINS)), None, *GTINS, chance=0.1
            ),
        ),
        make_field(
            "internalBuyerCode", rng.rarely(rng.spelled(rng.choice(PRODUCTS)), None)
        ),
        make_field("description", rng.choice(NAMES)),
        make_field("comment", rng.choice([None, "", "  ", " a\tb "])),
        *(
            make_field(name, rng.number(), unitOfMeasure=unit)
            for name in ("orderedQuantity", "confirmedQuantity")
        ),
        make_field("onePlaceQuantity", rng.number(0.3)),
        *map(make_field, ("expireDate", "manufactoringDate"), dates),
        *(
            make_field(name, rng.number(0.02))
            for name in ("netPrice", "netAmount", "vATAmount")
        ),
        *(make_field(name, rng.number(0.3)) for name in ("exciseDuty", "amount")),
        make_field(
            "vATRate",
            rng.rarely(
                rng.choice(["10", "18.05", rng.spelled("NOT_APPLICABLE"), None]),
                "",
                chance=0.02,
            ),
        ),
    ]
    rng.shuffle(fields)
    status = rng.choice(
        ["Changed"] * 5 + ["Rejected", "Accepted"] * 2 + ["OnHold", None]
    )
    return element("lineItem", *fields, status=rng.spelled(status))


def _generate_document(rng, document_type, order):
    order_number, order_date, gtins = order
    referenced_number = rng.rarely(
        rng.spelled(order_number), None, "other", chance=0.05
    )
    origin = element(
        "originOrder",
        number=referenced_number,
        date=rng.written_date(rng.rarely(order_date, *ORDER_DATES)),
    )
    line_groups = [
        [_generate_line_item(rng, gtins) for _ in range(rng.randrange(4))]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    if document_type == "despatchAdvice":
        line_groups = [
            [line.replace("confirmedQuantity", "despatchedQuantity") for line in lines]
            for lines in line_groups
        ]
    status = rng.choice(
        ["Changed"] * 5 + ["Accepted", "Rejected"] * 3 + [" Accepted", "", None]
    )
    return element(
        document_type,
        rng.rarely(origin, None, origin + element("originOrder", number="second")),
        *(element("lineItems", *lines) for lines in line_groups),
        number=rng.rarely(rng.spelled(f"Doc-{rng.randrange(4)}"), None, ""),
        date=rng.written_date(order_date + timedelta(days=rng.randrange(-1, 4))),
        status=rng.spelled(status),
    )


def _generate_status_report(rng, order_ids):
    def make_status_item():
        fields = {
            "dateTime": rng.event_time(),
            "description": rng.choice(["Получено", " read ", "", None]),
        }
        return element(
            "statusItem",
            *(element(name, text) for name, text in fields.items() if text is not None),
        )

    def make_report_item():
        message_id_xml = element(
            "messageId",
            rng.spelled(
                f"{rng.choice(['out', 'out', 'again'])}-{rng.choice(order_ids)}"
            ),
        )
        return element(
            "reportItem",
            *(make_status_item() for _ in range(rng.randrange(3))),
            rng.rarely(message_id_xml, None),
        )

    return element(
        "statusReport",
        *(make_report_item() for _ in range(rng.choice([0, 1, 2, 2, 3]))),
    )


def _generate_payload(rng, xml):
    valid_payload = make_body_payload(
        rng.rarely(
            xml,
            "﻿" + xml,
            f'<?xml version="1.0" encoding="utf-8"?>\r\n{xml}<!-- end -->',
            chance=0.3,
        )
    )
    line_wrapped_payload = json.dumps(
        {
            "Data": {
                "MessageBody": base64.encodebytes(xml.encode())
                .decode()
                .replace("\n", "\r\n")
            }
        }
    )
    malformed_payloads = [
        *[
            rng.choice(MALFORMED_JSON),
            valid_payload[:-3],
            valid_payload + "}",
            '{"Data":{"MessageBody":null}}',
            '{"data":{}}',
        ],
        *[
            valid_payload.replace('y": "', 'y": "****'),
            valid_payload.replace('y": "', 'y": "    '),
            valid_payload.replace('y": "', 'y": "A'),
        ],
        *[
            make_body_payload(xml.encode() + b"\xff"),
            make_body_payload(xml.encode("utf-16")),
            make_body_payload(b"<a>\xed\xa0\x80</a>"),
        ],
        *[
            make_body_payload(text)
            for text in (
                "",
                xml[:-1],
                xml + "<again/>",
                xml + "junk",
                "<a>&nbsp;</a>",
                "<a>\x01</a>",
            )
        ],
    ]
    return rng.rarely(
        rng.rarely(valid_payload, line_wrapped_payload, chance=0.2),
        *malformed_payloads,
        chance=0.12,
    )


def _generate_message_entry(tables, rng, event_id, orders):
    message_type = rng.choice(["Ordrsp"] * 5 + ["Desadv"] * 2 + ["Stsmsg"] * 2)
    order = rng.choice(list(orders.values()))
    if rng.rarely(message_type, "Stsmsg", chance=0.03) == "Stsmsg":
        xml = _generate_status_report(rng, list(orders))
    else:
        all_document_types = ["orderResponse", "despatchAdvice"]
        document_types = rng.rarely(
            [all_document_types[message_type == "Desadv"]],
            all_document_types,
            all_document_types[:1] * 2,
            all_document_types[1:],
            [],
        )
        xml = make_business_message(
            *(
                _generate_document(rng, document_type, order)
                for document_type in document_types
            ),
            sender=rng.spelled(
                rng.choice(
                    ["0000000000017"] * 4
                    + ["sender-2"] * 3
                    + ["s3", "s4", "s5", "s6", None]
                )
            ),
            recipient=rng.choice(
                ["0000000000024"] * 4 + ["gln-2", "24", "", "  ", None]
            ),
            root=rng.rarely("eDIMessage", "EDIMessage", chance=0.02),
        )
    box_id = rng.choice(BOXES)
    message_id = f"in-{event_id}"
    body = {
        "message_id": message_id,
        "box_id": rng.rarely(box_id, "elsewhere", chance=0.02),
        "payload": _generate_payload(rng, xml),
    }
    tables.rows["bodies"] += [body] * rng.rarely(1, 0, 2, 3)
    if rng.random() < 0.08 and tables.rows["bodies"]:
        existing_body = rng.choice(tables.rows["bodies"])
        box_id = existing_body["box_id"]
        message_id = existing_body["message_id"]
    content = make_inbox_content(
        rng.rarely(message_id, None, message_id.upper(), chance=0.03),
        rng.rarely(rng.spelled(message_type), "Invoic", " Ordrsp", None, chance=0.05),
        rng.rarely(rng.spelled("NativeXml"), None, None, "", "Edifact"),
        rng.rarely(f"circ-{rng.randrange(150)}", None),
    )
    content = rng.rarely(content, None, {"InboxMessageMeta": {}}, chance=0.02)
    return entry(
        event_id,
        rng.spelled("NewInboxMessage"),
        rng.event_time(),
        rng.rarely(box_id, None, chance=0.02),
        content,
    )


def _generate_entry(tables, rng, event_id, orders):
    if rng.random() < 0.7:
        return _generate_message_entry(tables, rng, event_id, orders)
    registry_row = rng.choice(tables.rows["registry"])
    extra_fields = rng.rarely(
        {},
        {"Hops": [[1, 2.5], [], None]},
        {"Timings": [{"Stage": "a"}, {}], "Ok": True},
        chance=0.3,
    )
    event_type = rng.rarely(
        rng.spelled(rng.choice(NOTIFICATION_TYPES)),
        "RecognizeMessage",
        "MessageCheckingOk",
        None,
        chance=0.12,
    )
    content = (
        make_outbox_content(registry_row["message_id"], registry_row["circulation_id"])
        | extra_fields
    )
    return entry(
        event_id,
        event_type,
        rng.event_time(),
        rng.rarely(rng.choice(BOXES), None),
        content,
    )


def _add_send_attempts(tables, rng):
    """Add messages awaiting provider IDs, their notifications, and varied send results across the registry."""
    for index in range(40):
        provider_ids = rng.rarely(
            {},
            {"message_id": f"given-{index}"},
            {"circulation_id": f"circ-{index}"},
            chance=0.3,
        )
        tables.register(
            rng.rarely(f"receipt-{index}", None),
            msg_id=str(index),
            doc_type="tp_Receipts",
            **provider_ids,
        )
        for event_type in rng.choices(
            ["MessageUndelivered"] * 5 + NOTIFICATION_TYPES, k=rng.randrange(4)
        ):
            content = make_outbox_content(f"given-{index}", f"circ-{index}")
            event_id = f"notice-{rng.randrange(300)}"
            tables.event(
                entry(
                    event_id, rng.spelled(event_type), rng.event_time(), content=content
                ),
                rng.random() < 0.5,
            )
    for row in [*tables.rows["registry"], {"msg_id": "unknown"}] * 2:
        message_id = rng.rarely(
            row.get("message_id") or f"given-{row['msg_id']}",
            "other",
            "",
            None,
            chance=0.2,
        )
        circulation_id = rng.rarely(
            row.get("circulation_id") or f"circ-{row['msg_id']}", "other", None
        )
        overrides = rng.rarely(
            {},
            {"http_status": 503},
            {"http_status": None},
            {"payload": '{"MessageId": "'},
            chance=0.4,
        )
        if rng.random() < 0.7:
            tables.attempt(
                row["msg_id"],
                message_id,
                circulation_id,
                box_id=rng.choice([*BOXES, None]),
                **overrides,
            )
    tables.rows["send_results"] += rng.sample(tables.rows["send_results"], 10)


def generate_fuzzed_tables(seed: int) -> Tables:
    rng, tables = _FuzzRandom(seed), Tables()
    _add_master_data(tables, rng)
    order_ids = [f"{rng.choice('oOЯ')}-{index}" for index in range(60)]
    orders = {
        order_id: _add_order(tables, rng, order_id, order_ids) for order_id in order_ids
    }

    for index in range(700):
        event_id = f"ev-{rng.rarely(index, *range(index + 1), chance=0.1)}"
        row = tables.event(
            _generate_entry(tables, rng, f"ev-{index}", orders) | {"EventId": event_id}
        )
        row["is_processed"] = rng.rarely(False, True, True, None, chance=0.15)
    tables.rows["inbox"] += rng.sample(tables.rows["inbox"], 20)

    entry_pool = [
        _generate_entry(tables, rng, f"new-{index}", orders) for index in range(90)
    ]
    for page_seq in range(1000, 1180, 3):
        entries = [
            rng.rarely(
                event,
                event | {"EventId": None},
                event | {"EventId": "ev-1"},
                event | {"PartyId": "again"},
                {},
            )
            for event in rng.choices(entry_pool, k=rng.randrange(6))
        ]
        overrides = rng.rarely(
            {},
            {"LastEventId": None},
            {"LastEventId": "ahead"},
            {"Events": rng.choice(entry_pool)},
            chance=0.3,
        )
        tables.page(page_seq, *entries, box_id=rng.choice(BOXES), **overrides)
    for payload_index, payload in enumerate(MALFORMED_JSON + EDGE_CASE_JSON):
        tables.add(
            "event_pages",
            page_seq=1001 + 9 * payload_index,
            box_id=rng.choice(BOXES),
            payload=payload,
        )
    tables.rows["event_pages"] += rng.sample(tables.rows["event_pages"], 8)
    _add_send_attempts(tables, rng)

    for rows in tables.rows.values():
        rng.shuffle(rows)
    return tables
