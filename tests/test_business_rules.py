"""Test the event processing business rules, using one small order per rule and hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal
from functools import cache

import pytest

from orderwire import plans
from orderwire.sources.warehouse import Warehouse
from tests.made_up import (
    Tables,
    make_despatch_advice,
    entry,
    make_inbox_content,
    make_line_item,
    make_status_report,
    make_order_response,
)

STORED_VALUES = ("100", "5", "500", "0.18", "90")
OFFERED_VALUES = ("80", "5.5", "440", "0.18", "79.2")
QUANTITY_CHANGE_NOTE = "Изменено поставщиком:  Кол-во [10.00->8.00]"
QUANTITY_AND_PRICE_CHANGE_NOTE = QUANTITY_CHANGE_NOTE + " Цена [50.00->55.00]"

# order_id: (order line overrides, response line items, expected outcome, expected line values, expected notes).
CHANGE_CASES = {
    "plain change": (
        {},
        [make_line_item()],
        "CHANGED",
        OFFERED_VALUES,
        [QUANTITY_AND_PRICE_CHANGE_NOTE],
    ),
    "rejected line keeps amounts": (
        {},
        [make_line_item("Rejected")],
        "CHANGED",
        ("0", *STORED_VALUES[1:]),
        ["Отвергнута поставщиком"],
    ),
    "accepted line ignores numbers": (
        {},
        [make_line_item("Accepted")],
        "CHANGED",
        STORED_VALUES,
        ["Принята поставщиком"],
    ),
    "no line status": (
        {"comment": "x" * 4001},
        [make_line_item(None)],
        "CHANGED",
        STORED_VALUES,
        ["x" * 4000],
    ),
    "missing price overwrites": (
        {},
        [make_line_item(netPrice=None)],
        "CHANGED",
        ("80", None, *OFFERED_VALUES[2:]),
        [QUANTITY_CHANGE_NOTE],
    ),
    "no vat": (
        {},
        [make_line_item(vATRate="NOT_APPLICABLE")],
        "CHANGED",
        (*OFFERED_VALUES[:3], None, "79.2"),
        [QUANTITY_AND_PRICE_CHANGE_NOTE],
    ),
    "no lines": ({}, [], "CHANGED", STORED_VALUES, []),
    "last repeat wins": (
        {},
        [make_line_item(), make_line_item("Accepted")],
        "CHANGED",
        STORED_VALUES,
        [QUANTITY_AND_PRICE_CHANGE_NOTE, "Принята поставщиком"],
    ),
    "prices compare unrounded": (
        {"unit_id": "three", "volume": 24, "price": "0.3333333333"},
        [make_line_item(netPrice="1")],
        "CHANGED",
        ("24", "0.3333333333", *OFFERED_VALUES[2:]),
        ["Изменено поставщиком:  Цена [1.00->1.00]"],
    ),
    "unknown gtin blocks all": (
        {},
        [make_line_item(), make_line_item(gtin="31")],
        "LINE_NOT_FOUND",
        STORED_VALUES,
        [],
    ),
    "unknown unit": (
        {"unit_id": "lost"},
        [make_line_item("Accepted")],
        "INVALID_LINE",
        STORED_VALUES,
        [],
    ),
    "unknown product": (
        {"product_id": "lost"},
        [make_line_item()],
        "INVALID_LINE",
        STORED_VALUES,
        [],
    ),
    "zero rate": (
        {"unit_id": "zero"},
        [make_line_item()],
        "INVALID_LINE",
        STORED_VALUES,
        [],
    ),
    "unreadable quantity": (
        {},
        [make_line_item(confirmedQuantity="abc")],
        "INVALID_LINE",
        STORED_VALUES,
        [],
    ),
    "overflowing volume": (
        {},
        [make_line_item(confirmedQuantity="9" * 12)],
        "INVALID_LINE",
        STORED_VALUES,
        [],
    ),
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Run ``process_events`` once and return a helper that selects sorted rows by table, columns and filters."""
    tables = Tables()
    base_dir = tmp_path_factory.mktemp("rules")
    for order_id, (line_overrides, line_items, *_) in CHANGE_CASES.items():
        tables.order(order_id)
        tables.line(order_id, **line_overrides)
        tables.message(
            order_id, make_order_response("Changed", *line_items, order=order_id)
        )
    for order_id in "reversed", "shipped", "detached", "reported":
        tables.order(order_id)
    tables.message(
        "later no",
        make_order_response("Rejected", order="reversed"),
        time="2024-01-02T12:00:00Z",
    )
    tables.message(
        "earlier yes",
        make_order_response("ACCEPTED ", order="REVERSED"),
        time="2024-01-02T13:00:00+03:00",
    )
    tables.message("advice", make_despatch_advice("shipped"), "Desadv")
    tables.message("change", make_order_response("Changed", order="detached"))
    tables.message("advice too late", make_despatch_advice("detached"), "Desadv")
    tables.message(
        "report too late", make_status_report("out-detached", "Read"), "Stsmsg"
    )
    tables.message(
        "report", make_status_report("out-reported", "Delivered", "Read"), "Stsmsg"
    )
    tables.message(
        "wrong day",
        make_order_response("Accepted", order="reported", order_date="2024-01-02"),
    )
    tables.message("invoice", "<invoice/>", "Invoic")
    tables.event(entry("untyped", None))
    tables.event(
        entry(
            "edifact",
            "NewInboxMessage",
            content=make_inbox_content("m", "Ordrsp", "Edifact"),
        )
    )
    tables.event(
        entry(
            "no body",
            "NewInboxMessage",
            content=make_inbox_content("m", "Ordrsp", None),
        )
    )
    plans.process_events(spark, tables.write(base_dir / "in"), base_dir / "out")
    read_rows = cache(
        lambda table: Warehouse(spark, base_dir / "in", base_dir / "out")
        .read(table)
        .toArrow()
        .to_pylist()
    )

    def select_rows(table, columns, **filters):
        matching_rows = (
            row
            for row in read_rows(table)
            if all(row[name] == value for name, value in filters.items())
        )
        return sorted(
            tuple(row[name] for name in columns.split()) for row in matching_rows
        )

    return select_rows


@pytest.mark.parametrize("order_id", CHANGE_CASES)
def test_changed_response_is_applied_or_logs_error(stored, order_id):
    _, _, expected_outcome, expected_values, expected_notes = CHANGE_CASES[order_id]
    is_applied = expected_outcome == "CHANGED"
    assert stored("outcomes", "outcome", event_id=order_id) == [(expected_outcome,)]
    assert stored(
        "order_lines", "volume price net_sum vat vat_sum", order_id=order_id
    ) == [tuple(value and Decimal(value) for value in expected_values)]
    assert stored("notes", "line_pos value", order_id=order_id) == list(
        enumerate(expected_notes)
    )
    assert stored("purchase_orders", "status_code", order_id=order_id) == [
        (10 if is_applied else 1,)
    ]
    assert stored("registry", "doc_id doc_id_original", doc_name=order_id) == [
        (None, order_id) if is_applied else (order_id, None)
    ]
    assert stored("inbox", "is_processed", event_id=order_id) == [(is_applied,)]
    assert len(stored("errors", "message", event_id=order_id)) == (
        0 if is_applied else 1
    )
    assert stored("acknowledgements", "state", event_id=order_id) == []


def test_latest_response_by_event_time_sets_status_and_both_are_acknowledged(stored):
    assert stored("purchase_orders", "status_code", order_id="reversed") == [(10,)]
    assert (
        stored("acknowledgements", "state ack_text", order_id="reversed")
        == [("Ok", "Сообщение доставлено")] * 2
    )


def test_despatch_advice_confirms_order_and_creates_receipt(stored):
    assert stored("purchase_orders", "status_code", order_id="shipped") == [(11,)]
    assert stored("receipts", "order_id name receipt_date") == [
        ("shipped", "D-2", datetime(2024, 1, 3))
    ]
    assert stored("receipt_queue", "receipt_id order_id box_id") == stored(
        "receipts", "receipt_id order_id box_id"
    )
    assert stored("status_history", "status_text", doc_id="shipped") == [
        ("Создана приходная накладная ND-2 дата 03.01.2024",)
    ]


def test_documents_do_not_match_order_after_changed_response(stored):
    assert stored("outcomes", "outcome processed", event_id="advice too late") == [
        ("ORDER_NOT_FOUND", False)
    ]
    assert stored("outcomes", "outcome processed", event_id="report too late") == [
        ("STATUS_IGNORED", True)
    ]


def test_only_first_status_report_item_is_recorded(stored):
    assert stored("status_history", "status_text", doc_id="reported") == [
        ("Delivered",)
    ]


@pytest.mark.parametrize(
    ("event_id", "message"),
    [
        ("wrong day", "ORDRSP Не найден документ Nreported от 2024-01-02"),
        ("invoice", 'Неизвестный тип документа "INVOIC"'),
        ("untyped", 'Неизвестный тип сообщения "<null>"'),
        ("edifact", 'Формат сообщения "Edifact" не поддерживается'),
        ("no body", "BAD_BODY"),
    ],
)
def test_failures_are_logged(stored, event_id, message):
    assert stored("errors", "run_id error_number message", event_id=event_id) == [
        (1, 50001, message)
    ]


def test_unknown_document_type_retains_xml_and_logs_raw_event(stored):
    assert stored("inbox", "is_processed document_xml", event_id="invoice") == [
        (False, "<invoice/>")
    ]
    assert stored("errors", "event_raw", event_id="invoice") == stored(
        "inbox", "event_raw", event_id="invoice"
    )
