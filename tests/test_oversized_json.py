"""Test that valid JSON values exceeding common parser limits do not affect results. All values are synthetic."""

import json

import pytest

from orderwire import plans, reports, streaming
from orderwire.sources.warehouse import Warehouse
from tests.compare import collect_rows
from tests.made_up import (
    Tables,
    entry,
    make_inbox_content,
    make_order_response,
    make_body_payload,
)

OVERSIZED_MEMBERS = {
    "long string": '"Extra": "' + "x" * 21_000_000 + '"',
    "deep": '"Extra": ' + "[" * 1100 + "]" * 1100,
    "very deep": '"Extra": ' + '{"a":' * 30_000 + "1" + "}" * 30_000,
    "long number": '"Extra": ' + "7" * 5200,
    "long key": '"' + "k" * 60_000 + '": 1',
    "fine numbers": '"Extra": [0.12345678901234567890123, 1e400, -0, 1.50]',
}


def prepend_json_member(json_text, member):
    return "{" + member + ", " + json_text[1:]


ENTRIES = {
    name: prepend_json_member(
        json.dumps(
            entry(name, "NewInboxMessage", content=make_inbox_content(name, "Ordrsp"))
        ),
        member,
    )
    for name, member in OVERSIZED_MEMBERS.items()
}


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    tables = Tables()
    tables.order("PO-1")
    for page_seq, (name, member) in enumerate(OVERSIZED_MEMBERS.items()):
        payload = f'{{"Events": [{ENTRIES[name]} , {json.dumps(entry(f"after {name}"))}], "LastEventId": "{name}"}}'
        tables.add("event_pages", page_seq=-page_seq, box_id="box-1", payload=payload)
        tables.add(
            "bodies",
            message_id=name,
            box_id="box-1",
            payload=prepend_json_member(
                make_body_payload(make_order_response("Accepted")), member
            ),
        )
    return tables.write(tmp_path_factory.mktemp("oversized"))


@pytest.mark.parametrize("load", [plans.ingest_events, streaming.stream_ingest_events])
def test_ingestion_loads_all_events_and_preserves_raw_json(
    spark, input_dir, tmp_path, load
):
    raw_by_event_id = dict(
        collect_rows(load(spark, input_dir, tmp_path), "event_id", "event_raw")
    )
    assert len(raw_by_event_id) == 2 * len(ENTRIES)
    assert [
        name
        for name, expected_raw in ENTRIES.items()
        if raw_by_event_id[name] != expected_raw
    ] == []
    assert collect_rows(
        Warehouse(spark, input_dir, tmp_path).read("boxes"), "last_event_id"
    ) == [("long string",)]


def test_payloads_pass_validation_and_audit_counts_all_events(spark, input_dir):
    assert collect_rows(plans.validate_payloads(spark, input_dir), "verdict") == [
        ("VALID",)
    ] * 2 * len(ENTRIES)
    audit_rows = collect_rows(
        reports.feed_page_audit(spark, input_dir),
        "failed_pages",
        "empty_pages",
        "distinct_events",
    )
    assert audit_rows == [(0, 0, 2 * len(ENTRIES))]


def test_events_are_routed_and_message_bodies_applied(spark, input_dir):
    assert collect_rows(
        plans.ingest_and_process(spark, input_dir), "applied_events"
    ) == [(len(ENTRIES),)]
