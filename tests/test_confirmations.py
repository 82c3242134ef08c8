"""End-to-end tests for order export, provider confirmations, outbox event matching and resends."""

from orderwire import plans, streaming
from orderwire.sources.warehouse import Warehouse
from tests.brute_force import EXPECTED, World
from tests.brute_force.outgoing import group_attempts_by_message
from tests.compare import assert_business_tables, assert_same_rows, collect_rows
from tests.made_up import entry, land_file, make_outbox_content
from tests.stops import stopped_at_commit


def test_exported_order_is_tracked_from_refused_send_to_unanswered_alert(
    spark, tables, tmp_path
):
    tables.order("PO-1", registered=False)
    io_dirs = (
        tables.write(tmp_path / "in", *set(tables.rows) - {"inbox", "send_results"}),
        tmp_path / "out",
    )
    sent_event = tables.event(
        entry(
            "sent",
            "NewOutboxMessage",
            "2024-01-01",
            content=make_outbox_content("theirs", "circ-1"),
        )
    )
    land_file(
        io_dirs[0],
        "inbox",
        0,
        [sent_event, tables.event(entry("two days on", time="2024-01-03"))],
    )
    ((msg_id,),) = collect_rows(plans.export_order_messages(spark, *io_dirs), "msg_id")
    land_file(io_dirs[0], "send_results", 0, [tables.attempt(msg_id, http_status=503)])
    assert collect_rows(
        plans.queue_resends(spark, *io_dirs), "doc_id", "reason", "failures"
    ) == [("PO-1", "REFUSED", 1)]
    assert collect_rows(plans.match_outbox_events(spark, *io_dirs), "doc_id") == [
        (None,)
    ]
    assert collect_rows(streaming.stream_unanswered_alerts(spark, *io_dirs)) == []

    land_file(
        io_dirs[0], "send_results", 1, [tables.attempt(msg_id, "theirs", "circ-1")]
    )
    assert collect_rows(
        plans.record_provider_ids(spark, *io_dirs), "verdict", "attempts"
    ) == [("FILLED", 2)]
    assert collect_rows(plans.queue_resends(spark, *io_dirs)) == []
    for _ in range(2):
        assert collect_rows(plans.match_outbox_events(spark, *io_dirs), "doc_id") == [
            ("PO-1",)
        ]
    assert Warehouse(spark, *io_dirs).read("status_history").count() == 1
    assert collect_rows(
        streaming.stream_unanswered_alerts(spark, *io_dirs), "circulation_id"
    ) == [("circ-1",)]


def test_early_confirmation_is_recorded_once_registry_row_exists(
    spark, tables, tmp_path
):
    tables.order("PO-1", registered=False)
    tables.attempt("PO-1-0-1", "theirs", "circ-1")
    io_dirs = tables.write(tmp_path / "in"), tmp_path / "out"
    assert collect_rows(plans.record_provider_ids(spark, *io_dirs)) == []
    plans.export_order_messages(spark, *io_dirs)
    plans.record_provider_ids(spark, *io_dirs)
    assert collect_rows(
        Warehouse(spark, *io_dirs).read("registry"), "doc_id", "message_id"
    ) == [("PO-1", "theirs")]


def test_reruns_after_failure_do_not_lose_ids_or_duplicate_errors(
    spark, unruly_dir, tmp_path, as_if_large
):
    with stopped_at_commit(1):
        plans.record_provider_ids(spark, unruly_dir, tmp_path)
    world = World(unruly_dir)
    for verdicts in {"UNCONFIRMED", "CONFLICT", "KEPT", "FILLED"}, {
        "UNCONFIRMED",
        "CONFLICT",
        "KEPT",
    }:
        expected = list(EXPECTED["record_provider_ids"](world))
        assert {row[3] for row in expected} == verdicts
        assert_same_rows(
            plans.record_provider_ids(spark, unruly_dir, tmp_path), expected
        )

    warehouse = Warehouse(spark, unruly_dir, tmp_path)
    conflict_ids = {row[0] for row in expected if row[3] == "CONFLICT"}
    assert_business_tables(warehouse, world)
    attempts = [
        attempt
        for msg_attempts in group_attempts_by_message(world).values()
        for attempt in msg_attempts
    ]
    expected_errors = [
        (a.attempt_seq, a.msg_id, 50001)
        for a in attempts
        if not a.confirms or a.msg_id in conflict_ids
    ]
    assert_same_rows(
        collect_rows(warehouse.read("errors"), "attempt_seq", "msg_id", "error_number"),
        expected_errors,
    )
