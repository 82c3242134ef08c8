"""Test that streams produce the same tables regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from orderwire import plans, streaming
from orderwire.plans import upkeep
from orderwire.sources.warehouse import Warehouse
from orderwire.streaming.runner import Stream
from tests.brute_force import EXPECTED, World
from tests.brute_force.run import run
from tests.brute_force.streams import get_successes_by_run, simulate_page_arrivals
from tests.brute_force.world import feed_order
from tests.compare import (
    UNCHECKED_COLUMNS,
    assert_business_tables,
    assert_same_rows,
    collect_rows,
)
from tests.made_up import (
    make_despatch_advice,
    entry,
    make_inbox_content,
    land_file,
    make_outbox_content,
    make_order_response,
    write_rows,
)
from tests.stops import stopped_at_commit
from tests.unruly import generate_fuzzed_tables

STREAMED_TABLES = ("event_pages", "inbox", "bodies")


def write_static_tables(tables, input_dir):
    return tables.write(
        input_dir, *(table for table in tables.rows if table not in STREAMED_TABLES)
    )


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run every stream over three micro-batches, interrupting just before the first commit and just after the second."""
    tables = generate_fuzzed_tables(seed=2)
    base_dir = tmp_path_factory.mktemp("streams")
    input_dir = write_static_tables(tables, base_dir / "in")
    for table in STREAMED_TABLES:
        rows = sorted(
            tables.rows[table], key=lambda row: (row.get("page_seq"), row.get("pos"))
        )
        for batch_index in range(3):
            land_file(
                input_dir,
                table,
                batch_index,
                rows[len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3],
            )

    def run_all_streams():
        with ThreadPoolExecutor(5) as pool:
            futures = {
                job: pool.submit(
                    getattr(streaming, job),
                    spark,
                    input_dir,
                    base_dir / job,
                    files_per_batch=1,
                )
                for job in streaming.__all__
            }
        return {job: future.result() for job, future in futures.items()}

    with stopped_at_commit(1):
        run_all_streams()
    with stopped_at_commit(2, published=True):
        run_all_streams()
    return {
        job: (result_df, Warehouse(spark, input_dir, base_dir / job))
        for job, result_df in run_all_streams().items()
    }


@pytest.mark.parametrize("job", streaming.__all__)
def test_stream_matches_reference_across_batches_and_restarts(interrupted, job):
    result_df, warehouse = interrupted[job]
    assert warehouse.commit == 3
    world = World(warehouse.input_dir)
    if job == "stream_retry_on_arrival":
        page_seqs = sorted(row.page_seq for row in world.inbox)
        expected = get_successes_by_run(
            world,
            simulate_page_arrivals(
                world, [page_seqs[len(page_seqs) * n // 3 - 1] for n in (1, 2, 3)]
            ),
        )
    else:
        expected = EXPECTED[job](world)
    assert_same_rows(result_df.drop(*UNCHECKED_COLUMNS.get(job, [])), expected)


def test_processing_stream_matches_single_run_in_arrival_order(interrupted):
    _, warehouse = interrupted["stream_process_events"]
    world = World(warehouse.input_dir)
    results = run(world, feed_order)
    assert_business_tables(warehouse, world)
    failed_ids = [
        (result.event.event_id,) for result in results if not result.processed
    ]
    pending_df = plans.route_inbox_events(
        warehouse.spark, warehouse.input_dir, warehouse.output_dir
    )
    assert_same_rows(collect_rows(pending_df, "event_id"), failed_ids)
    documents = set(
        collect_rows(
            warehouse.read("inbox").filter("document_xml IS NOT NULL"),
            "event_id",
            "document_xml",
        )
    )
    assert documents == {
        (result.event.event_id, result.xml) for result in results if result.xml
    }
    despatched_ids = [
        (result.event.event_id,) for result in results if result.outcome == "DESPATCHED"
    ]
    assert_same_rows(
        collect_rows(warehouse.read("receipts"), "event_id"), despatched_ids
    )


def test_ingestion_stream_stores_offsets_and_quarantines_invalid_pages(interrupted):
    _, warehouse = interrupted["stream_ingest_events"]
    world = World(warehouse.input_dir)
    offsets = [
        (box_id, offset)
        for box_id, _, offset, _, _ in EXPECTED["advance_mailbox_offsets"](world)
    ]
    assert_same_rows(
        collect_rows(warehouse.read("boxes"), "box_id", "last_event_id"), offsets
    )
    invalid_page_ids = {
        (str(page.page_seq),)
        for page in world.pages
        if page.content is None and page.box_id != "stray"
    }
    assert (
        set(collect_rows(warehouse.read("page_quarantine"), "record_id"))
        == invalid_page_ids
    )
    assert set(collect_rows(warehouse.read("inbox"), "is_processed")) == {(False,)}


def test_event_after_change_waits_for_reexport_and_ignores_order_with_same_number(
    spark, tables, tmp_path, as_if_large
):
    tables.order("PO-1")
    tables.order("PO-0 hidden namesake", "PO-1")
    events = [
        tables.message("change", make_order_response("Changed")),
        tables.message("advice", make_despatch_advice(), "Desadv"),
        tables.event(entry("any notice")),
    ]
    dirs = write_static_tables(tables, tmp_path / "in"), tmp_path / "out"
    tables.write(dirs[0], "bodies")

    def process_and_get_statuses(event_index):
        land_file(dirs[0], "inbox", event_index, [events[event_index]])
        return [
            code
            for _, code in sorted(
                collect_rows(
                    streaming.stream_process_events(spark, *dirs),
                    "order_id",
                    "status_code",
                )
            )
        ]

    assert process_and_get_statuses(0) == process_and_get_statuses(1) == [1, 10]
    plans.export_order_messages(spark, *dirs)
    assert process_and_get_statuses(2) == [1, 11]


def test_late_arriving_response_with_event_time_within_deadline_retracts_alert(
    spark, tables, tmp_path, as_if_large
):
    tables.register("PO-1", circulation_id="circ-1")
    sent_event = tables.event(
        entry(
            "sent", "NewOutboxMessage", "2024-01-01", content=make_outbox_content("m")
        )
    )
    post_deadline_event = tables.event(entry("two days on", time="2024-01-03"))
    response_event = tables.event(
        entry(
            "answer",
            "NewInboxMessage",
            "2024-01-02",
            content=make_inbox_content("in", "Ordrsp"),
        )
    )
    dirs = write_static_tables(tables, tmp_path / "in"), tmp_path / "out"

    land_file(dirs[0], "inbox", 0, [sent_event, post_deadline_event])
    alerts = collect_rows(streaming.stream_unanswered_alerts(spark, *dirs))
    assert alerts == [("circ-1", datetime(2024, 1, 1, tzinfo=UTC), None, "UNANSWERED")]
    land_file(dirs[0], "inbox", 1, [response_event])
    assert collect_rows(streaming.stream_unanswered_alerts(spark, *dirs)) == []


def test_micro_batch_is_retried_on_commit_conflict(spark, unruly_dir, tmp_path):
    stream = Stream("test", Warehouse(spark, unruly_dir, tmp_path))
    observed_commits = []

    def process_batch(transaction, batch_df):
        observed_commits.append(stream.warehouse.commit)
        transaction.append("feed_positions", batch_df)
        if len(observed_commits) == 1:
            with Warehouse(spark, unruly_dir, tmp_path).transaction("another job"):
                pass

    stream.run(stream.read("event_pages"), process_batch)
    assert observed_commits == [0, 1]
    assert (
        stream.warehouse.read("feed_positions").count()
        == stream.warehouse.read("event_pages").count()
    )


def test_batch_run_after_stream_does_not_reapply_events(spark, interrupted):
    _, warehouse = interrupted["stream_process_events"]
    applied_ids = set(
        collect_rows(warehouse.read("outcomes").filter("processed"), "event_id")
    )
    retried_ids = set(
        collect_rows(
            plans.process_events(spark, warehouse.input_dir, warehouse.output_dir),
            "event_id",
        )
    )
    assert applied_ids and retried_ids and not applied_ids & retried_ids


def test_processing_stream_consumes_ingestion_stream_output(spark, interrupted):
    (_, ingest_warehouse), (expected_df, combined_warehouse) = (
        interrupted["stream_ingest_events"],
        interrupted["stream_ingest_and_process"],
    )
    assert_same_rows(
        streaming.stream_process_events(
            spark, ingest_warehouse.input_dir, ingest_warehouse.output_dir
        ),
        expected_df,
    )
    assert_same_rows(
        Warehouse(spark, ingest_warehouse.input_dir, ingest_warehouse.output_dir).read(
            "inbox"
        ),
        combined_warehouse.read("inbox"),
    )
    tiers_df = plans.compact_inbox(
        spark, ingest_warehouse.input_dir, ingest_warehouse.output_dir
    )
    assert ("archive",) in collect_rows(tiers_df, "tier")


def test_stream_resumes_after_batch_run_and_compaction(spark, tables, tmp_path):
    tables.order("PO-1")
    archived_event = tables.message(
        "archived", make_order_response("Accepted"), time="2023-01-01"
    )
    processed_event = tables.message("flagged", make_order_response("Accepted"))
    new_event = tables.message("new", make_order_response("Accepted"))
    dirs = write_static_tables(tables, tmp_path / "in"), tmp_path / "out"
    tables.write(dirs[0], "bodies")
    failed_event = tables.message("no body yet", make_order_response("Rejected"))
    land_file(
        dirs[0],
        "inbox",
        0,
        [archived_event, processed_event | {"page_seq": 9}, failed_event],
    )
    plans.process_events(spark, *dirs)
    plans.compact_inbox(spark, *dirs)

    tables.write(dirs[0], "bodies")
    land_file(dirs[0], "inbox", 1, [archived_event, processed_event, new_event])
    order_states_df = streaming.stream_process_events(spark, *dirs)
    assert collect_rows(order_states_df, "last_event_id", "applied_events") == [
        ("no body yet", 4)
    ]


def test_newly_registered_mailbox_is_backfilled_from_earlier_pages(
    spark, tables, tmp_path
):
    dirs = write_static_tables(tables, tmp_path / "in"), tmp_path / "out"

    def ingest_and_collect():
        return sorted(
            collect_rows(
                streaming.stream_ingest_events(spark, *dirs), "event_id", "page_seq"
            )
        )

    land_file(
        dirs[0],
        "event_pages",
        0,
        [tables.page(1, entry("shared"), entry("waiting"), box_id="later")],
    )
    assert ingest_and_collect() == []
    land_file(dirs[0], "event_pages", 1, [tables.page(2, entry("shared"))])
    assert ingest_and_collect() == [("shared", 2)]
    tables.rows["boxes"] = [{"box_id": "later"}]
    upkeep.merge_into_table(
        spark, *dirs, table="boxes", changes_dir=tables.write(tmp_path / "new", "boxes")
    )
    assert ingest_and_collect() == [("shared", 2), ("waiting", 1)]
    assert Warehouse(spark, *dirs).read("unlisted_entries").isEmpty()


def test_failed_event_is_parsed_and_logged_once_and_succeeds_when_dependency_arrives(
    spark, tables, tmp_path
):
    tables.order("PO-1")
    tables.order("PO-2", registered=False)
    events = [
        tables.message("no body yet", make_order_response("Rejected")),
        tables.message("no order yet", make_order_response("Accepted", order="PO-2")),
        tables.event(entry("no handler", "MessageCheckingOk")),
    ]
    dirs = write_static_tables(tables, tmp_path / "in"), tmp_path / "out"
    # The second batch redelivers all events, but the body parsed by the first batch is no longer in the input.
    for batch_index, body in enumerate(reversed(tables.rows["bodies"])):
        write_rows(f"{dirs[0]}/bodies.parquet", "bodies", [body])
        land_file(dirs[0], "inbox", batch_index, events)
        streaming.stream_process_events(spark, *dirs)
    plans.export_order_messages(spark, *dirs)
    order_states = collect_rows(
        streaming.stream_process_events(spark, *dirs),
        "order_id",
        "status_code",
        "applied_events",
    )
    assert sorted(order_states) == [("PO-1", 10, 1), ("PO-2", 11, 1)]
    assert collect_rows(Warehouse(spark, *dirs).read("errors"), "run_id") == [(1,)] * 3
    assert len(list(dirs[1].glob("errors/*"))) == 1 and not list(
        dirs[1].glob("notes/*")
    )
