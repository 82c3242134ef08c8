"""A stream is woken by whatever may cure a failure, retries only those, and can follow a batch load."""

from concurrent.futures import ThreadPoolExecutor

from orderwire import plans, streaming
from orderwire.sources.warehouse import Warehouse
from orderwire.streaming.applying import MicroBatchRun
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import Tables, entry, land_file, make_line_item, make_order_response
from tests.stops import stopped_at_commit

STREAMED_TABLES = ("inbox", "bodies", "registry", "order_lines", "products")


def test_a_file_alone_wakes_just_the_failures_that_lack_it(
    spark, tables, tmp_path, monkeypatch, as_if_large
):
    for order_id in "PO-1", "PO-3", "PO-4", "PO-2":
        tables.order(order_id)
    tables.line("PO-4", product_id="milk")
    tables.line("PO-3")
    tables.add("products", product_id="milk")
    tables.message("never", make_order_response("Accepted", order="PO-9"))
    tables.message(
        "products", make_order_response("Changed", make_line_item(), order="PO-4")
    )
    tables.message(
        "order_lines", make_order_response("Changed", make_line_item(), order="PO-3")
    )
    tables.message("registry", make_order_response("Accepted", order="PO-2"))
    tables.message("bodies", make_order_response("Accepted"))
    # Each event is named after the table whose last row is held back for it.
    held_back = {table: tables.rows[table].pop() for table in STREAMED_TABLES[1:]}
    folders = (
        tables.write(tmp_path / "in", *set(tables.rows) - set(STREAMED_TABLES)),
        tmp_path / "out",
    )
    for table in STREAMED_TABLES:
        land_file(folders[0], table, 0, tables.rows[table])
    assert (
        collect_rows(streaming.stream_retry_on_arrival(spark, *folders), "outcome")
        == [(None,)] * 5
    )

    tried, decide = [], MicroBatchRun.decide

    def note_and_decide(run):
        tried.extend(collect_rows(run.events, "event_id"))
        return decide(run)

    monkeypatch.setattr(MicroBatchRun, "decide", note_and_decide)
    for run_id, arriving in enumerate(
        [("bodies", "order_lines"), ("registry", "products")], 2
    ):
        tried.clear()
        for table in arriving:
            land_file(folders[0], table, run_id, [held_back[table]])
        events = streaming.stream_retry_on_arrival(spark, *folders)
        assert_same_rows(tried, zip(arriving))
        assert_same_rows(
            collect_rows(events.filter(f"processed_in_run = {run_id}"), "event_id"),
            tried,
        )
    assert collect_rows(plans.route_inbox_events(spark, *folders), "event_id") == [
        ("never",)
    ]

    streaming.stream_retry_on_arrival(spark, *folders)
    assert Warehouse(spark, *folders).commit == 3


def test_only_one_of_the_two_streams_passes_a_changed_order_s_number_to_its_namesake(
    spark, tmp_path
):
    def status_of_namesake(job):
        tables = Tables()
        tables.order("PO-1")
        tables.order("PO-0 hidden namesake", "PO-1")
        tables.message("change", make_order_response("Changed"))
        tables.message("behind it", make_order_response("Accepted"))
        folders = tmp_path / job.__name__ / "in", tmp_path / job.__name__ / "out"
        tables.write(folders[0], *set(tables.rows) - {"registry"})
        for number, rows in enumerate([tables.rows["registry"], []]):
            land_file(folders[0], "registry", number, rows)
            job(spark, *folders)
        return min(
            collect_rows(
                Warehouse(spark, *folders).read("purchase_orders"),
                "order_id",
                "status_code",
            )
        )[1]

    jobs = streaming.stream_process_events, streaming.stream_retry_on_arrival
    with ThreadPoolExecutor() as pool:
        assert list(pool.map(status_of_namesake, jobs)) == [1, 11]


def test_a_loading_stream_and_batch_loads_take_turns_and_repeat_no_event(
    spark, tables, tmp_path
):
    tables.event(entry("given"), is_processed=True)
    tables.rows["boxes"][0]["last_event_id"] = "skipped"
    folders = (
        tables.write(tmp_path / "in", *set(tables.rows) - {"event_pages"}),
        tmp_path / "out",
    )
    expected = ["given"]

    def land_page(number, *first):
        """A page that delivers all earlier events again, and a new one."""
        expected.append(f"new {number}")
        land_file(
            folders[0],
            "event_pages",
            number,
            [tables.page(number, *map(entry, [*first, *expected]))],
        )

    land_file(
        folders[0],
        "event_pages",
        0,
        [tables.add("event_pages", page_seq=0, box_id="box-1", payload="{")],
    )
    land_page(1, "skipped")
    plans.ingest_events(spark, *folders)
    land_page(2)
    streaming.stream_ingest_events(spark, *folders)
    land_page(3)
    with stopped_at_commit(3):
        streaming.stream_ingest_events(spark, *folders)
    assert collect_rows(plans.ingest_events(spark, *folders), "event_id") == [
        ("new 3",)
    ]
    land_page(4)
    plans.ingest_events(spark, *folders)
    land_page(5)
    assert_same_rows(
        collect_rows(streaming.stream_ingest_events(spark, *folders), "event_id"),
        zip(expected),
    )

    warehouse = Warehouse(spark, *folders)
    assert collect_rows(warehouse.read("boxes"), "last_event_id") == [("new 5",)]
    assert warehouse.read("page_quarantine").count() == 1
    assert warehouse.marks["seeded_at"] == {"stream_ingest_events": 4}


def test_a_batch_sets_its_outcomes_aside_densely(
    spark, tables, tmp_path, scratch_codecs
):
    tables.order("PO-1")
    tables.message("answer", make_order_response("Accepted", order="PO-1"))
    orders = streaming.stream_process_events(
        spark, tables.write(tmp_path / "in"), tmp_path / "out"
    )
    assert collect_rows(orders, "order_id", "applied_events") == [("PO-1", 1)]
    assert scratch_codecs("outcome", "processed", "seq") == {"zstd"}
