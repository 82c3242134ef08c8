"""Test batch run outputs and their consistency across interruptions, reruns and individual steps."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from orderwire import plans
from orderwire.sources.warehouse import Warehouse
from tests.brute_force import EXPECTED, World
from tests.brute_force import run as brute_force
from tests.brute_force.batch import build_expected_notes, build_expected_receipt_lines
from tests.compare import assert_business_tables, assert_same_rows, collect_rows
from tests.made_up import make_despatch_advice, make_line_item, make_order_response
from tests.stops import stopped_at_commit

OUTPUT_TABLES = """purchase_orders order_lines registry inbox outcomes notes status_history receipts receipt_queue
    receipt_lines acknowledgements errors""".split()


@pytest.fixture(scope="module")
def after_one_run(spark, unruly_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("one-run")
    plans.process_events(spark, unruly_dir, output_dir)
    return Warehouse(spark, unruly_dir, output_dir)


def assert_same_tables(actual, expected):
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda table: assert_same_rows(
                    actual.read(table), expected.read(table)
                ),
                OUTPUT_TABLES,
            )
        )


def test_batch_run_matches_sequential_reference(after_one_run, unruly_dir):
    world = World(unruly_dir)
    brute_force.run(world)
    assert_business_tables(after_one_run, world)
    for table, job, columns in [
        ("errors", "write_error_log", "event_id line_pos outcome error_number message"),
        (
            "acknowledgements",
            "queue_acknowledgements",
            "event_id box_id outcome state ack_text",
        ),
        (
            "receipts",
            "create_goods_receipts",
            "event_id order_id name receipt_date box_id",
        ),
    ]:
        assert_same_rows(
            collect_rows(after_one_run.read(table), *columns.split()),
            EXPECTED[job](World(unruly_dir)),
        )


def test_large_tables_stay_consistent_after_restart_and_retry(
    spark, unruly_dir, after_one_run, tmp_path, as_if_large
):
    with stopped_at_commit(1):
        plans.process_events(spark, unruly_dir, tmp_path)
    plans.process_events(spark, unruly_dir, tmp_path)
    assert_same_tables(Warehouse(spark, unruly_dir, tmp_path), after_one_run)

    world = World(unruly_dir)
    brute_force.run(world)
    assert_same_rows(
        plans.process_events(spark, unruly_dir, tmp_path),
        EXPECTED["process_events"](world),
    )
    assert_business_tables(Warehouse(spark, unruly_dir, tmp_path), world)


def test_steps_are_idempotent_and_order_independent(
    spark, unruly_dir, after_one_run, tmp_path
):
    steps = [
        plans.detach_registry,
        plans.apply_line_changes,
        plans.write_change_notes,
        plans.create_goods_receipts,
        plans.queue_acknowledgements,
        plans.document_status_history,
        plans.write_error_log,
    ]
    for step in [*steps, *steps, plans.mark_processed]:
        step(spark, unruly_dir, tmp_path)
    warehouse = Warehouse(spark, unruly_dir, tmp_path)
    assert warehouse.commit == len(steps) + 1
    assert_same_tables(warehouse, after_one_run)


def test_body_arriving_between_steps_is_deferred_to_next_run(spark, tables, tmp_path):
    tables.order("PO-1")
    tables.message("advice", make_despatch_advice(), "Desadv")
    body = tables.rows["bodies"].pop()
    dirs = tables.write(tmp_path / "in"), tmp_path / "out"
    assert plans.create_goods_receipts(spark, *dirs).count() == 0

    tables.add("bodies", **body)
    tables.write(dirs[0], "bodies")
    assert collect_rows(plans.mark_processed(spark, *dirs), "is_processed") == [
        (False,)
    ]
    assert plans.create_goods_receipts(spark, *dirs).count() == 1


def test_failures_are_logged_each_run_and_successful_retry_overwrites_newer_state(
    spark, tables, tmp_path
):
    tables.order("PO-1")
    tables.register("PO-1", "PO-1/2", datetime(2024, 3, 1), msg_id="sent again")
    tables.message(
        "old no",
        make_order_response("Rejected", order="PO-1/2", order_date="2024-03-01"),
        time="2024-01-01",
    )
    tables.message("new yes", make_order_response("Accepted"))
    tables.message("hopeless", make_order_response("Accepted", order="PO-9"))
    dirs = tables.write(tmp_path / "in"), tmp_path / "out"
    assert_same_rows(
        plans.retry_pending_events(spark, *dirs),
        [
            ("old no", "ORDER_NOT_FOUND", "REJECTED", "PO-1", True, 2),
            ("new yes", "ACCEPTED", None, "PO-1", True, 1),
            ("hopeless", "ORDER_NOT_FOUND", "ORDER_NOT_FOUND", None, False, 2),
        ],
    )
    warehouse = Warehouse(spark, *dirs)
    assert collect_rows(warehouse.read("purchase_orders"), "status_code") == [(10,)]
    logged_errors = collect_rows(warehouse.read("errors"), "run_id", "event_id")
    assert sorted(logged_errors) == [(1, "hopeless"), (1, "old no"), (2, "hopeless")]


def test_revision_supersedes_order_and_preserves_original_lines(
    spark, tables, tmp_path
):
    tables.order("PO-1", store_id="store-1")
    tables.line("PO-1", item_name="Tea")
    tables.line("PO-1", "left out", identifier_code="other")
    tables.message("change", make_order_response("Changed", make_line_item()))
    dirs = tables.write(tmp_path / "in"), tmp_path / "out"
    plans.revise_order_lines(spark, *dirs)
    with pytest.raises(RuntimeError, match="rules out"):
        plans.apply_line_changes(spark, *dirs)
    with pytest.raises(RuntimeError, match="partly stored"):
        plans.drain_backlog_with_reexport(spark, *dirs)
    plans.process_events(
        spark,
        *dirs,
        revise_as_of=datetime(2024, 5, 1, 8),
        accept_changes=False,
        audit=True,
    )

    read_table = Warehouse(spark, *dirs).read
    ((revised_order_id,),) = collect_rows(
        read_table("purchase_orders").filter("name = 'PO-1'"), "order_id"
    )
    assert_same_rows(
        collect_rows(
            read_table("purchase_orders"),
            "order_id",
            "name",
            "status_code",
            "store_id",
            "previous_order_id",
        ),
        [
            ("PO-1", "PO-1_20240501080000", 10, "store-1", None),
            (revised_order_id, "PO-1", 10, "store-1", "PO-1"),
        ],
    )
    assert_same_rows(
        collect_rows(read_table("order_lines"), "order_id", "item_name", "volume"),
        [("PO-1", "Tea", 100), ("PO-1", None, 100), (revised_order_id, "Tea", 80)],
    )
    assert collect_rows(read_table("registry"), "doc_id", "doc_name") == [
        ("PO-1", "PO-1_20240501080000")
    ]
    history = collect_rows(read_table("status_history"), "doc_id", "status_text")
    assert (
        revised_order_id,
        "Создана на основе заявки N PO-1_20240501080000",
    ) in history
    assert collect_rows(read_table("acknowledgements"), "state") == [("Fail",)]
    assert collect_rows(read_table("audit_log"), "log_xml") == [
        (make_order_response("Changed", make_line_item()),)
    ]


def test_interrupted_backlog_drain_resumes_and_matches_sequential_runs(
    spark, unruly_dir, tmp_path
):
    with stopped_at_commit(1, published=True):
        plans.drain_backlog_with_reexport(spark, unruly_dir, tmp_path)
    assert Warehouse(spark, unruly_dir, tmp_path).marks["finished_runs"] == 1
    result_df = plans.drain_backlog_with_reexport(spark, unruly_dir, tmp_path)
    assert_same_rows(
        result_df, EXPECTED["drain_backlog_with_reexport"](World(unruly_dir))
    )

    world = World(unruly_dir)
    warehouse = Warehouse(spark, unruly_dir, tmp_path)
    runs = brute_force.run_until_idle(world)
    assert len(runs) > 3
    assert_business_tables(warehouse, world)
    expected_notes = [
        note for results in runs for note in build_expected_notes(world, results)
    ]
    assert_same_rows(warehouse.read("notes").drop("run_id", "note_id"), expected_notes)
    expected_lines = [
        (line[0], line[1], *line[6:])
        for results in runs
        for line in build_expected_receipt_lines(world, results)
    ]
    columns = "event_id line_id volume price confirmed_quantity despatched_quantity verdict".split()
    assert_same_rows(
        collect_rows(warehouse.read("receipt_lines"), *columns), expected_lines
    )

    plans.drain_backlog_with_reexport(
        spark, unruly_dir, tmp_path / "at once", runs_per_commit=len(runs)
    )
    assert_same_tables(warehouse, Warehouse(spark, unruly_dir, tmp_path / "at once"))


def test_long_backlog_applies_changes_cumulatively(spark, tables, tmp_path):
    tables.order("PO-1")
    tables.line("PO-1")
    for index in range(200):
        item = make_line_item(
            ["Changed", "Accepted", "Rejected"][index % 3],
            netPrice=str(index) if index % 4 else None,
        )
        tables.message(f"change-{index}", make_order_response("Changed", item))
    dirs = tables.write(tmp_path / "in"), tmp_path / "out"
    result_df = plans.drain_backlog_with_reexport(spark, *dirs)
    assert_same_rows(
        result_df,
        [(f"change-{index}", index + 1, "CHANGED", "PO-1") for index in range(200)],
    )

    world = World(dirs[0])
    warehouse = Warehouse(spark, *dirs)
    expected_notes = [
        note
        for results in brute_force.run_until_idle(world)
        for note in build_expected_notes(world, results)
    ]
    assert warehouse.commit == 2
    assert_business_tables(warehouse, world)
    assert_same_rows(warehouse.read("notes").drop("run_id", "note_id"), expected_notes)
