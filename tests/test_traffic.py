"""Test that runs over large tables minimize shuffling of large columns."""

from hashlib import shake_128

import pyarrow.parquet as pq
import pytest

from orderwire.plans import steps
from orderwire.plans.run import Run
from orderwire.sources.warehouse import Warehouse
from tests.compare import collect_rows
from tests.made_up import (
    make_despatch_advice,
    element,
    make_line_item,
    make_order_response,
)

ORDERS = [f"PO-{index}" for index in range(40)]
FILLER_BYTES = 20_000


def make_filler(order_id):
    """Generate deterministic padding that resists shuffle compression."""
    return shake_128(order_id.encode()).hexdigest(FILLER_BYTES // 2)


@pytest.fixture
def start_run(spark, tables, tmp_path, as_if_large, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for order_id in ORDERS:
        tables.order(order_id)
    return lambda: Run(
        Warehouse(spark, tables.write(tmp_path / "in"), tmp_path / "out"), keep_xml=True
    )


def measure_shuffle_ratio(spark, action):
    """Return the shuffle bytes written by ``action`` divided by the total filler size of all orders."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    action()
    return (get_shuffle_write_bytes() - bytes_before) / (len(ORDERS) * FILLER_BYTES)


def test_lines_of_orders_without_a_receipt_are_shuffled_once(spark, tables, start_run):
    tables.line("PO-0")
    for order_id in ORDERS[1:]:
        tables.line(order_id, identifier_code=make_filler(order_id))
    closing_tag = "</despatchAdvice>"
    tables.message(
        "advice",
        make_despatch_advice("PO-0").replace(
            closing_tag, element("lineItems", make_line_item()) + closing_tag
        ),
        "Desadv",
    )
    run = start_run()
    assert collect_rows(run.outcomes, "outcome") == [("DESPATCHED",)]
    assert (
        measure_shuffle_ratio(spark, lambda: run.store(steps.add_receipt_lines)) < 1.5
    )
    assert collect_rows(run.logged("receipt_lines"), "line_id") == [("PO-0/1",)]


def test_documents_and_tables_use_zstd_compression(tables, start_run, tmp_path):
    tables.line("PO-0")
    tables.message(
        "answer", make_order_response("Accepted", make_line_item(), order="PO-0")
    )
    run = start_run()
    for step in steps.set_order_status, steps.add_outcomes:
        run.store(step)
    patterns = (
        "purchase_orders/**/part-*",
        "outcomes/**/part-*",
        "_runs/*/documents/part-*",
    )
    for pattern in patterns:
        footers = [pq.read_metadata(path) for path in (tmp_path / "out").glob(pattern)]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_lines_of_unchanged_orders_are_shuffled_only_for_date_lookup_and_partitioning(
    spark, tables, start_run
):
    for order_id in ORDERS:
        tables.line(order_id, article=make_filler(order_id))
    tables.message(
        "change", make_order_response("Changed", make_line_item(), order="PO-0")
    )
    run = start_run()
    assert collect_rows(run.outcomes, "outcome") == [("CHANGED",)]
    assert measure_shuffle_ratio(spark, lambda: run.store(steps.edit_lines)) < 2.5
    lines_df = run.warehouse.read("order_lines")
    assert sorted(collect_rows(lines_df, "order_id", "article")) == sorted(
        (name, make_filler(name)) for name in ORDERS
    )
    assert collect_rows(lines_df.filter("volume != 100"), "line_id") == [("PO-0/1",)]


def test_bodies_are_parsed_without_shuffling_when_most_are_needed(
    spark, tables, start_run
):
    for order_id in ORDERS:
        tables.message(
            order_id,
            make_order_response(
                "Accepted",
                make_line_item(comment=make_filler(order_id)),
                order=order_id,
            ),
        )
    tables.rows["bodies"].append(tables.rows["bodies"][0])
    tables.rows["inbox"][-1]["is_processed"] = True
    messages_df = start_run().read_messages(keep_xml=False)
    assert measure_shuffle_ratio(spark, messages_df.collect) < 0.5
    assert sorted(collect_rows(messages_df, "origin_number")) == sorted(
        (order_id,) for order_id in ORDERS[:-1]
    )


def test_finished_and_failed_events_share_one_document_shuffle(
    spark, tables, start_run
):
    for order_id in ORDERS:
        order_number = "unknown" if order_id == "PO-0" else order_id
        tables.message(
            order_id,
            make_order_response(
                "Accepted",
                make_line_item(comment=make_filler(order_id)),
                order=order_number,
            ),
        )
    run = start_run()
    assert run.outcomes.count() == len(ORDERS)
    assert measure_shuffle_ratio(spark, lambda: run.store(steps.flag_events)) < 1.5
    stored_dfs = [
        run.warehouse.read(table).dropna(subset="document_xml")
        for table in ("finished_events", "failed_events")
    ]
    assert [df.count() for df in stored_dfs] == [len(ORDERS) - 1, 1]


def test_events_without_a_document_are_shuffled_once_on_write(spark, tables, start_run):
    for order_id in ORDERS:
        tables.message(
            order_id, make_order_response("Accepted", make_line_item(), order=order_id)
        )
    for row in tables.rows["inbox"][1:]:
        row.update(event_type="MessageDelivered", party_id=make_filler(row["event_id"]))
    run = start_run()
    assert sorted(collect_rows(run.outcomes, "outcome")) == [("ACCEPTED",)] + [
        ("ACK_ONLY",)
    ] * (len(ORDERS) - 1)
    assert measure_shuffle_ratio(spark, lambda: run.store(steps.flag_events)) < 1.5
    stored_rows = collect_rows(
        run.warehouse.read("finished_events"), "is_processed", "document_xml IS NULL"
    )
    assert sorted(stored_rows) == [(True, False)] + [(True, True)] * (len(ORDERS) - 1)
