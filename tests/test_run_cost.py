"""Test that, after the initial load, the cost of a run scales with pending events rather than history size."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from hashlib import shake_128

import pyarrow.parquet as pq
import pytest

from orderwire import plans, streaming
from orderwire.plans import upkeep
from orderwire.sources.warehouse import Warehouse
from tests.compare import collect_rows
from tests.made_up import (
    Tables,
    make_despatch_advice,
    land_file,
    make_line_item,
    make_order_response,
)

SHORT, LONG = 300, 9000
GROWING_TABLES = ("inbox", "bodies", "registry", "purchase_orders", "order_lines")


def prepare_folders(spark, base_dir, history_size):
    """Run the initial load and return the input and output directories.

    The input has ``history_size`` finished orders from earlier days, two open orders and one failing event.
    """
    tables = Tables()
    for i in range(history_size):
        # Use a synthetic comment that compresses poorly to keep file sizes realistic.
        old_order_id = f"old-{i}"
        comment = shake_128(b"%d" % i).hexdigest(200)
        tables.order(old_order_id, date=datetime(2023, 12, 1 + i % 3))
        tables.line(old_order_id, comment=comment)
        tables.message(
            old_order_id,
            make_order_response(
                "Accepted", make_line_item(comment=comment), order=old_order_id
            ),
        )["is_processed"] = True
    for order_id in "PO-1", "PO-2":
        tables.order(order_id)
        tables.line(order_id)
    tables.message("stray", make_order_response("Accepted", order="unknown"))
    for table in GROWING_TABLES:
        land_file(base_dir / "in", table, 0, tables.rows[table])
    io_dirs = (
        tables.write(base_dir / "in", *set(tables.rows) - set(GROWING_TABLES)),
        base_dir / "out",
    )
    plans.process_events(spark, *io_dirs)
    return io_dirs


def land_responses(input_dir, batch_id):
    tables, order_id = Tables(), f"PO-{batch_id}"
    tables.message(f"advice {batch_id}", make_despatch_advice(order_id), "Desadv")[
        "page_seq"
    ] = (LONG + batch_id)
    tables.message(
        f"change {batch_id}",
        make_order_response("Changed", make_line_item(), order=order_id),
    )["page_seq"] = (
        LONG + batch_id
    )
    for table in "inbox", "bodies":
        land_file(input_dir, table, batch_id, tables.rows[table])


def measure_job_cost(spark, job, io_dirs):
    """Run ``job`` and return its input bytes, shuffle bytes and number of rows written to tables and indexes."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_cumulative_metrics():
        spark_context.listenerBus().waitUntilEmpty()
        summary = spark_context.statusStore().executorSummary("driver")
        rows_written = sum(
            pq.read_metadata(file).num_rows for file in io_dirs[1].rglob("*.parquet")
        )
        return Counter(
            read=summary.totalInputBytes(),
            shuffled=summary.totalShuffleWrite(),
            written=rows_written,
        )

    metrics_before = get_cumulative_metrics()
    job(spark, *io_dirs)
    return get_cumulative_metrics() - metrics_before


def test_run_cost_is_stable_with_30x_history_after_table_rewrite(
    spark, tmp_path, as_if_large, settings
):
    with ThreadPoolExecutor() as pool:
        dir_pairs = list(
            pool.map(
                lambda size: prepare_folders(spark, tmp_path / str(size), size),
                [SHORT, LONG],
            )
        )
    for table in "purchase_orders", "order_lines", "registry":
        upkeep.rewrite_table(spark, *dir_pairs[1], table=table)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_bytes = sum(
        file.stat().st_size for file in (tmp_path / str(LONG) / "in").rglob("part-*")
    )

    for batch_id, job in enumerate(
        [plans.process_events, streaming.stream_process_events], 1
    ):
        for io_dirs in dir_pairs:
            land_responses(io_dirs[0], batch_id)
        short_cost, long_cost = (
            measure_job_cost(spark, job, io_dirs) for io_dirs in dir_pairs
        )
        assert 0 < long_cost["written"] == short_cost["written"] < SHORT
        assert long_cost["shuffled"] == pytest.approx(short_cost["shuffled"], rel=0.2)
        # Only the indexes of the historical data are read, at a few bytes per key.
        assert long_cost["read"] - short_cost["read"] < history_bytes / 5

    warehouse = Warehouse(spark, *dir_pairs[1])
    changed_df = warehouse.read("order_lines").filter("volume != 100")
    assert sorted(collect_rows(changed_df, "line_id")) == [("PO-1/1",), ("PO-2/1",)]
    assert [warehouse.read(table).count() for table in GROWING_TABLES[2:]] == [
        LONG + 2
    ] * 3
