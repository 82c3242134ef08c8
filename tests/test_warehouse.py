from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orderwire.operators.keyed import semi_join
from orderwire.sources.scratch import (
    iterate_until_converged,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from orderwire.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import write_rows
from tests.stops import stopped_at_commit


@pytest.fixture
def reopen(spark, tables, tmp_path):
    tables.order("PO-1")
    tables.order("PO-2")
    tables.write(tmp_path / "in")
    return lambda: Warehouse(spark, tmp_path / "in", tmp_path / "out")


def order(spark, order_id, status_code):
    return spark.range(1).selectExpr(
        f"{status_code} AS status_code", f"'{order_id}' AS order_id"
    )


def read_order_statuses(warehouse):
    return sorted(
        collect_rows(warehouse.read("purchase_orders"), "order_id", "status_code")
    )


def test_interruption_before_manifest_write_leaves_tables_unchanged(spark, reopen):
    with stopped_at_commit(1), reopen().transaction("test") as transaction:
        transaction.replace("purchase_orders", order(spark, "PO-3", 10))
    assert read_order_statuses(reopen()) == [("PO-1", 1), ("PO-2", 1)]

    with reopen().transaction("test") as transaction:
        transaction.append("purchase_orders", order(spark, "PO-3", 10))
    assert read_order_statuses(reopen()) == [("PO-1", 1), ("PO-2", 1), ("PO-3", 10)]
    assert read_order_statuses(reopen().at(0)) == [("PO-1", 1), ("PO-2", 1)]


def test_failed_write_aborts_transaction(spark, reopen):
    with pytest.raises(Exception, match="broken"), reopen().transaction(
        "test"
    ) as transaction:
        transaction.replace("purchase_orders", order(spark, "PO-3", 10))
        transaction.append(
            "boxes",
            spark.range(1).selectExpr(
                "CAST(raise_error('broken') AS STRING) AS box_id"
            ),
        )
    assert reopen().commit == 0


def test_conflicting_concurrent_write_is_rejected(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.save("purchase_orders", order(spark, "first", 1))
    with pytest.raises(FileExistsError):
        second_writer.save("purchase_orders", order(spark, "second", 1))
    assert read_order_statuses(reopen()) == [("first", 1)]


def test_large_table_upsert_rewrites_only_affected_partitions_and_reads_without_shuffle(
    spark, tmp_path, as_if_large, capsys
):
    dirs = tmp_path / "it's 100% in", tmp_path / "out put"
    for day in 1, 2, 3:
        rows = [
            {
                "order_id": f"PO-{day}{suffix}",
                "status_code": 1,
                "order_date": datetime(2024, 1, day),
            }
            for suffix in "ab"
        ]
        write_rows(
            dirs[0] / f"purchase_orders.parquet/{day}.parquet", "purchase_orders", rows
        )
    expected = dict(read_order_statuses(Warehouse(spark, *dirs)))
    # The first upsert rewrites the whole input. Later ones update within a date partition, move an order to another, and insert one.
    changes = [
        ("PO-1a", 1, 6),
        ("PO-1b", 1, 2),
        ("PO-2a", 1, 2),
        ("PO-2a", 1, 4),
        ("new", 3, 1),
    ]
    for status_code, (order_id, day, rows_written) in enumerate(changes, 10):
        with Warehouse(spark, *dirs).transaction("test") as transaction:
            updates_df = order(spark, order_id, status_code).selectExpr(
                "*", f"TIMESTAMP_NTZ '2024-01-0{day}' order_date"
            )
            transaction.upsert("purchase_orders", updates_df)
        expected[order_id] = status_code
        assert transaction.written("purchase_orders").count() == rows_written
        assert read_order_statuses(Warehouse(spark, *dirs)) == sorted(expected.items())
    Warehouse(spark, *dirs).read("purchase_orders").explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_bucketed_table_with_multiple_commits_is_not_shuffled_in_join(
    spark, reopen, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "37",
        }
    )
    for start_id in 0, 500:
        with reopen().transaction("test") as transaction:
            transaction.append(
                "finished_ids",
                spark.range(start_id, start_id + 500).selectExpr(
                    "string(id) AS event_id"
                ),
            )
    keys_df = spark.range(0, 2000, 250).selectExpr("string(id) AS event_id")
    matched_df = semi_join(reopen().read("finished_ids"), keys_df, ["event_id"])
    matched_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Bucketed: true")[0]
    assert_same_rows(matched_df, [("0",), ("250",), ("500",), ("750",)])


def test_upserts_apply_in_order_and_match_null_keys(spark, reopen):
    with reopen().transaction("test") as transaction:
        for updates in [("PO-1", 10), (None, 10), ("PO-3", 10)], [
            ("PO-1", 11),
            (None, 11),
        ]:
            transaction.upsert(
                "purchase_orders",
                spark.createDataFrame(updates, "order_id STRING, status_code INT"),
            )
    stored_rows = collect_rows(
        reopen().read("purchase_orders"), "order_id", "status_code"
    )
    assert_same_rows(stored_rows, [("PO-1", 11), ("PO-2", 1), ("PO-3", 10), (None, 11)])


def test_empty_append_leaves_no_data_directory(spark, reopen, tmp_path):
    warehouse = reopen()
    with warehouse.transaction("test") as transaction:
        for table in "errors", "inbox", "inbox_archive", "response_lines":
            transaction.append(table, warehouse.empty(table))
    assert [path.parent.name for path in (tmp_path / "out").glob("*/0*")] == [
        "_commits"
    ]
    assert transaction.written("errors").count() == reopen().read("errors").count() == 0


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_reads_event_pages_from_other_file_formats(
    spark, unruly_dir, tmp_path, file_format
):
    pages_df = Warehouse(spark, unruly_dir).read("event_pages")
    pages_df.write.save(f"{tmp_path}/event_pages.{file_format}", file_format)
    assert_same_rows(Warehouse(spark, tmp_path).read("event_pages"), pages_df)


def test_missing_tables_and_ambiguous_settings_raise_errors(spark, tables, tmp_path):
    tables.add("edi_settings", gtin_type_id="another")
    warehouse = Warehouse(spark, tables.write(tmp_path, "edi_settings"))
    with pytest.raises(FileNotFoundError, match="registry"):
        warehouse.read("registry")
    with pytest.raises(ValueError, match="exactly one row"):
        _ = warehouse.settings


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_dir = Path(
            urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        ).parent
        assert scratch_dir.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert not scratch_dir.exists() and outer_df.count() == 3


def test_small_result_is_materialized_in_few_files_without_aqe_coalescing(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    materialized_df = materialize(
        spark.range(1000).selectExpr("id % 500 AS key").distinct()
    )
    assert len(materialized_df.inputFiles()) == 2 and materialized_df.count() == 500


def test_iterate_until_converged_deletes_intermediate_files(spark):
    intermediate_files = []

    def decrement_ids(df):
        intermediate_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
        return df.selectExpr("id - 1 AS id")

    assert collect_rows(
        iterate_until_converged(spark.range(3, 4), decrement_ids, "id > 0")
    ) == [(0,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "scratch"
        )
