"""Test physical plan properties whose performance impact would not show on small datasets."""

import re

import pytest

from orderwire import plans, reports
from orderwire.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(spark, unruly_dir, capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(job):
        job(spark, unruly_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        plans.supplier_line_changes,
        plans.match_documents_to_orders,
        plans.match_by_catalog,
        reports.order_lifecycle,
        reports.product_fill_rate,
        reports.shelf_life_check,
    ],
)
def test_bodies_are_decoded_and_parsed_once(plan_of, job):
    plan = plan_of(job)
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_large_bodies_are_parsed_before_any_shuffle(plan_of, as_if_large):
    assert (
        "Exchange"
        not in plan_of(reports.line_amount_audit).partition("ArrowEvalPython")[2]
    )


def test_order_lines_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    (scan,) = [
        line
        for line in plan_of(plans.supplier_line_changes).splitlines()
        if "order_lines.parquet" in line
    ]
    assert "EqualTo(identifier_type_id,gtin)" in scan and "item_name" not in scan


def test_no_broadcast_when_auto_broadcast_is_disabled(plan_of, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in plan_of(plans.supplier_line_changes) + plan_of(
        reports.order_line_readiness
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", plan_of(reports.top_shorted_products)
    )


def test_join_with_unwritten_table_is_eliminated(plan_of):
    def get_unarchived_events(spark, input_dir):
        warehouse = Warehouse(spark, input_dir)
        return warehouse.read("inbox").join(
            warehouse.read("inbox_archive"), "event_id", "left_anti"
        )

    assert "Join" not in plan_of(get_unarchived_events)
