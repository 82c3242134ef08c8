"""Jobs that each write one output of the current run, for schedulers that use one task per table.

The jobs are idempotent and can run in any order: they all read the snapshot taken at the start of the run, and
skip steps that are already committed. ``mark_processed`` or ``process_events`` commits the rest and ends the run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderwire import texts
from orderwire.functions.codes import quote
from orderwire.operators import effects, revisions
from orderwire.operators.reconcile import LINE_VALUE_COLUMNS
from orderwire.plans import steps
from orderwire.plans.run import Run
from orderwire.sources.warehouse import Warehouse
from orderwire.vocabulary import ERROR_NUMBER, MESSAGE_FORMAT


def apply_order_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Update order statuses from responses and advices; return each order's old and new status and the cause."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.set_order_status)
    return effects.apply_order_status(
        run.start.read("purchase_orders"), run.outcomes
    ).selectExpr(
        "order_id", "previous_status_code", "status_code", "event_id", "outcome"
    )


def apply_line_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Merge changed quantities, prices and VAT into the order lines; return the resulting values of all lines."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.edit_lines)
    lines = effects.apply_line_changes(run.start.read("order_lines"), run.line_changes)
    return lines.selectExpr("line_id", "event_id", *LINE_VALUE_COLUMNS)


def detach_registry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Mark changed orders for re-export by detaching their registry rows; return the resulting IDs of all rows."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.detach_orders)
    registry = effects.detach_registry(run.registry, run.outcomes)
    return registry.selectExpr("msg_id", "doc_id", "doc_id_original", "detached_now")


def write_change_notes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write and return notes for buyers describing the supplier's response to each line of a changed order."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.add_notes)
    return run.logged("notes").drop("run_id")


def document_status_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write the run's status history for sent documents; return it with the latest entry per document flagged."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.add_status_history)
    return effects.flag_latest(effects.document_status_history(run.outcomes)).drop(
        "run_id", "seq"
    )


def queue_acknowledgements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Queue and return an acknowledgement for each applied acceptance, rejection and despatch advice."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.add_acknowledgements)
    return effects.build_acknowledgements(run.outcomes).selectExpr(
        "event_id", "box_id", "outcome", "state", "ack_text"
    )


def change_acknowledgements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    accept: bool = True,
) -> DataFrame:
    """Queue an acknowledgement for each applied change: a success if ``accept`` is true, otherwise a refusal.

    Returns the acknowledgements for both values of ``accept``.
    """
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.acknowledge_changes(accept))
    accepted, refused = (
        effects.change_acknowledgements(run.outcomes, should_accept).selectExpr(
            "event_id",
            f"{should_accept} AS accept",
            "box_id",
            "order_id",
            "state",
            "ack_text",
            "detail",
        )
        for should_accept in (True, False)
    )
    return accepted.union(refused)


def write_error_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write and return error log entries for failed events and for each response line with no matching order line."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.add_errors)
    return effects.build_error_log(run.outcomes, run.lines).drop("run_id", "event_raw")


def create_goods_receipts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write, queue for export and return a goods receipt for each applied despatch advice."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.add_receipts)
    return run.logged("receipts").drop("run_id")


def goods_receipt_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write and return goods receipt lines, comparing despatched and ordered quantities.

    A receipt contains all lines of its order plus any unmatched advice lines (NOT_ORDERED). Order lines are
    NOT_ITEMISED if the advice lists no goods, and otherwise OMITTED, UNKNOWN, SHORT, OVER or EQUAL.
    """
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.add_receipt_lines)
    return run.logged("receipt_lines").drop(
        "run_id", "receipt_id", "line_no", "item_name", "unit_code", "rate"
    )


def message_audit_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write and return the full XML of every order response that matched an order."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format, keep_xml=True)
    run.store(steps.add_audit_log)
    return run.logged("audit_log").drop("run_id")


def match_outbox_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each pending message-sent event to the document that was sent.

    Matched events go to the status history and unmatched events to the error log; both are returned. Each is logged
    only once, so it is safe to rerun after new events land or ``record_provider_ids`` resolves an unmatched event.
    """
    run = Run(Warehouse(spark, input_dir, output_dir))
    with run.warehouse.transaction("match_outbox_events") as transaction:
        steps.link_sending_notices.write(transaction, run)
    return run.sending_notices.selectExpr(
        "event_id",
        "event_ts",
        "doc_id",
        "doc_type",
        f"IF(doc_id IS NULL, NULL, {quote(texts.MESSAGE_SENT)}) AS status_text",
        f"IF(doc_id IS NULL, {ERROR_NUMBER}, NULL) AS error_number",
    )


def revise_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    as_of: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Retire each changed order, renaming it with the ``as_of`` timestamp, and insert its successor.

    An alternative to ``detach_registry``. Returns both versions. The retired order's registry rows are renamed, and
    both versions get a status history entry.
    """
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.retire_orders(as_of))
    return revisions.build_order_versions(
        run.start.read("purchase_orders"), run.outcomes, run.registry, as_of
    ).selectExpr(
        "source_order_id",
        "version",
        "order_id",
        "name",
        "status_code",
        "order_date",
        "partner_id",
        "status_text",
    )


def revise_order_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write and return the successor orders' lines, leaving the original lines unchanged.

    An alternative to ``apply_line_changes``.
    """
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    run.store(steps.add_successor_lines)
    return revisions.build_successor_lines(
        run.start.read("order_lines"), run.staged
    ).selectExpr(
        "source_order_id",
        "line_pos",
        "line_id",
        "source_line_id",
        "product_id",
        "state_code",
        *LINE_VALUE_COLUMNS,
    )
