"""Export jobs. Outgoing messages are written to tables for the mailbox client to send."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators import outbound
from orderwire.operators.matching import resolve_mailboxes
from orderwire.plans import steps
from orderwire.plans.ingest import ingest
from orderwire.plans.processing import process
from orderwire.plans.run import Run
from orderwire.sources.scratch import HIGH_COMPRESSION_CODEC, materialize, scratch_scope
from orderwire.sources.warehouse import Transaction, Warehouse
from orderwire.vocabulary import MESSAGE_FORMAT


def _resolve_order_mailboxes(
    warehouse: Warehouse, orders: DataFrame | None = None
) -> DataFrame:
    return resolve_mailboxes(
        orders or warehouse.read("purchase_orders"),
        warehouse.read("partners"),
        warehouse.settings.default_box_id,
    )


def _with_parties(
    warehouse: Warehouse, df: DataFrame, box_id_column: str, sender_gln: str | None
) -> DataFrame:
    df = outbound.attach_stores(df, warehouse.read("stores"))
    return outbound.attach_senders(
        df, warehouse.read("boxes"), warehouse.read("buyers"), box_id_column, sender_gln
    )


def resolve_partner_mailboxes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each order's destination to its supplier's mailbox, falling back to the default mailbox."""
    return _resolve_order_mailboxes(Warehouse(spark, input_dir, output_dir)).selectExpr(
        "order_id", "partner_id", "box_id", "is_default"
    )


def reexport_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Store and return the orders that will be pending export after the current run, with their mailboxes."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    with scratch_scope():
        pending_orders = outbound.get_orders_to_send(
            _resolve_order_mailboxes(run.start), run.registry, run.outcomes
        )
        return run.warehouse.save("export_queue", pending_orders)


def _export_orders(
    warehouse: Warehouse,
    transaction: Transaction,
    sender_gln: str | None,
    lines_per_part: int | None,
) -> None:
    pending_orders = outbound.get_orders_to_send(
        _resolve_order_mailboxes(warehouse), warehouse.read("registry")
    )
    pending_orders = outbound.with_successors(
        pending_orders, warehouse.read("purchase_orders")
    )
    pending_orders = materialize(
        _with_parties(warehouse, pending_orders, "store_box_id", sender_gln)
    )
    messages = materialize(
        outbound.build_order_messages(
            pending_orders.filter("replaced_by IS NULL"),
            warehouse.near("order_lines", pending_orders.select("order_id")),
            warehouse.read("measure_units"),
            warehouse.settings.gtin_type_id,
            lines_per_part,
        ),
        codec=HIGH_COMPRESSION_CODEC,
    )
    transaction.replace("held_orders", pending_orders.filter("replaced_by IS NOT NULL"))
    transaction.append("outgoing_orders", messages)
    transaction.append("registry", outbound.register_orders(messages))


def _export_replies(
    warehouse: Warehouse,
    transaction: Transaction,
    sender_gln: str | None,
    lines_per_part: int | None,
) -> None:
    last_exported_run = warehouse.marks.get("exported_runs", 0)
    last_finished_run = warehouse.marks.get("finished_runs", 0)

    def read_unexported(table: str) -> DataFrame:
        return warehouse.read(table).filter(
            f"run_id > {last_exported_run} AND run_id <= {last_finished_run}"
        )

    def add_mailboxes(replies: DataFrame) -> DataFrame:
        orders = _resolve_order_mailboxes(
            warehouse, warehouse.near("purchase_orders", replies.select("order_id"))
        )
        return outbound.address_replies(
            replies, orders, warehouse.settings.default_box_id
        )

    receipts = add_mailboxes(
        read_unexported("receipts").join(
            read_unexported("receipt_queue"), "receipt_id", "left_semi"
        )
    )
    receipts = _with_parties(warehouse, receipts, "from_box_id", sender_gln)
    messages = materialize(
        outbound.build_receipt_messages(
            receipts, read_unexported("receipt_lines"), lines_per_part
        ),
        codec=HIGH_COMPRESSION_CODEC,
    )
    transaction.append("outgoing_replies", messages)
    transaction.append(
        "outgoing_replies",
        outbound.build_status_report_messages(
            add_mailboxes(read_unexported("acknowledgements"))
        ),
    )
    transaction.append("registry", outbound.register_receipts(messages))
    transaction.marks["exported_runs"] = last_finished_run


def export_order_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sender_gln: str | None = None,
    lines_per_message: int | None = 100,
) -> DataFrame:
    """Export every new or detached order as XML for its supplier's mailbox and return the messages.

    Messages are registered in the same commit, so each order is exported once and responses can be matched to it again.
    An order is sent from its store's mailbox, or else the best-ranked fallback, using that mailbox's GLN unless
    ``sender_gln`` is given. Orders longer than ``lines_per_message`` are split into numbered parts; None disables
    splitting. Replaced orders are written to ``held_orders`` instead of being sent, to avoid duplicate deliveries.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    with scratch_scope(), warehouse.transaction("export_order_messages") as transaction:
        _export_orders(warehouse, transaction, sender_gln, lines_per_message)
    messages = transaction.written("outgoing_orders")
    return messages.select(
        "order_id", "part", "msg_id", "from_box_id", "to_box_id", "line_count", "xml"
    )


def export_receipts_and_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    sender_gln: str | None = None,
    lines_per_receipt: int | None = 1000,
    process_first: bool = True,
) -> DataFrame:
    """Export the receipts and acknowledgements queued by finished runs as XML and return the messages.

    Each message is sent from the mailbox that received its event. The commit records the last exported run as a
    high-water mark, so each message is exported once. Receipts are split into parts of ``lines_per_receipt`` lines;
    None disables splitting. If ``process_first`` is set, pending events are processed before the export.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    if process_first:
        process(
            Run(warehouse, message_format, keep_xml=True), "export_receipts_and_reports"
        )
    with scratch_scope(), warehouse.transaction(
        "export_receipts_and_reports"
    ) as transaction:
        _export_replies(warehouse, transaction, sender_gln, lines_per_receipt)
    return transaction.written("outgoing_replies")


def run_exchange_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    sender_gln: str | None = None,
    lines_per_message: int | None = 100,
    lines_per_receipt: int | None = 1000,
) -> DataFrame:
    """Run a full supplier exchange cycle: ingest pages, process events and export all pending messages.

    Returns the exported orders (ORDERS), receipts (RECADV) and acknowledgements (STSMSG). Orders changed in this
    cycle are re-exported with their new values. Each stage commits separately, and a cycle interrupted after
    processing resumes at the export stage, so nothing is lost or duplicated.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    if not warehouse.marks.get("cycle_awaits_export"):
        ingest(warehouse)
        with scratch_scope(), warehouse.transaction(
            "run_exchange_cycle"
        ) as transaction:
            Run(warehouse, message_format, keep_xml=True).finish(
                transaction, [*steps.COMMON_STEPS, *steps.IN_PLACE_STEPS]
            )
            transaction.marks["cycle_awaits_export"] = True
    with scratch_scope(), warehouse.transaction("run_exchange_cycle") as transaction:
        _export_orders(warehouse, transaction, sender_gln, lines_per_message)
        _export_replies(warehouse, transaction, sender_gln, lines_per_receipt)
        del transaction.marks["cycle_awaits_export"]
    replies = transaction.written("outgoing_replies")
    return replies.union(
        transaction.written("outgoing_orders")
        .selectExpr("*", "'ORDERS' AS kind")
        .to(replies.schema)
    )
