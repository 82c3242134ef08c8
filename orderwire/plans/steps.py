"""Steps that write a run's effects to the warehouse."""

from collections.abc import Callable
from datetime import datetime

from orderwire.operators import effects, revisions
from orderwire.plans.indexes import index_bodies
from orderwire.plans.run import Run, Step
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Transaction


def _step_for_effect(effect: str) -> Callable[[Callable], Step]:
    return lambda write_fn: Step(effect, write_fn.__name__, write_fn)


@_step_for_effect("order status")
def set_order_status(transaction: Transaction, run: Run) -> None:
    answered_orders = effects.get_answered_orders(run.outcomes)
    transaction.update(
        "purchase_orders",
        answered_orders,
        lambda orders: effects.apply_order_status(orders, run.outcomes),
    )


@_step_for_effect("changed lines")
def edit_lines(transaction: Transaction, run: Run) -> None:
    changed_order_ids = effects.get_changed_documents(run.outcomes).toDF("order_id")
    transaction.update(
        "order_lines",
        changed_order_ids,
        lambda lines: effects.apply_line_changes(lines, run.line_changes),
    )


@_step_for_effect("changed lines")
def add_successor_lines(transaction: Transaction, run: Run) -> None:
    lines = run.start.near("order_lines", run.staged.select("order_id"))
    transaction.append(
        "order_lines", revisions.build_successor_lines(lines, run.staged)
    )


@_step_for_effect("changed orders")
def detach_orders(transaction: Transaction, run: Run) -> None:
    changed_doc_ids = effects.get_changed_documents(run.outcomes)
    transaction.update(
        "registry",
        changed_doc_ids,
        lambda df: effects.detach_registry(df, run.outcomes, run.visible),
    )


@_step_for_effect("changed orders")
def detach_and_reattach_orders(transaction: Transaction, run: Run) -> None:
    transaction.update(
        "registry",
        effects.get_changed_documents(run.outcomes),
        lambda df: effects.reattach_registry(
            effects.detach_registry(df, run.outcomes, run.visible)
        ),
    )


def retire_orders(as_of: datetime) -> Step:
    """Return a step that retires changed orders, renames them with the ``as_of`` timestamp and creates successors."""

    def write(transaction: Transaction, run: Run) -> None:
        changed_doc_ids = effects.get_changed_documents(run.outcomes)
        orders = run.start.near("purchase_orders", changed_doc_ids.toDF("order_id"))
        registry_rows = run.start.near("registry", changed_doc_ids)
        versions = materialize(
            revisions.build_order_versions(
                orders, run.outcomes, registry_rows.filter(run.visible), as_of
            )
        )
        transaction.upsert("purchase_orders", versions)
        transaction.update(
            "registry",
            changed_doc_ids,
            lambda df: revisions.rename_registry_rows(df, versions),
        )
        transaction.append("status_history", revisions.build_version_history(versions))

    return Step("changed orders", f"retire_orders as of {as_of.isoformat()}", write)


@_step_for_effect("notes")
def add_notes(transaction: Transaction, run: Run) -> None:
    settings = run.start.settings
    transaction.append(
        "notes",
        effects.build_change_notes(
            run.staged, settings.log_note_type_id, settings.order_object_type_id
        ),
    )


@_step_for_effect("status history")
def add_status_history(transaction: Transaction, run: Run) -> None:
    transaction.append("status_history", effects.document_status_history(run.outcomes))


@_step_for_effect("receipts")
def add_receipts(transaction: Transaction, run: Run) -> None:
    receipts = effects.create_receipts(run.outcomes)
    transaction.append("receipts", receipts)
    transaction.append("receipt_queue", effects.queue_receipts(receipts))


@_step_for_effect("receipt lines")
def add_receipt_lines(transaction: Transaction, run: Run) -> None:
    transaction.append("receipt_lines", run.receipt_lines())


@_step_for_effect("acknowledgements")
def add_acknowledgements(transaction: Transaction, run: Run) -> None:
    transaction.append("acknowledgements", effects.build_acknowledgements(run.outcomes))


def acknowledge_changes(accept: bool) -> Step:
    """Return a step that queues an acknowledgement accepting or rejecting each applied change."""

    def write(transaction: Transaction, run: Run) -> None:
        transaction.append(
            "acknowledgements", effects.change_acknowledgements(run.outcomes, accept)
        )

    return Step(
        "answers to changes", "accept_changes" if accept else "refuse_changes", write
    )


@_step_for_effect("errors")
def add_errors(transaction: Transaction, run: Run) -> None:
    transaction.append("errors", effects.build_error_log(run.outcomes, run.lines))


@_step_for_effect("audit log")
def add_audit_log(transaction: Transaction, run: Run) -> None:
    transaction.append(
        "audit_log", effects.build_message_log(run.outcomes, run.documents)
    )


@_step_for_effect("notices of sending")
def link_sending_notices(transaction: Transaction, run: Run) -> None:
    for table, build_rows in [
        ("status_history", effects.sending_history),
        ("errors", effects.sending_errors),
    ]:
        transaction.append(
            table,
            build_rows(run.sending_notices).join(
                run.logged(table), "event_id", "left_anti"
            ),
        )


@_step_for_effect("outcomes")
def add_outcomes(transaction: Transaction, run: Run) -> None:
    transaction.append("outcomes", run.outcomes)


@_step_for_effect("inbox")
def flag_events(transaction: Transaction, run: Run) -> None:
    run.file_events(transaction)
    index_bodies(transaction)


# Steps that every finished run commits, regardless of its event source or how it handles changed orders.
COMMON_STEPS = [
    set_order_status,
    add_notes,
    add_status_history,
    add_receipts,
    add_receipt_lines,
    add_acknowledgements,
    add_errors,
    add_outcomes,
    flag_events,
]
IN_PLACE_STEPS = [edit_lines, detach_orders]
