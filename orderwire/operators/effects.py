"""Derive updated business tables and new log rows from a run's outcomes.

``staged_lines`` always holds the response lines of events with outcome CHANGED, as returned by ``stage_lines``.
Every id is derived deterministically from the event, so recomputing a run produces the same rows.
"""

from pyspark.sql import DataFrame

from orderwire import texts
from orderwire.functions.codes import (
    normalize_code,
    is_one_of,
    quote,
    render_template,
    stable_id,
)
from orderwire.operators.bodies import MESSAGE_KEY
from orderwire.operators.cures import add_missing_dependencies
from orderwire.operators.keyed import aggregate, last_per_key, lookup, lookup_null_safe
from orderwire.operators.matching import IS_ORDER_ROW
from orderwire.operators.reconcile import (
    LINE_VALUE_COLUMNS,
    describe_changes,
    reconcile_lines,
)
from orderwire.vocabulary import (
    ACKNOWLEDGED_OUTCOMES,
    APPLIED_OUTCOMES,
    CONFIRMING_OUTCOMES,
    ERROR_NUMBER,
    ORDER_CONFIRMED,
    ORDER_NOT_READY,
)

MAX_NOTE_LENGTH = 4000


def stage_lines(outcomes: DataFrame, compared_lines: DataFrame) -> DataFrame:
    """Return the compared lines of the applied changes, each with its event's run_id, event_id and seq."""
    changes = outcomes.filter("outcome = 'CHANGED'").selectExpr(
        "run_id", "event_id", "seq", "message_id"
    )
    return compared_lines.join(changes, "message_id")


def get_answered_orders(outcomes: DataFrame) -> DataFrame:
    """Return the order_id of each applied event."""
    return outcomes.filter(is_one_of("outcome", APPLIED_OUTCOMES)).select("order_id")


def get_changed_documents(outcomes: DataFrame) -> DataFrame:
    """Return the distinct ids of changed orders as doc_id."""
    return (
        outcomes.filter("outcome = 'CHANGED'")
        .selectExpr("order_id AS doc_id")
        .distinct()
    )


def summarize_order_activity(outcomes: DataFrame) -> DataFrame:
    """Return each order's last applied event_id and outcome, with ``applied_events``, ``receipts`` and ``changed``."""
    applied = outcomes.filter(is_one_of("outcome", APPLIED_OUTCOMES)).selectExpr(
        "order_id", "event_id", "outcome", "run_id", "seq"
    )
    return last_per_key(
        applied,
        ["order_id"],
        "run_id, seq",
        "count(*) AS applied_events",
        "count_if(outcome = 'DESPATCHED') AS receipts",
        "bool_or(outcome = 'CHANGED') AS changed",
    ).drop("run_id", "seq")


def apply_order_status(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update order statuses, adding ``previous_status_code`` and the ``summarize_order_activity`` columns.

    The last applied event sets the status. Transitions are not validated: an advice confirms even a rejected order.
    """
    status_expr = f"""CASE WHEN outcome IS NULL THEN status_code
                      WHEN {is_one_of("outcome", CONFIRMING_OUTCOMES)} THEN {ORDER_CONFIRMED}
                      ELSE {ORDER_NOT_READY} END"""
    return orders.join(
        summarize_order_activity(outcomes), "order_id", "left"
    ).selectExpr(
        "* EXCEPT (status_code)",
        "status_code AS previous_status_code",
        f"{status_expr} AS status_code",
    )


def line_changes(staged_lines: DataFrame) -> DataFrame:
    """Return (line_id, event_id, new_<value>...) from the latest response line for each order line."""
    reconciled = reconcile_lines(staged_lines).selectExpr(
        "line_id",
        "event_id",
        "seq",
        "line_pos",
        *(f"new_{column}" for column in LINE_VALUE_COLUMNS),
    )
    return last_per_key(reconciled, ["line_id"], "seq, line_pos").drop(
        "seq", "line_pos"
    )


def apply_line_changes(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``line_changes`` to the order lines, adding ``old_<value>`` columns and the source ``event_id``."""
    return order_lines.join(changes, "line_id", "left").selectExpr(
        *(column for column in order_lines.columns if column not in LINE_VALUE_COLUMNS),
        "event_id",
        *(f"{column} AS old_{column}" for column in LINE_VALUE_COLUMNS),
        *(
            f"IF(event_id IS NULL, {column}, new_{column}) AS {column}"
            for column in LINE_VALUE_COLUMNS
        ),
    )


def detach_registry(
    registry: DataFrame, outcomes: DataFrame, visibility_predicate: str = "true"
) -> DataFrame:
    """Clear doc_id and set ``detached_now`` on changed orders' registry rows that match ``visibility_predicate``.

    An order without an attached row is due to be resent.
    """
    changed_documents = get_changed_documents(outcomes).selectExpr(
        "*", "true AS changed"
    )
    return lookup(registry, changed_documents, ["doc_id"]).selectExpr(
        "* EXCEPT (doc_id, doc_id_original, changed)",
        f"(changed AND {IS_ORDER_ROW} AND {visibility_predicate}) IS TRUE AS detached_now",
        "IF(detached_now, doc_id, doc_id_original) AS doc_id_original",
        "IF(detached_now, NULL, doc_id) AS doc_id",
    )


def reattach_registry(detached_registry: DataFrame) -> DataFrame:
    """Restore doc_id on rows flagged ``detached_now``, as resending the order would."""
    return detached_registry.selectExpr(
        "* EXCEPT (doc_id)", "IF(detached_now, doc_id_original, doc_id) AS doc_id"
    )


def build_change_notes(
    staged_lines: DataFrame, note_type_id: str | None, object_type_id: str | None
) -> DataFrame:
    """Build one note for the buyer per staged line."""
    return describe_changes(staged_lines).selectExpr(
        "run_id",
        "event_id",
        "line_pos",
        f"{stable_id('note', 'event_id', 'line_pos')} AS note_id",
        f"{quote(note_type_id)} AS note_type_id",
        "order_id",
        "line_id",
        f"left(note, {MAX_NOTE_LENGTH}) AS value",
        f"{quote(object_type_id)} AS object_type_id",
    )


def document_status_history(outcomes: DataFrame) -> DataFrame:
    """Build a status history row for each successful event's sent document."""
    receipt_text_expr = render_template(
        texts.RECEIPT_CREATED,
        number="advice_number",
        date=f"date_format(CAST(despatched_at AS DATE), {quote(texts.RECEIPT_DATE_FORMAT)})",
    )
    status_text_expr = f"""CASE outcome WHEN 'CHANGED' THEN {quote(texts.ORDER_CHANGED)}
                            WHEN 'REJECTED' THEN {quote(texts.ORDER_REJECTED)}
                            WHEN 'ACCEPTED' THEN {quote(texts.ORDER_ACCEPTED)}
                            WHEN 'DESPATCHED' THEN {receipt_text_expr}
                            ELSE report_text END"""
    return outcomes.filter(
        is_one_of("outcome", [*APPLIED_OUTCOMES, "STATUS_APPLIED"])
    ).selectExpr(
        "run_id",
        "event_id",
        "doc_id",
        "doc_type",
        f"{status_text_expr} AS status_text",
        "seq",
    )


def sending_history(notices: DataFrame) -> DataFrame:
    """Build status history rows for sent-message notices that matched a document."""
    return notices.filter("doc_id IS NOT NULL").selectExpr(
        "run_id",
        "event_id",
        "doc_id",
        f"{normalize_code('doc_type')} AS doc_type",
        f"{quote(texts.MESSAGE_SENT)} AS status_text",
        "seq",
    )


def sending_errors(notices: DataFrame) -> DataFrame:
    """Build error log rows for sent-message notices that matched no document."""
    return notices.filter("doc_id IS NULL").selectExpr(
        "run_id",
        "event_id",
        "'SENT_DOCUMENT_NOT_FOUND' AS outcome",
        f"{ERROR_NUMBER} AS error_number",
        "outcome AS message",
    )


def flag_latest(history: DataFrame) -> DataFrame:
    """Add ``is_latest`` to a status history: true for the last entry of each document."""
    document_key = ["doc_type", "doc_id"]
    latest = aggregate(
        history, document_key, "max(struct(run_id, seq, status_text)) AS latest"
    )
    return lookup_null_safe(history, latest, document_key, "inner").selectExpr(
        "* EXCEPT (latest)", "struct(run_id, seq, status_text) = latest AS is_latest"
    )


def _build_ack_rows(
    events: DataFrame, state: str, text: str, detail: str | None = None
) -> DataFrame:
    return events.selectExpr(
        "run_id",
        "event_id",
        "box_id",
        "outcome",
        f"{quote(state)} AS state",
        f"{quote(text)} AS ack_text",
        f"{quote(detail)} AS detail",
        "order_id",
        "message_id",
    )


def build_acknowledgements(outcomes: DataFrame) -> DataFrame:
    """Build a delivery acknowledgement for each acceptance, rejection and advice."""
    return _build_ack_rows(
        outcomes.filter(is_one_of("outcome", ACKNOWLEDGED_OUTCOMES)),
        "Ok",
        texts.ACK_DELIVERED,
    )


def change_acknowledgements(outcomes: DataFrame, accept_changes: bool) -> DataFrame:
    """Build an acknowledgement for each applied change: a success if ``accept_changes``, otherwise a failure."""
    changes = outcomes.filter("outcome = 'CHANGED'")
    if accept_changes:
        return _build_ack_rows(changes, "Ok", texts.ACK_DELIVERED)
    return _build_ack_rows(
        changes, "Fail", texts.ACK_FAILED, texts.ACK_CHANGES_UNSUPPORTED
    )


def create_receipts(outcomes: DataFrame) -> DataFrame:
    """Create a goods receipt for each applied advice, using the advice's number and date."""
    return outcomes.filter("outcome = 'DESPATCHED'").selectExpr(
        "run_id",
        "event_id",
        f"{stable_id('receipt', 'event_id')} AS receipt_id",
        "order_id",
        "advice_number AS name",
        "despatched_at AS receipt_date",
        "box_id",
        "message_id",
        "itemised",
    )


def queue_receipts(receipts: DataFrame) -> DataFrame:
    """Build the export queue entries for new receipts."""
    return receipts.selectExpr("run_id", "receipt_id", "order_id", "box_id")


def build_error_log(outcomes: DataFrame, compared_lines: DataFrame) -> DataFrame:
    """Build one error log row per failed event, or per unmatched line for LINE_NOT_FOUND failures."""

    def render_with_value(template: str, column: str) -> str:
        return render_template(
            template, value=f"coalesce({column}, {quote(texts.MISSING_VALUE)})"
        )

    order_not_found = render_template(
        texts.ORDER_NOT_FOUND,
        type="document_type",
        number="origin_number",
        date="origin_date",
    )
    message_expr = f"""CASE outcome
        WHEN 'UNKNOWN_EVENT_TYPE' THEN {render_with_value(texts.UNKNOWN_EVENT_TYPE, "event_type")}
        WHEN 'UNSUPPORTED_FORMAT' THEN {render_with_value(texts.UNSUPPORTED_FORMAT, "message_format")}
        WHEN 'UNKNOWN_DOC_TYPE' THEN {render_with_value(texts.UNKNOWN_DOC_TYPE, "document_type")}
        WHEN 'UNKNOWN_RESPONSE_STATUS' THEN {render_with_value(texts.UNKNOWN_RESPONSE_STATUS, "status")}
        WHEN 'ORDER_NOT_FOUND' THEN {order_not_found}
        WHEN 'LINE_NOT_FOUND' THEN {render_template(texts.LINE_NOT_FOUND, gtin="gtin")}
        ELSE outcome END"""
    unmatched_lines = compared_lines.filter("line_id IS NULL").selectExpr(
        "message_id", "line_pos", "gtin"
    )
    line_errors = outcomes.filter("outcome = 'LINE_NOT_FOUND'").join(
        unmatched_lines, "message_id"
    )
    event_errors = outcomes.filter("NOT processed AND outcome != 'LINE_NOT_FOUND'")
    return line_errors.unionByName(event_errors, allowMissingColumns=True).selectExpr(
        "run_id",
        "event_id",
        "line_pos",
        "outcome",
        f"{ERROR_NUMBER} AS error_number",
        f"{message_expr} AS message",
        "event_raw",
    )


def mark_processed(
    copies: DataFrame, attempts: DataFrame, messages: DataFrame
) -> DataFrame:
    """Update open ``copies`` after a run: every copy of an event stores its document and is marked processed on success.

    ``attempts`` has one outcome-like row per pending event. Copies of an event that is not ``processed`` are flagged
    ``waits`` and get retry state: ``last_outcome``, the missing dependencies (``lacks``) and the parsed ``message``.
    The XML is joined last so it is shuffled only once. Rows without a message skip that join.
    """
    join_key = f"to_json(array({', '.join(MESSAGE_KEY)}))"
    attempts = add_missing_dependencies(attempts).selectExpr(
        "event_id",
        "processed",
        "outcome AS last_outcome",
        "lacks",
        f"IF(message_id IS NULL, NULL, {join_key}) AS announced",
    )
    fetched_messages = messages.selectExpr(
        f"{join_key} AS announced",
        "document_xml AS xml",
        "struct(* EXCEPT (document_xml)) AS parsed",
    )
    copies_with_attempts = copies.drop("last_outcome", "lacks").join(
        attempts, "event_id", "left"
    )
    # Keys are JSON arrays. Referencing both join sides prevents predicate pushdown, so the branches reuse the shuffles.
    has_message = "coalesce(announced, concat('event ', event_id), '') LIKE '[%'"
    return (
        copies_with_attempts.filter(has_message)
        .join(fetched_messages, "announced", "left")
        .unionByName(
            copies_with_attempts.filter(f"NOT ({has_message})"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "* EXCEPT (is_processed, document_xml, message, processed, announced, xml, parsed)",
            "IF(processed, true, is_processed) AS is_processed",
            "coalesce(document_xml, xml) AS document_xml",
            "IF(processed IS FALSE, coalesce(parsed, message), NULL) AS message",
            "processed IS FALSE AS waits",
        )
    )


def build_message_log(outcomes: DataFrame, messages: DataFrame) -> DataFrame:
    """Build an audit row with the full XML of each response that matched an order, even if it later failed."""
    matched_responses = outcomes.filter("route = 'ORDRSP' AND order_id IS NOT NULL")
    return matched_responses.join(
        messages.selectExpr(*MESSAGE_KEY, "document_xml"), MESSAGE_KEY
    ).selectExpr(
        "run_id",
        "event_id",
        "message_id",
        "order_id",
        f"{quote(texts.RESPONSE_RECEIVED)} AS log_text",
        "document_xml AS log_xml",
    )
