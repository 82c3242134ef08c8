"""Determine the outcome of each pending event.

Events apply sequentially, but only one side effect can alter a later event's outcome: an applied change detaches
its order. Whether a change is valid does not depend on any state that events modify. Events are therefore first
classified independently, in parallel, and event ordering is applied afterwards with one aggregation per order.
"""

from pyspark.sql import DataFrame

from orderwire.functions.codes import (
    normalize_code,
    folded,
    matches_code,
    is_one_of,
    quote,
)
from orderwire.functions.times import parse_local_timestamp
from orderwire.operators import documents
from orderwire.operators.bodies import (
    MESSAGE_KEY,
    decode_bodies,
    parse_requested_bodies,
)
from orderwire.operators.keyed import aggregate, lookup
from orderwire.operators.matching import ORIGIN_KEY_EXPRS, REPORT_KEY_EXPR
from orderwire.operators.reconcile import RESPONSE_FIELDS, validate_messages
from orderwire.operators.running import add_running_aggregates
from orderwire.vocabulary import (
    APPLIED_OUTCOMES,
    DOCUMENT_TYPES,
    ORDER_DOC_TYPE,
    PROCESSED_OUTCOMES,
)

# Sort keys for the two supported event orderings. Both have the same struct type and sort nulls last.
BY_EVENT_TIME = "struct(event_ts IS NULL AS untimed, event_ts, box_id IS NULL AS unboxed, box_id, page_seq, pos)"
BY_ARRIVAL = """struct(true AS untimed, CAST(NULL AS TIMESTAMP_LTZ) AS event_ts,
                       true AS unboxed, CAST(NULL AS STRING) AS box_id, page_seq, pos)"""

_IS_DOCUMENT = is_one_of("route", DOCUMENT_TYPES)
_MESSAGE_SCHEMA = {
    "response": documents.build_document_schema(
        "ORDRSP", documents.ORIGIN_FIELDS, RESPONSE_FIELDS
    ),
    "advice": documents.build_document_schema(
        "DESADV",
        ["number", "document_date", *documents.ORIGIN_FIELDS],
        list(documents.ADVICE_LINE_FIELDS),
    ),
    "report": documents.REPORT_SCHEMA,
}


def read_messages(
    events: DataFrame, bodies: DataFrame, keep_xml: bool = False
) -> DataFrame:
    """Return one row per ``MESSAGE_KEY`` that has a body, parsed as the document type declared by its event.

    If the body is not ``readable`` or contains a different document type, the declared type's fields are null.
    """
    sent_msg_id_expr, report_text_expr = documents.first_status_item_exprs("doc.report")

    def parse(raw_bodies: DataFrame) -> DataFrame:
        return decode_bodies(raw_bodies, _MESSAGE_SCHEMA, keep_xml).selectExpr(
            *(name for name in MESSAGE_KEY if name in raw_bodies.columns),
            "doc IS NOT NULL AS readable",
            *(
                f"doc.{doc_type}.{name} AS {doc_type}_{name}"
                for doc_type in ("response", "advice")
                for name in documents.ORIGIN_FIELDS
            ),
            "doc.response.status",
            f"IF({matches_code('doc.response.status', 'Changed')}, doc.response.lines, NULL) AS lines",
            "doc.advice.number AS advice_number",
            f"{parse_local_timestamp('doc.advice.document_date')} AS despatched_at",
            "doc.advice.lines AS advice_lines",
            f"{sent_msg_id_expr} AS sent_msg_id",
            f"{report_text_expr} AS report_text",
            "document_xml",
        )

    origin_exprs = [
        f"CASE route WHEN 'ORDRSP' THEN response_{name} WHEN 'DESADV' THEN advice_{name} END AS {name}"
        for name in documents.ORIGIN_FIELDS
    ]
    return parse_requested_bodies(bodies, events, parse).selectExpr(
        *MESSAGE_KEY,
        "readable",
        *origin_exprs,
        "status",
        "IF(route = 'ORDRSP', lines, NULL) AS lines",
        "advice_number",
        "despatched_at",
        "IF(route = 'DESADV', advice_lines, NULL) AS advice_lines",
        "IF(route = 'STSMSG', sent_msg_id, NULL) AS sent_msg_id",
        "report_text",
        *(["document_xml"] if keep_xml else []),
    )


def resolve_messages(
    messages: DataFrame, order_lookup: DataFrame, sent_message_lookup: DataFrame
) -> DataFrame:
    """Add the sent document each message references: doc_id, normalized doc_type and, for orders, order_id.

    Responses and advices match against ``order_index`` and reports against ``build_sent_message_index``. The two
    indexes are unioned so messages are shuffled only once, and not on a join key that is null for most of them.
    """
    order_key_expr = "concat('order ', order_day, ' ', order_number)"
    message_key_expr = "concat('message ', msg_key)"
    order_type_literal = quote(folded(ORDER_DOC_TYPE))
    combined_index = order_lookup.selectExpr(
        f"{order_key_expr} AS sent_as",
        "order_id AS doc_id",
        f"{order_type_literal} AS doc_type",
    ).union(
        sent_message_lookup.selectExpr(
            message_key_expr, "doc_id", normalize_code("doc_type")
        )
    )
    keyed_messages = messages.selectExpr(
        "*",
        *ORIGIN_KEY_EXPRS,
        REPORT_KEY_EXPR,
        f"coalesce({order_key_expr}, {message_key_expr}) AS sent_as",
    )
    return lookup(keyed_messages, combined_index, ["sent_as"]).selectExpr(
        *messages.columns,
        "doc_id",
        "doc_type",
        f"IF(doc_type = {order_type_literal}, doc_id, NULL) AS order_id",
    )


def classify_messages(messages: DataFrame, compared_lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each resolved message, evaluated independently of all other messages."""
    outcome_expr = f"""CASE WHEN route = 'STSMSG' THEN IF(doc_id IS NULL, 'STATUS_IGNORED', 'STATUS_APPLIED')
                       WHEN order_id IS NULL THEN 'ORDER_NOT_FOUND'
                       WHEN route = 'DESADV' THEN 'DESPATCHED'
                       WHEN {matches_code("status", "Accepted")} THEN 'ACCEPTED'
                       WHEN {matches_code("status", "Rejected")} THEN 'REJECTED'
                       WHEN {matches_code("status", "Changed")} THEN coalesce(verdict, 'CHANGED')
                       ELSE 'UNKNOWN_RESPONSE_STATUS' END"""
    failed_lines = compared_lines.filter("line_id IS NULL OR is_invalid")
    failed_messages = validate_messages(failed_lines).selectExpr(
        "message_id", "verdict"
    )
    return (
        messages.selectExpr(
            "* EXCEPT (lines, advice_lines)", "array_size(advice_lines) > 0 AS itemised"
        )
        .join(failed_messages, "message_id", "left")
        .selectExpr("* EXCEPT (verdict)", f"{outcome_expr} AS outcome")
    )


def classify_events_independently(
    events: DataFrame, classified_messages: DataFrame
) -> DataFrame:
    """Join document events to their classified messages. The outcomes do not yet account for event ordering."""
    return lookup(events.filter(_IS_DOCUMENT), classified_messages, MESSAGE_KEY)


def sequence_events(classified_events: DataFrame) -> DataFrame:
    """Add ``detached``: whether the event follows the first valid change to its order, sorted by ``seq``."""
    changes = classified_events.filter("outcome = 'CHANGED' AND route = 'ORDRSP'")
    first_changes = aggregate(changes, ["order_id"], "min(seq) AS changed_at")
    return lookup(classified_events, first_changes, ["order_id"]).selectExpr(
        "* EXCEPT (changed_at)", "seq > changed_at AS detached"
    )


def sequence_with_reexports(classified_events: DataFrame) -> DataFrame:
    """Extend ``sequence_events`` to all successive runs, assuming changed orders are resent between runs.

    Each run applies one more change per order, so a reply's ``run_id`` is derived from the number of preceding valid
    changes without simulating each run. Status reports are never deferred: all are processed in the first run.
    """
    run_offset_expr = (
        f"IF({is_one_of('outcome', APPLIED_OUTCOMES)}, coalesce(changes, 0), 0)"
    )
    return add_running_aggregates(
        classified_events,
        ["order_id"],
        ["seq"],
        changes=("sum", "IF(outcome = 'CHANGED', 1L, 0L)"),
    ).selectExpr(
        "* EXCEPT (changes, run_id)",
        "route = 'STSMSG' AND changes > 0 AS detached",
        f"run_id + {run_offset_expr} AS run_id",
    )


def finalize_outcomes(events: DataFrame, sequenced_events: DataFrame) -> DataFrame:
    """Return one row per event with its final ``outcome`` and ``processed`` flag."""
    outcome_expr = f"""CASE WHEN NOT {_IS_DOCUMENT} THEN route
                       WHEN detached THEN IF(route = 'STSMSG', 'STATUS_IGNORED', 'ORDER_NOT_FOUND')
                       ELSE coalesce(outcome, 'BAD_BODY') END"""
    return (
        sequenced_events.unionByName(
            events.filter(f"NOT {_IS_DOCUMENT}"), allowMissingColumns=True
        )
        .selectExpr(
            "* EXCEPT (outcome, doc_id, order_id, detached)",
            f"{outcome_expr} AS outcome",
            "IF(detached, NULL, doc_id) AS doc_id",
            "IF(detached, NULL, order_id) AS order_id",
        )
        .selectExpr("*", f"{is_one_of('outcome', PROCESSED_OUTCOMES)} AS processed")
    )
