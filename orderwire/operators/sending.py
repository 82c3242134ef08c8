"""Delivery tracking for outgoing messages: provider responses, provider-assigned ids and resend candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwire.functions.codes import matches_code
from orderwire.functions.json_text import extract_json_values
from orderwire.operators.inbox import EVENT_TIME_EXPR, IS_INCOMING
from orderwire.operators.keyed import aggregate, lookup
from orderwire.operators.scans import parse_and_deduplicate
from orderwire.vocabulary import DELIVERED, ERROR_NUMBER, READ_BY_PARTNER, UNDELIVERED

PROVIDER_IDS = ["message_id", "circulation_id"]

_IS_ACCEPTED = "http_status <=> 200"
_IS_CONFIRMATION = "message_id IS NOT NULL"

# Event columns for ``get_first_send_times`` and ``get_messages_to_resend``, and a predicate for events that need ``meta``.
SEND_NOTICE_COLUMNS = (
    "meta.sent_message_id AS message_id",
    "meta.sent_circulation_id AS circulation_id",
    EVENT_TIME_EXPR,
)
IS_DELIVERY_EVENT = f"{IS_INCOMING} OR {matches_code('event_type', DELIVERED, READ_BY_PARTNER, UNDELIVERED)}"
DELIVERY_COLUMNS = (
    f"IF({IS_INCOMING}, NULL, meta.sent_message_id) AS message_id",
    f"{matches_code('event_type', UNDELIVERED)} AS is_failure",
    f"IF({IS_INCOMING} AND {matches_code('meta.document_type', 'ORDRSP', 'DESADV')}, meta.circulation_id, NULL) AS answers",
)


def parse_send_attempts(send_results: DataFrame) -> DataFrame:
    """Parse send results into one row per attempt.

    ``PROVIDER_IDS`` are set only for a *confirmation*: an HTTP 200 response whose JSON object contains both ids.
    """

    def parse(results: DataFrame) -> DataFrame:
        response_body = F.expr(f"IF({_IS_ACCEPTED}, payload, NULL)")
        ids = extract_json_values(
            response_body,
            message_id="MessageId",
            circulation_id="DocumentCirculationId",
        )
        has_both_ids = " AND ".join(f"ids.{name} IS NOT NULL" for name in PROVIDER_IDS)
        return results.withColumn("ids", ids).selectExpr(
            "attempt_seq",
            "msg_id",
            "box_id",
            "http_status",
            *(
                f"IF({has_both_ids}, ids.{name}, NULL) AS {name}"
                for name in PROVIDER_IDS
            ),
        )

    return parse_and_deduplicate(send_results, ["attempt_seq"], parse)


def confirm_messages(registry: DataFrame, attempts: DataFrame) -> DataFrame:
    """Fill in each registry row's missing provider ids from its first confirmation consistent with the stored ids.

    Stored ids are never overwritten. Adds that confirmation's ``attempt_seq``, a ``verdict`` (UNCONFIRMED, CONFLICT,
    FILLED or KEPT), the number of ``attempts``, whether any was ``accepted``, and the ``last_box_id`` tried.
    Attempts are aggregated per message before the join to the full registry row.
    """
    stored_ids = registry.selectExpr(
        "msg_id", "struct(message_id, circulation_id) AS stored"
    )
    matches_stored_ids = " AND ".join(
        f"{name} = coalesce(stored.{name}, {name})" for name in PROVIDER_IDS
    )
    attempt_summary = aggregate(
        lookup(attempts, stored_ids, ["msg_id"], "inner"),
        ["msg_id"],
        "count(*) AS tries",
        f"bool_or({_IS_ACCEPTED}) AS accepted",
        f"bool_or({_IS_CONFIRMATION}) AS confirmed",
        "max_by(box_id, attempt_seq) AS last_box_id",
        f"min(struct(attempt_seq, message_id, circulation_id)) FILTER (WHERE {matches_stored_ids}) AS agreed",
    )
    verdict_expr = """CASE WHEN confirmed IS NOT TRUE THEN 'UNCONFIRMED' WHEN agreed IS NULL THEN 'CONFLICT'
                      WHEN message_id IS NULL OR circulation_id IS NULL THEN 'FILLED' ELSE 'KEPT' END"""
    return registry.join(attempt_summary, "msg_id", "left").selectExpr(
        "* EXCEPT (message_id, circulation_id, tries, confirmed, agreed)",
        f"{verdict_expr} AS verdict",
        *(f"coalesce({name}, agreed.{name}) AS {name}" for name in PROVIDER_IDS),
        "coalesce(tries, 0) AS attempts",
        "agreed.attempt_seq",
    )


def build_attempt_errors(attempts: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Build error log rows for unconfirmed attempts and for all attempts of messages with a CONFLICT verdict."""
    conflicts = confirmed.filter("verdict = 'CONFLICT'").selectExpr(
        "msg_id", "true AS in_conflict"
    )
    outcome_expr = f"""CASE WHEN {_IS_CONFIRMATION} THEN 'PROVIDER_ID_CONFLICT' WHEN {_IS_ACCEPTED} THEN 'SEND_ANSWER_UNREADABLE'
                       WHEN http_status IS NULL THEN 'SEND_UNANSWERED' ELSE 'SEND_REFUSED' END"""
    return (
        lookup(attempts, conflicts, ["msg_id"])
        .filter(f"in_conflict OR NOT {_IS_CONFIRMATION}")
        .selectExpr(
            "msg_id",
            "attempt_seq",
            f"{outcome_expr} AS outcome",
            f"{ERROR_NUMBER} AS error_number",
            "concat_ws(' ', outcome, string(http_status), message_id, circulation_id) AS message",
        )
    )


def get_first_send_times(events: DataFrame) -> DataFrame:
    """Return the earliest ``sent_at`` per pair of ``PROVIDER_IDS``, from send notices with ``SEND_NOTICE_COLUMNS``."""
    return aggregate(
        events.dropna(subset=PROVIDER_IDS), PROVIDER_IDS, "min(event_ts) AS sent_at"
    )


def get_messages_to_resend(confirmed: DataFrame, events: DataFrame) -> DataFrame:
    """Return the messages that were REFUSED on every attempt or reported UNDELIVERED, with their ``failures`` count.

    Only messages attached to a document are considered. A message counts as delivered and is excluded if ``events``
    (with ``DELIVERY_COLUMNS``) contains a delivered or read notice for it, or an order response or despatch advice
    with its circulation id.
    """
    notices = aggregate(
        events.filter("message_id IS NOT NULL"),
        ["message_id"],
        "count_if(is_failure) AS undelivered",
        "bool_and(is_failure) AS only_failures",
    )
    messages = lookup(
        confirmed.filter("doc_id IS NOT NULL"),
        notices.filter("only_failures"),
        ["message_id"],
    )
    failed_messages = messages.filter(
        "only_failures OR (message_id IS NULL AND NOT accepted)"
    )
    answered_circulations = (
        events.selectExpr("answers AS circulation_id").dropna().distinct()
    )
    return lookup(
        failed_messages, answered_circulations, ["circulation_id"], "left_anti"
    ).selectExpr(
        "msg_id",
        "doc_id",
        "doc_type",
        "IF(only_failures, 'UNDELIVERED', 'REFUSED') AS reason",
        "coalesce(undelivered, attempts) AS failures",
        "last_box_id AS box_id",
    )
