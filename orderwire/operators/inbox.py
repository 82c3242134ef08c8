"""Deduplicate inbox events and route them using only their envelope metadata.

The inbox may hold several copies of an event. The first in feed order, (page_seq, pos), is the canonical record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwire.functions.codes import matches_code, is_one_of
from orderwire.functions.json_text import extract_json_values
from orderwire.functions.provider_payloads import METADATA_PATHS
from orderwire.functions.times import parse_timestamp
from orderwire.operators.keyed import first_per_key
from orderwire.vocabulary import (
    DOCUMENT_TYPES,
    INBOX_MESSAGE,
    MESSAGE_FORMAT,
    NOTICE_TYPES,
    OUTBOX_MESSAGE,
)

COPY_KEY = ("event_id", "page_seq", "pos")
FEED_ORDER = "page_seq, pos"
EVENT_TIME_EXPR = f"{parse_timestamp('event_datetime')} AS event_ts"

# Routes whose message body is fetched. A body of an unknown type is still stored with its event.
HAS_BODY = is_one_of("route", [*DOCUMENT_TYPES, "UNKNOWN_DOC_TYPE"])

IS_INCOMING = matches_code("event_type", INBOX_MESSAGE)
IS_OUTGOING = matches_code("event_type", OUTBOX_MESSAGE)


def with_stored_metadata(copies: DataFrame, wanted: str = "true") -> DataFrame:
    """Keep the ``meta`` struct stored at load time on rows matching the ``wanted`` predicate; set it to null elsewhere."""
    return copies.withColumn("meta", F.expr(f"IF({wanted}, meta, NULL)"))


def with_metadata(copies: DataFrame, wanted: str = "true") -> DataFrame:
    """Like ``with_stored_metadata``, but parse the raw JSON of ``wanted`` rows from files written without ``meta``."""
    parsed_meta = extract_json_values(
        F.expr(f"IF(meta IS NULL AND ({wanted}), event_raw, NULL)"), **METADATA_PATHS
    )
    return copies.withColumn(
        "meta", F.coalesce(F.expr(f"IF({wanted}, meta, NULL)"), parsed_meta)
    )


def deduplicate_events(copies: DataFrame, *columns: str) -> DataFrame:
    """Return event_id, page_seq, pos and ``columns`` from the first copy of each event.

    ``columns`` are projected first, so the raw JSON is not shuffled unless requested.
    """
    return first_per_key(
        copies.selectExpr(*COPY_KEY, *columns), ["event_id"], FEED_ORDER
    )


def positions(copies: DataFrame) -> DataFrame:
    """Select only the columns needed to determine whether an event is pending."""
    return copies.selectExpr(*COPY_KEY, "is_processed")


def get_pending_events(pending_copies: DataFrame, other_copies: DataFrame) -> DataFrame:
    """Return each event's first row in ``pending_copies``, unless a row in ``other_copies`` precedes it.

    ``pending_copies`` have ``is_processed`` false; ``other_copies`` are the ``positions`` of copies where it is true
    or null. A row with only an event_id sorts before any copy.
    """
    copies = pending_copies.unionByName(other_copies, allowMissingColumns=True)
    return first_per_key(
        copies, ["event_id"], f"{FEED_ORDER}, is_processed IS FALSE"
    ).filter("NOT is_processed")


def extract_message_meta(events: DataFrame) -> DataFrame:
    """Add message_id, circulation_id, message_format and document_type. Expects ``meta`` on incoming messages only."""
    return events.selectExpr(
        "* EXCEPT (meta)",
        "meta.message_id",
        "meta.circulation_id",
        "meta.message_format",
        "upper(meta.document_type) AS document_type",
    )


def route_events(events: DataFrame, message_format: str = MESSAGE_FORMAT) -> DataFrame:
    """Add ``route`` to events with message metadata: a document type, ACK_ONLY, or the rejection reason.

    A message that specifies no format is assumed to use the supported one.
    """
    route_expr = f"""CASE WHEN {matches_code("event_type", *NOTICE_TYPES)} THEN 'ACK_ONLY'
                     WHEN {IS_INCOMING} IS NOT TRUE THEN 'UNKNOWN_EVENT_TYPE'
                     WHEN NOT {matches_code("message_format", message_format)} THEN 'UNSUPPORTED_FORMAT'
                     WHEN {matches_code("document_type", *DOCUMENT_TYPES)} THEN rtrim(document_type)
                     ELSE 'UNKNOWN_DOC_TYPE' END"""
    return events.selectExpr("*", f"{route_expr} AS route")


def route_inbox_rows(
    inbox: DataFrame, message_format: str = MESSAGE_FORMAT
) -> DataFrame:
    """Return inbox rows with their event time, metadata and route. Expects ``meta`` on incoming messages only.

    ``event_raw`` is retained only for unknown document types, whose error log entries include it.
    """
    return route_events(extract_message_meta(inbox), message_format).selectExpr(
        *COPY_KEY,
        "is_processed",
        "box_id",
        "event_type",
        EVENT_TIME_EXPR,
        "message_id",
        "circulation_id",
        "message_format",
        "document_type",
        "route",
        "IF(route = 'UNKNOWN_DOC_TYPE', event_raw, NULL) AS event_raw",
    )


def to_notices(copies: DataFrame) -> DataFrame:
    """Convert ``copies`` to notices with ``is_sending`` and the outgoing message's provider-assigned ids from ``meta``."""
    return copies.selectExpr(
        *COPY_KEY,
        "is_processed",
        "box_id",
        EVENT_TIME_EXPR,
        f"{IS_OUTGOING} AS is_sending",
        "meta.sent_message_id AS message_id",
        "meta.sent_circulation_id AS circulation_id",
    )


# Filter and columns (``is_sending``, ``circulation_id``) for the events used to measure an order's response time.
IS_EXCHANGE = f"{IS_OUTGOING} OR {IS_INCOMING}"
EXCHANGE_COLUMNS = (
    f"{IS_OUTGOING} AS is_sending",
    f"""CASE WHEN {IS_OUTGOING} THEN meta.sent_circulation_id
             WHEN {matches_code("meta.document_type", "ORDRSP")} THEN meta.circulation_id END AS circulation_id""",
)


def get_exchange_times(events: DataFrame) -> DataFrame:
    """Return (circulation_id, sent_at, answered_at) for timestamped events with ``EXCHANGE_COLUMNS``.

    Exactly one of the two timestamps is set on each row.
    """
    return events.filter(
        "circulation_id IS NOT NULL AND event_ts IS NOT NULL"
    ).selectExpr(
        "circulation_id",
        "IF(is_sending, event_ts, NULL) AS sent_at",
        "IF(is_sending, NULL, event_ts) AS answered_at",
    )
