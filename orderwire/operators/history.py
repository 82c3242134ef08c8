"""Summarize the stored documents for each order, whether or not a run has applied them."""

from pyspark.sql import DataFrame

from orderwire.functions.codes import normalize_code
from orderwire.operators import documents
from orderwire.operators.keyed import aggregate
from orderwire.operators.matching import match_orders, order_index


def with_document_history(
    orders: DataFrame, bodies: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add summary columns for each order's responses and advices; all null for an order that has none.

    Documents are attributed to their original order even if it has since been detached.
    """
    headers = documents.parse_responses_and_advices(
        bodies, "status", "document_date", *documents.ORIGIN_FIELDS
    )
    matched = (
        match_orders(headers, order_index(registry, historic=True))
        .filter("order_id IS NOT NULL")
        .selectExpr(
            "order_id",
            "message_id",
            "kind = 'ORDRSP' AS is_response",
            f"IF(kind = 'ORDRSP', {normalize_code('status')}, NULL) AS answer",
            f"{documents.DOCUMENT_DAY} AS day",
        )
    )
    summary = aggregate(
        matched,
        ["order_id"],
        "count_if(is_response) AS responses",
        "count_if(NOT is_response) AS advices",
        "min(day) FILTER (WHERE is_response) AS first_response_date",
        "min(day) FILTER (WHERE NOT is_response) AS first_despatch_date",
        "min(day) FILTER (WHERE answer = 'rejected') AS first_rejection_date",
        "max_by(answer, struct(day, message_id)) FILTER (WHERE is_response) AS last_status",
        "bool_or(answer <=> 'changed') AS was_changed",
        "bool_or(answer <=> 'rejected') AS was_rejected",
    )
    return orders.join(summary, "order_id", "left").selectExpr(
        "*",
        "datediff(first_despatch_date, CAST(order_date AS DATE)) AS lead_days",
        "datediff(first_despatch_date, CAST(due_date AS DATE)) AS days_late",
    )
