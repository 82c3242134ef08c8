"""Match references to orders, order lines, sent documents and mailboxes.

Each match first deduplicates the lookup table on the join key, so ambiguous master data resolves
deterministically and never causes join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderwire.functions.codes import normalize_code, matches_code, quote
from orderwire.functions.times import parse_date
from orderwire.operators import documents
from orderwire.operators.keyed import (
    aggregate,
    first_per_key,
    last_per_key,
    lookup,
    semi_join,
)
from orderwire.sources.schemas import REGISTRY_ORDER_KEY_EXPRS, REGISTRY_MSG_KEY_EXPR
from orderwire.vocabulary import ORDER_DOC_TYPE

IS_ORDER_ROW = matches_code("doc_type", ORDER_DOC_TYPE)

# Documents reference an order by its number and calendar date.
ORDER_KEY = ["order_number", "order_day"]
ORIGIN_KEY_EXPRS = [
    f"{normalize_code('origin_number')} AS order_number",
    f"{parse_date('origin_date')} AS order_day",
]

# Status reports reference a sent message by its id.
REPORT_KEY_EXPR = f"{normalize_code('sent_msg_id')} AS msg_key"

# Sort order that breaks ties when several order lines match.
LINE_ORDER = "line_no IS NULL, line_no, line_id"


def order_index(registry: DataFrame, historic: bool = False) -> DataFrame:
    """Return the maximum ``order_id`` per order number and day, or null if all rows for the key are detached.

    With ``historic``, detached rows fall back to their original order id.
    """
    order_id_expr = "coalesce(doc_id, doc_id_original)" if historic else "doc_id"
    return aggregate(
        registry.filter(IS_ORDER_ROW),
        REGISTRY_ORDER_KEY_EXPRS,
        f"max({order_id_expr}) AS order_id",
    )


def build_order_index_with_detached(
    registry: DataFrame, detached_orders: DataFrame
) -> DataFrame:
    """Build an ``order_index`` in which ``detached_orders`` (order_number, order_day, doc_id) retain their keys.

    Documents for a detached order stay unmatched until it is resent, instead of matching another order with the same key.
    """
    attached_orders = registry.filter(
        f"{IS_ORDER_ROW} AND doc_id IS NOT NULL"
    ).selectExpr(*REGISTRY_ORDER_KEY_EXPRS, "doc_id", "true AS live")
    all_orders = attached_orders.union(
        detached_orders.selectExpr(*ORDER_KEY, "doc_id", "false")
    )
    return aggregate(
        all_orders,
        ORDER_KEY,
        "max_by(IF(live, doc_id, NULL), struct(doc_id, live)) AS order_id",
    )


def filter_registry_by_order_number(
    headers: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the registry rows whose document number matches an origin_number in ``headers``."""
    return _semi_join_on_code(registry, "doc_name", headers, "origin_number")


def filter_registry_by_msg_id(
    report_items: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the registry rows whose msg_id matches a sent_msg_id in ``report_items``."""
    return _semi_join_on_code(registry, "msg_id", report_items, "sent_msg_id")


def _semi_join_on_code(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    right_codes = right.selectExpr(f"{normalize_code(right_column)} AS _code")
    left_with_code = left.selectExpr("*", f"{normalize_code(left_column)} AS _code")
    return semi_join(left_with_code, right_codes, ["_code"]).drop("_code")


def lines_of(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the order lines whose order_id appears in ``orders``."""
    return semi_join(order_lines, orders, ["order_id"])


def match_orders(headers: DataFrame, order_lookup: DataFrame) -> DataFrame:
    """Add ``order_id`` by looking up origin_number and origin_date in an ``order_index``; null if unmatched."""
    return lookup(
        headers.selectExpr("*", *ORIGIN_KEY_EXPRS), order_lookup, ORDER_KEY
    ).drop(*ORDER_KEY)


def explain_matches(headers: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``order_id`` and ``result``: MATCHED, NO_REFERENCE, DETACHED, WRONG_DATE or UNKNOWN_NUMBER."""
    order_lookup = order_index(registry).selectExpr("*", "true AS date_fits")
    known_numbers = order_lookup.selectExpr(
        "order_number", "true AS number_known"
    ).distinct()
    result_expr = """CASE WHEN order_id IS NOT NULL THEN 'MATCHED'
                     WHEN order_number IS NULL OR order_day IS NULL THEN 'NO_REFERENCE'
                     WHEN date_fits THEN 'DETACHED'
                     WHEN number_known THEN 'WRONG_DATE'
                     ELSE 'UNKNOWN_NUMBER' END"""
    joined = lookup(
        lookup(headers.selectExpr("*", *ORIGIN_KEY_EXPRS), order_lookup, ORDER_KEY),
        known_numbers,
        ["order_number"],
    )
    return joined.selectExpr(*headers.columns, "order_id", f"{result_expr} AS result")


def get_changed_responses(
    bodies: DataFrame, registry: DataFrame, line_fields: Sequence[str]
) -> DataFrame:
    """Return (message_id, order_id, lines) for each response with status Changed that matches an order."""
    changed_responses = documents.responses(
        bodies, "status", *documents.ORIGIN_FIELDS, lines=line_fields
    ).filter(matches_code("status", "Changed"))
    return (
        match_orders(changed_responses, order_index(registry))
        .filter("order_id IS NOT NULL")
        .selectExpr("message_id", "order_id", "lines")
    )


def line_gtin_expr(gtin_type_id: str) -> str:
    """Return a SQL expression for an order line's normalized GTIN; null for other identifier types."""
    return f"IF(identifier_type_id = {quote(gtin_type_id)}, {normalize_code('identifier_code')}, NULL)"


def build_line_index(
    order_lines: DataFrame, gtin_type_id: str, *columns: str
) -> DataFrame:
    """Build a lookup table of (order_id, gtin_key, line_id, ``columns``) with one line per order and GTIN."""
    gtin_lines = order_lines.filter(
        f"identifier_type_id = {quote(gtin_type_id)} AND identifier_code IS NOT NULL"
    )
    keyed_lines = gtin_lines.selectExpr(
        "order_id",
        f"{normalize_code('identifier_code')} AS gtin_key",
        "line_no",
        "line_id",
        *columns,
    )
    return first_per_key(keyed_lines, ["order_id", "gtin_key"], LINE_ORDER).drop(
        "line_no"
    )


def match_lines(
    lines: DataFrame, order_lines: DataFrame, gtin_type_id: str, *columns: str
) -> DataFrame:
    """Match response lines to order lines by GTIN, adding ``line_id`` and ``columns``; null if unmatched."""
    line_index = build_line_index(order_lines, gtin_type_id, *columns)
    keyed_lines = lines.selectExpr("*", f"{normalize_code('gtin')} AS gtin_key")
    return lookup(keyed_lines, line_index, ["order_id", "gtin_key"]).drop("gtin_key")


def get_unmatched_lines(
    lines: DataFrame, order_lines: DataFrame, gtin_type_id: str
) -> DataFrame:
    """Return the response lines whose GTIN is not on their order."""
    order_gtins = order_lines.selectExpr(
        "order_id", f"{line_gtin_expr(gtin_type_id)} AS gtin_key"
    ).distinct()
    keyed_lines = lines.selectExpr("*", f"{normalize_code('gtin')} AS gtin_key")
    return lookup(keyed_lines, order_gtins, ["order_id", "gtin_key"], "left_anti").drop(
        "gtin_key"
    )


def attach_units(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``unit_known``, ``unit_code`` and ``rate`` (base units per order unit) by ``unit_id``."""
    unit_lookup = units.selectExpr(
        "unit_id", "true AS unit_known", "code AS unit_code", "rate"
    )
    return lines.join(unit_lookup, "unit_id", "left")


def enrich_lines(lines: DataFrame, products: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``product_known`` and the ``attach_units`` columns. Lines missing master data are kept with null flags."""
    product_lookup = products.selectExpr("product_id", "true AS product_known")
    return attach_units(lines.join(product_lookup, "product_id", "left"), units)


def build_sent_message_index(registry: DataFrame) -> DataFrame:
    """Return (msg_key, doc_id, doc_type) per sent message, keeping the highest msg_id when normalized ids collide."""
    sent_messages = registry.selectExpr(
        REGISTRY_MSG_KEY_EXPR, "msg_id", "doc_id", "doc_type"
    )
    return last_per_key(sent_messages, ["msg_key"], "msg_id").drop("msg_id")


def match_status_reports(report_items: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``doc_id`` and ``doc_type`` of the message referenced by ``sent_msg_id``, regardless of document type."""
    return lookup(
        report_items.selectExpr("*", REPORT_KEY_EXPR),
        build_sent_message_index(registry),
        ["msg_key"],
    ).drop("msg_key")


def match_outbox_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the sent document's ``doc_id`` and ``doc_type``, joining on the provider's message and circulation ids."""
    join_keys = ["message_id", "circulation_id"]
    sent_messages = registry.filter(
        "doc_id IS NOT NULL AND doc_type IS NOT NULL"
    ).selectExpr(*join_keys, "doc_id", "doc_type", "msg_id")
    return lookup(
        events,
        last_per_key(sent_messages, join_keys, "doc_id, msg_id").drop("msg_id"),
        join_keys,
    )


def get_catalog_gtins(partner_items: DataFrame, gtin_type_id: str) -> DataFrame:
    """Return (partner_id, product_id, gtin_key) for every GTIN in a supplier catalog, including duplicates."""
    return (
        partner_items.selectExpr("partner_id", "product_id", "inline(identifiers)")
        .filter(f"identifier_type_id = {quote(gtin_type_id)} AND code IS NOT NULL")
        .selectExpr("partner_id", "product_id", f"{normalize_code('code')} AS gtin_key")
    )


def match_by_catalog(
    lines: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    partner_items: DataFrame,
    gtin_type_id: str,
) -> DataFrame:
    """Look up each response line's GTIN in the catalog of the order's supplier.

    Adds ``candidates`` (the number of products with that GTIN), ``product_id`` (the lowest of their ids) and
    ``line_id`` (the order line for that product).
    """
    catalog_gtins = (
        get_catalog_gtins(partner_items, gtin_type_id)
        .filter("product_id IS NOT NULL")
        .distinct()
    )
    catalog = aggregate(
        catalog_gtins,
        ["partner_id", "gtin_key"],
        "count(*) AS listed",
        "min(product_id) AS product_id",
    )
    product_lines = order_lines.selectExpr(
        "order_id", "product_id", "line_no", "line_id"
    )

    joined = lines.join(orders.selectExpr("order_id", "partner_id"), "order_id", "left")
    joined = lookup(
        joined.selectExpr("*", f"{normalize_code('gtin')} AS gtin_key"),
        catalog,
        ["partner_id", "gtin_key"],
    )
    joined = lookup(
        joined,
        first_per_key(product_lines, ["order_id", "product_id"], LINE_ORDER),
        ["order_id", "product_id"],
    )
    return joined.selectExpr(
        *lines.columns, "coalesce(listed, 0) AS candidates", "product_id", "line_id"
    )


def resolve_mailboxes(
    df: DataFrame, partners: DataFrame, default_box_id: str | None
) -> DataFrame:
    """Join on ``partner_id`` to add the supplier's GLN, name, ``box_id`` (or the default) and ``is_default``."""
    partner_lookup = partners.selectExpr(
        "partner_id",
        "box_id AS own_box_id",
        "gln AS partner_gln",
        "name AS partner_name",
    )
    return df.join(partner_lookup, "partner_id", "left").selectExpr(
        "* EXCEPT (own_box_id)",
        f"coalesce(own_box_id, {quote(default_box_id)}) AS box_id",
        "own_box_id IS NULL AS is_default",
    )
