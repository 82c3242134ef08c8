"""Reconcile the lines of a Changed response with the corresponding order lines.

Suppliers send quantities and prices in order units; order lines store them in base units. The conversion
always uses the rate of the order line's unit, regardless of the unit given in the message.
"""

from pyspark.sql import DataFrame

from orderwire import texts
from orderwire.functions.codes import (
    normalize_code,
    matches_code,
    quote,
    render_template,
)
from orderwire.functions.numbers import multiply_with_remainder, format_two_decimals
from orderwire.operators.documents import explode_lines
from orderwire.operators.keyed import aggregate, last_per_key, lookup
from orderwire.operators.matching import enrich_lines, match_lines
from orderwire.operators.running import add_running_aggregates

# The response line fields that reconciliation reads, and the order line columns that it may update.
RESPONSE_FIELDS = (
    "line_status",
    "gtin",
    "confirmed_quantity",
    "net_price",
    "net_amount",
    "vat_rate",
    "vat_amount",
)
AMOUNT_COLUMNS = ("price", "net_sum", "vat", "vat_sum")
LINE_VALUE_COLUMNS = ("volume", *AMOUNT_COLUMNS)

# Sentinel rate for VAT-exempt goods.
_NO_VAT = "NOT_APPLICABLE"

IS_CHANGED = matches_code("line_status", "Changed")
IS_REJECTED = matches_code("line_status", "Rejected")


def normalize_units(lines: DataFrame) -> DataFrame:
    """Add ``offered_<column>`` for each of ``LINE_VALUE_COLUMNS``: the supplier's value in the stored unit and type."""
    return lines.selectExpr(
        "*",
        "try_cast(confirmed_quantity * rate AS DECIMAL(18,6)) AS offered_volume",
        "try_cast(try_divide(net_price, rate) AS DECIMAL(30,10)) AS offered_price",
        "try_cast(net_amount AS DECIMAL(18,4)) AS offered_net_sum",
        "try_cast(vat_rate * 0.01 AS DECIMAL(18,3)) AS offered_vat",
        "try_cast(vat_amount AS DECIMAL(18,4)) AS offered_vat_sum",
    )


def compare_lines(
    responses: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    units: DataFrame,
    gtin_type_id: str,
    *order_line_columns: str,
) -> DataFrame:
    """Return one row per response line with its ``order_line_columns``, the offered values and ``is_invalid``.

    A matched line is invalid if its master data is missing, or if it is Changed and its values cannot be
    stored. Prices and amounts are optional, but must be parseable when present.
    """
    parse_failed_expr = f"""(line.net_price IS NOT NULL AND offered_price IS NULL)
                  OR (line.net_amount IS NOT NULL AND offered_net_sum IS NULL)
                  OR (NOT {matches_code("line.vat_rate", _NO_VAT)} AND offered_vat IS NULL)
                  OR (line.vat_amount IS NOT NULL AND offered_vat_sum IS NULL)"""
    is_invalid_expr = f"""line_id IS NOT NULL AND (product_known IS NULL OR unit_known IS NULL
                  OR ({IS_CHANGED} AND (rate = 0 OR offered_volume IS NULL OR {parse_failed_expr})))"""
    matched_lines = match_lines(
        explode_lines(responses),
        order_lines,
        gtin_type_id,
        "product_id",
        "unit_id",
        *order_line_columns,
    )
    return normalize_units(enrich_lines(matched_lines, products, units)).selectExpr(
        "* EXCEPT (line)", f"({is_invalid_expr}) IS TRUE AS is_invalid"
    )


def validate_messages(compared_lines: DataFrame) -> DataFrame:
    """Return line counts and a ``verdict`` for each message that has lines. Any unmatched or invalid line fails it."""
    return aggregate(
        compared_lines,
        ["message_id"],
        "count(*) AS line_count",
        "count_if(line_id IS NULL) AS unmatched_lines",
        "count_if(is_invalid) AS invalid_lines",
    ).selectExpr(
        "*",
        """CASE WHEN unmatched_lines > 0 THEN 'LINE_NOT_FOUND'
                WHEN invalid_lines > 0 THEN 'INVALID_LINE'
                ELSE 'PASS' END AS verdict""",
    )


def describe_changes(lines: DataFrame) -> DataFrame:
    """Add ``quantity_changed``, ``price_changed`` and a ``note`` for the buyer, expressed in order units.

    Values are compared before rounding, so the old and new price in a note may look identical.
    """
    unit_price, unit_price_remainder = multiply_with_remainder("price", "rate")
    quantity_note_expr = render_template(
        texts.QUANTITY_CHANGE,
        old=format_two_decimals("try_divide(volume, rate)"),
        new=format_two_decimals("confirmed_quantity"),
    )
    price_note_expr = render_template(
        texts.PRICE_CHANGE,
        old=format_two_decimals(unit_price),
        new=format_two_decimals("net_price"),
    )
    note_expr = f"""CASE {normalize_code("line_status")}
        WHEN 'changed' THEN concat(
            {quote(texts.LINE_CHANGED)}, IF(quantity_changed, {quantity_note_expr}, ''), IF(price_changed, {price_note_expr}, ''))
        WHEN 'rejected' THEN {quote(texts.LINE_REJECTED)}
        WHEN 'accepted' THEN {quote(texts.LINE_ACCEPTED)}
        ELSE comment END"""
    return lines.selectExpr(
        "*",
        "(volume != confirmed_quantity * rate) IS TRUE AS quantity_changed",
        f"(net_price IS NOT NULL AND ({unit_price} != net_price OR {unit_price_remainder} != 0)) IS TRUE AS price_changed",
        f"{note_expr} AS note",
    )


def reconcile_lines(lines: DataFrame) -> DataFrame:
    """Add ``new_<column>`` for each of ``LINE_VALUE_COLUMNS``.

    Changed lines take all offered values, including nulls. Rejected lines get zero volume but keep their amounts.
    """
    return lines.selectExpr(
        "*",
        f"CASE WHEN {IS_CHANGED} THEN offered_volume WHEN {IS_REJECTED} THEN 0 ELSE volume END AS new_volume",
        *(
            f"IF({IS_CHANGED}, offered_{column}, {column}) AS new_{column}"
            for column in AMOUNT_COLUMNS
        ),
    )


def carry_changes_forward(lines: DataFrame) -> DataFrame:
    """Forward-fill each line's stored values from earlier events when an order is changed more than once."""
    latest_per_event = last_per_key(
        reconcile_lines(lines).selectExpr(
            "line_id",
            "event_id",
            "seq",
            "line_pos",
            "line_status",
            *(f"new_{c} AS {c}" for c in LINE_VALUE_COLUMNS),
        ),
        ["line_id", "event_id"],
        "line_pos",
    )
    prior_values = add_running_aggregates(
        latest_per_event,
        ["line_id"],
        ["seq"],
        left_volume=(
            "max",
            f"IF({IS_CHANGED} OR {IS_REJECTED}, struct(seq, volume), NULL)",
        ),
        left_amounts=(
            "max",
            f"IF({IS_CHANGED}, struct(seq, {', '.join(AMOUNT_COLUMNS)}), NULL)",
        ),
    ).selectExpr("line_id", "event_id", "left_volume", "left_amounts")
    return lookup(lines, prior_values, ["line_id", "event_id"]).selectExpr(
        f"* EXCEPT (left_volume, left_amounts, {', '.join(LINE_VALUE_COLUMNS)})",
        "IF(left_volume IS NULL, volume, left_volume.volume) AS volume",
        *(
            f"IF(left_amounts IS NULL, {column}, left_amounts.{column}) AS {column}"
            for column in AMOUNT_COLUMNS
        ),
    )
