"""Build goods receipt lines by comparing order lines with despatch advice lines."""

from pyspark.sql import DataFrame

from orderwire.functions.codes import quote, stable_id
from orderwire.functions.numbers import parse_decimal
from orderwire.operators import scans
from orderwire.operators.keyed import aggregate, lookup
from orderwire.operators.matching import attach_units, match_lines
from orderwire.operators.reconcile import reconcile_lines
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

_ORDER_LINE_COLUMNS = (
    "line_id",
    "line_no",
    "product_id",
    "unit_id",
    "identifier_type_id",
    "identifier_code",
    "item_name",
)

_VERDICT_EXPR = """CASE WHEN line_id IS NULL THEN 'NOT_ORDERED'
                   WHEN NOT itemised THEN 'NOT_ITEMISED'
                   WHEN advised IS NULL THEN 'OMITTED'
                   WHEN despatched_quantity < confirmed_quantity THEN 'SHORT'
                   WHEN despatched_quantity > confirmed_quantity THEN 'OVER'
                   WHEN despatched_quantity = confirmed_quantity THEN 'EQUAL'
                   ELSE 'UNKNOWN' END"""


def _apply_prior_run_changes(
    receipt_order_lines: DataFrame, staged_changes: DataFrame
) -> DataFrame:
    """Update each receipt's order lines with the latest volume and price from changes in earlier runs."""
    changes = reconcile_lines(staged_changes).selectExpr(
        "line_id", "run_id", "struct(run_id, line_pos, new_volume, new_price) AS change"
    )
    lines_and_changes = receipt_order_lines.unionByName(
        changes, allowMissingColumns=True
    )
    return (
        add_running_aggregates(
            lines_and_changes,
            ["line_id"],
            ["run_id", "change", "event_id"],
            latest=("max", "change"),
        )
        .filter("change IS NULL")
        .selectExpr(
            "* EXCEPT (change, latest, volume, price)",
            "IF(latest IS NULL, volume, latest.new_volume) AS volume",
            "IF(latest IS NULL, price, latest.new_price) AS price",
        )
    )


def receipt_lines(
    receipts: DataFrame,
    messages: DataFrame,
    order_lines: DataFrame,
    units: DataFrame,
    gtin_type_id: str,
    staged_changes: DataFrame | None = None,
) -> DataFrame:
    """Return one row, with a ``verdict``, for each of a receipt's order lines and unmatched advice lines.

    Quantities are in order units. Advice quantities are summed per order line; the sum is null if any fails to parse.
    If ``receipts`` span several runs, ``staged_changes`` holds the changes not yet applied to ``order_lines``.
    """
    receipts = receipts.select(
        "run_id", "event_id", "receipt_id", "order_id", "message_id", "itemised"
    )
    receipt_order_lines = receipts.join(
        order_lines.select("order_id", *_ORDER_LINE_COLUMNS, "volume", "price"),
        "order_id",
    )
    if scans.is_large(order_lines):
        # The lines are reused several times, so materialize them to avoid rescanning orders that have no receipt.
        order_lines = receipt_order_lines = materialize(
            receipt_order_lines, codec=HIGH_COMPRESSION_CODEC
        )
    advice_lines = (
        messages.filter("order_id IS NOT NULL")
        .selectExpr(
            "message_id", "order_id", "posexplode(advice_lines) AS (line_pos, line)"
        )
        .selectExpr(
            "* EXCEPT (line)",
            "line.gtin",
            f"{parse_decimal('line.despatched_quantity')} AS quantity",
        )
    )
    # Group unmatched advice lines by position so they remain separate rows.
    advice_lines = aggregate(
        match_lines(advice_lines, order_lines, gtin_type_id),
        ["message_id", "line_id", "IF(line_id IS NULL, line_pos, NULL) AS line_pos"],
        "min(gtin) AS advised_gtin",
        "true AS advised",
        "IF(count(quantity) = count(*), try_cast(sum(quantity) AS DECIMAL(18,6)), NULL) AS despatched_quantity",
    )
    if staged_changes is not None:
        receipt_order_lines = _apply_prior_run_changes(
            receipt_order_lines, staged_changes
        )
    compared_lines = lookup(
        attach_units(receipt_order_lines, units),
        advice_lines,
        ["message_id", "line_id"],
    )
    unmatched_lines = receipts.join(
        advice_lines.filter("line_id IS NULL"), "message_id"
    )
    return compared_lines.unionByName(
        unmatched_lines, allowMissingColumns=True
    ).selectExpr(
        "*",
        f"{stable_id('receipt line', 'event_id', 'line_id', 'line_pos')} AS receipt_line_id",
        f"IF(identifier_type_id = {quote(gtin_type_id)}, identifier_code, advised_gtin) AS gtin",
        "try_cast(try_divide(volume, rate) AS DECIMAL(18,6)) AS confirmed_quantity",
        f"{_VERDICT_EXPR} AS verdict",
    )
