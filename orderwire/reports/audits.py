"""Data quality checks on supplier documents, covering issues that a processing run does not detect."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.codes import (
    explode_true_conditions,
    normalize_code,
    matches_code,
    quote,
)
from orderwire.functions.numbers import parse_decimal
from orderwire.functions.times import parse_date
from orderwire.operators import documents, matching
from orderwire.operators.keyed import first_per_key, lookup
from orderwire.operators.reconcile import IS_CHANGED
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Warehouse

# Response line checks: rule name -> (amount column, SQL expression for its expected value).
_AMOUNT_RULES = {
    "NET": ("net_amount", "confirmed_quantity * net_price"),
    "VAT": ("vat_amount", "net_amount * CAST(vat_rate * 0.01 AS DECIMAL(18,8))"),
    "GROSS": ("amount", "net_amount + vat_amount"),
}


def check_recipient(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find documents whose recipient GLN is MISSING or matches none of our mailboxes (FOREIGN)."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    mailbox_glns = warehouse.read("boxes").selectExpr(f"{normalize_code('gln')} AS gln")
    return (
        documents.parse_envelopes(
            warehouse.read("bodies"), "sender_gln", "recipient_gln"
        )
        .selectExpr("*", f"{normalize_code('recipient_gln')} AS gln")
        .join(mailbox_glns, "gln", "left_anti")
        .selectExpr("* EXCEPT (gln)", "IF(gln != '', 'FOREIGN', 'MISSING') AS reason")
    )


def check_sender(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find responses and advices whose sender GLN is MISSING or does not match the order's supplier (FOREIGN).

    A run matches only on order number and date, so it would still apply such a document to the order. Orders with
    an unknown supplier or supplier GLN cannot be checked.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    headers = documents.parse_responses_and_advices(
        warehouse.read("bodies"), "sender_gln", *documents.ORIGIN_FIELDS
    )
    partner_glns = (
        warehouse.read("partners")
        .selectExpr("partner_id", "gln AS partner_gln")
        .dropna()
    )
    suppliers = (
        warehouse.read("purchase_orders")
        .selectExpr("order_id", "partner_id")
        .join(partner_glns, "partner_id")
    )
    matched = matching.match_orders(
        headers, matching.order_index(warehouse.read("registry"), historic=True)
    )
    return (
        lookup(matched, suppliers, ["order_id"], "inner")
        .filter(
            f"{normalize_code('sender_gln')} IS DISTINCT FROM {normalize_code('partner_gln')}"
        )
        .selectExpr(
            "message_id",
            "kind",
            "order_id",
            "partner_id",
            "partner_gln",
            "sender_gln",
            f"IF({normalize_code('sender_gln')} != '', 'FOREIGN', 'MISSING') AS reason",
        )
    )


def line_amount_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find response lines whose net, VAT or gross amount is off by more than 0.01.

    A run copies these amounts without validating them.
    """
    lines = documents.response_lines(
        Warehouse(spark, input_dir, output_dir).read("bodies"),
        "confirmed_quantity",
        "net_price",
        "net_amount",
        "vat_rate",
        "vat_amount",
        "amount",
    )
    checks = ", ".join(
        f"struct({quote(rule)} AS rule, {amount_col} AS stated, CAST({expected_expr} AS DECIMAL(28,2)) AS expected)"
        for rule, (amount_col, expected_expr) in _AMOUNT_RULES.items()
    )
    return lines.selectExpr(
        "message_id", "line_pos", f"inline(array({checks}))"
    ).filter("abs(stated - expected) > 0.01")


def unit_and_pack_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find changed lines with a unit mismatch (UNIT) or a quantity that is not a multiple of the pack size (PACK).

    A run would convert a line incorrectly if its confirmed unit differs from the ordered unit.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    fields = [
        "line_status",
        "gtin",
        "confirmed_quantity",
        "confirmed_unit",
        "one_place_quantity",
    ]
    changes = matching.get_changed_responses(
        warehouse.read("bodies"), warehouse.read("registry"), fields
    )
    lines = documents.explode_lines(changes).filter(IS_CHANGED)
    lines = matching.match_lines(
        lines, warehouse.read("order_lines"), warehouse.settings.gtin_type_id, "unit_id"
    )
    problem_conditions = {
        "UNIT": f"{normalize_code('confirmed_unit')} != {normalize_code('unit_code')}",
        "PACK": "pack_size > 0 AND try_mod(confirmed_quantity, pack_size) != 0",
    }
    return (
        matching.attach_units(
            lines.filter("line_id IS NOT NULL"), warehouse.read("measure_units")
        )
        .selectExpr("*", f"{parse_decimal('one_place_quantity')} AS pack_size")
        .selectExpr(
            "message_id",
            "line_pos",
            f"{explode_true_conditions(problem_conditions)} AS problem",
            "line_id",
            "confirmed_unit AS message_unit",
            "unit_code AS order_unit",
            "confirmed_quantity",
            "pack_size",
        )
    )


def shelf_life_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag confirmed goods whose shelf life is INCONSISTENT, EXPIRED or SHORT (less than two thirds remaining)."""
    lines = documents.response_lines(
        Warehouse(spark, input_dir, output_dir).read("bodies"),
        "line_status",
        "gtin",
        "expire_date",
        "manufacturing_date",
        header=["document_date"],
    )
    problem_expr = """CASE WHEN total_days < days_left OR total_days < 0 THEN 'INCONSISTENT'
                      WHEN days_left <= 0 THEN 'EXPIRED'
                      WHEN 3 * days_left < 2 * total_days THEN 'SHORT' END"""
    return (
        lines.filter(matches_code("line_status", "Accepted", "Changed"))
        .selectExpr("*", f"{parse_date('expire_date')} AS expires")
        .selectExpr(
            "message_id",
            "line_pos",
            "gtin",
            f"datediff(expires, {documents.DOCUMENT_DAY}) AS days_left",
            f"datediff(expires, {parse_date('manufacturing_date')}) AS total_days",
            f"{problem_expr} AS problem",
        )
        .dropna(subset=["days_left", "problem"])
    )


def duplicate_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find documents that a supplier sent under multiple message IDs, and flag whether their content matches."""
    bodies = Warehouse(spark, input_dir, output_dir).read("bodies")
    document_key = ["kind", "sender", "number", "day"]
    supplier_docs = materialize(
        documents.parse_responses_and_advices(
            bodies, "sender_gln", "number", "document_date", digest=True
        )
        .selectExpr(
            "message_id",
            "digest",
            "kind",
            f"{normalize_code('sender_gln')} AS sender",
            f"{normalize_code('number')} AS number",
            f"{documents.DOCUMENT_DAY} AS day",
        )
        .dropna()
    )
    duplicate_groups = (
        first_per_key(
            supplier_docs, document_key, "message_id", "count(*) AS group_size"
        )
        .filter("group_size > 1")
        .withColumnsRenamed(
            {"message_id": "group_message_id", "digest": "group_digest"}
        )
    )
    return lookup(supplier_docs, duplicate_groups, document_key, "inner").selectExpr(
        "message_id",
        "kind",
        "group_message_id",
        "group_size",
        "digest = group_digest AS same_content",
    )
