"""Read-only analysis of Changed responses. Each is evaluated independently against the current tables."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators import coverage, matching, reconcile
from orderwire.operators.documents import explode_lines
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Warehouse


def _read_changed_responses(warehouse: Warehouse, *line_fields: str) -> DataFrame:
    return matching.get_changed_responses(
        warehouse.read("bodies"), warehouse.read("registry"), line_fields
    )


def _compare(
    warehouse: Warehouse, changes: DataFrame, *order_line_columns: str
) -> DataFrame:
    return reconcile.compare_lines(
        changes,
        warehouse.read("order_lines"),
        warehouse.read("products"),
        warehouse.read("measure_units"),
        warehouse.settings.gtin_type_id,
        *order_line_columns,
    )


def _read_unmatched_lines(warehouse: Warehouse, *line_fields: str) -> DataFrame:
    lines = explode_lines(
        _read_changed_responses(warehouse, "gtin", *line_fields)
    ).drop("line")
    return matching.get_unmatched_lines(
        lines, warehouse.read("order_lines"), warehouse.settings.gtin_type_id
    )


def supplier_line_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the order line changes requested by suppliers, with old and new quantity and price in base units."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    compared = _compare(
        warehouse,
        _read_changed_responses(warehouse, *reconcile.RESPONSE_FIELDS),
        "volume",
        "price",
        "comment",
    )
    convertible_changes = compared.filter(
        f"{reconcile.IS_CHANGED} AND product_known AND rate != 0"
    )
    return reconcile.describe_changes(convertible_changes).selectExpr(
        "message_id",
        "line_pos",
        "order_id",
        "line_id",
        "volume AS old_volume",
        "offered_volume AS new_volume",
        "price AS old_price",
        "offered_price AS new_price",
        "offered_vat AS new_vat",
        "quantity_changed",
        "price_changed",
        "note",
    )


def gate_changed_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each Changed response and return its verdict with counts of unmatched and invalid lines."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    changes = materialize(
        _read_changed_responses(warehouse, *reconcile.RESPONSE_FIELDS)
    )
    return (
        changes.drop("lines")
        .join(
            reconcile.validate_messages(_compare(warehouse, changes)),
            "message_id",
            "left",
        )
        .fillna(
            {
                "line_count": 0,
                "unmatched_lines": 0,
                "invalid_lines": 0,
                "verdict": "PASS",
            }
        )
    )


def line_coverage_by_gtin(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the matched, added and omitted lines of each Changed response, matching on GTIN."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    changes = materialize(_read_changed_responses(warehouse, "gtin"))
    return coverage.coverage_by_gtin(
        changes, warehouse.read("order_lines"), warehouse.settings.gtin_type_id
    )


def line_coverage_by_buyer_code(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the matched, added and omitted lines of each Changed response, matching on the buyer's product code."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    changes = materialize(_read_changed_responses(warehouse, "internal_buyer_code"))
    return coverage.coverage_by_buyer_code(changes, warehouse.read("order_lines"))


def match_by_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the product in the supplier's catalog for each response line whose GTIN is not on the order."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return matching.match_by_catalog(
        _read_unmatched_lines(warehouse).selectExpr(
            "message_id", "line_pos", "order_id", "gtin"
        ),
        warehouse.read("purchase_orders"),
        warehouse.read("order_lines"),
        warehouse.read("partner_items"),
        warehouse.settings.gtin_type_id,
    )


def suggest_lines_by_description(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Suggest an order line by description similarity for each response line whose GTIN is not on the order.

    The score is the Jaccard similarity of the two texts' word sets.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    suggestions = coverage.suggest_line_matches(
        _read_unmatched_lines(warehouse, "description"),
        warehouse.read("order_lines"),
        min_similarity,
    )
    return suggestions.selectExpr(
        "message_id", "line_pos", "order_id", "line_id", "similarity"
    )
