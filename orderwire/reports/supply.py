"""Reports on product fill rates and supplier shortfalls."""

import math

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.codes import normalize_code, matches_code
from orderwire.operators import documents
from orderwire.operators.keyed import aggregate, last_per_key
from orderwire.operators.matching import match_orders, order_index
from orderwire.operators.reconcile import IS_CHANGED, IS_REJECTED
from orderwire.sources.warehouse import Warehouse


def product_fill_rate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fill rate (confirmed / ordered quantity) per GTIN and month from each order's latest response."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    responses = documents.responses(
        warehouse.read("bodies"),
        "status",
        "document_date",
        *documents.ORIGIN_FIELDS,
        lines=["line_status", "gtin", "ordered_quantity", "confirmed_quantity"],
    )
    matched_responses = (
        match_orders(responses, order_index(warehouse.read("registry"), historic=True))
        .selectExpr(
            "order_id",
            "message_id",
            "status",
            "lines",
            f"{documents.DOCUMENT_DAY} AS day",
        )
        .filter("order_id IS NOT NULL AND day IS NOT NULL")
    )
    is_rejected = f"{IS_REJECTED} OR {matches_code('status', 'Rejected')}"
    confirmed_quantity_expr = (
        f"IF({is_rejected}, 0, coalesce(confirmed_quantity, ordered_quantity))"
    )
    lines = (
        documents.explode_lines(
            last_per_key(matched_responses, ["order_id"], "day, message_id")
        )
        .filter("gtin IS NOT NULL AND ordered_quantity > 0")
        .selectExpr(
            "*",
            f"least(greatest({confirmed_quantity_expr}, 0), ordered_quantity) AS filled",
        )
    )
    return aggregate(
        lines,
        [f"{normalize_code('gtin')} AS gtin", "trunc(day, 'MONTH') AS response_month"],
        "count(*) AS line_count",
        "count_if(filled < ordered_quantity) AS short_lines",
        "count_if(filled = 0) AS zero_lines",
        "avg(CAST(filled AS DOUBLE) / ordered_quantity) AS fill_rate",
    )


def top_shorted_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    places: int = 5,
) -> DataFrame:
    """Rank each supplier's top ``places`` GTINs by the value that was ordered but not confirmed."""
    lines = documents.response_lines(
        Warehouse(spark, input_dir, output_dir).read("bodies"),
        "line_status",
        "gtin",
        "ordered_quantity",
        "confirmed_quantity",
        "net_price",
        header=["sender_gln"],
    )
    shortfall_expr = f"""CASE WHEN {IS_REJECTED} THEN ordered_quantity
                         WHEN {IS_CHANGED} THEN ordered_quantity - confirmed_quantity END"""
    short_lines = lines.selectExpr("*", f"{shortfall_expr} AS shortfall").filter(
        "sender_gln IS NOT NULL AND gtin IS NOT NULL AND shortfall > 0 AND net_price > 0"
    )
    losses = aggregate(
        short_lines,
        [
            f"{normalize_code('sender_gln')} AS sender_gln",
            f"{normalize_code('gtin')} AS gtin",
        ],
        "count(*) AS short_lines",
        "sum(CAST(shortfall * net_price AS DECIMAL(28,2))) AS lost_value",
    )
    # Spark applies the row_number limit per task before the shuffle, so no task has to hold all of a supplier's GTINs.
    rank_expr = (
        "row_number() OVER (PARTITION BY sender_gln ORDER BY lost_value DESC, gtin)"
    )
    return losses.selectExpr(
        "sender_gln", f"{rank_expr} AS place", "gtin", "short_lines", "lost_value"
    ).filter(f"place <= {places:d}")


def approx_frequent_changed_gtins(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_share: float = 0.001,
) -> DataFrame:
    """Find the GTINs on at least ``min_share`` of the changed and rejected lines, with approximate counts.

    A frequent-items sketch with m counters overestimates by at most 3.5 / m of all lines. It is sized to keep this
    error under a quarter of ``min_share``, so no frequent GTIN is missed and none far below the threshold is reported.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    lines = documents.response_lines(
        Warehouse(spark, input_dir, output_dir).read("bodies"),
        "line_status",
        "gtin",
        header=["status"],
    ).filter(
        f"{matches_code('status', 'Changed')} AND ({IS_CHANGED} OR {IS_REJECTED}) AND gtin IS NOT NULL"
    )
    top_k_expr = f"approx_top_k({normalize_code('gtin')}, {math.ceil(2 / min_share)}, {math.ceil(14 / min_share)})"
    return (
        lines.selectExpr(f"{top_k_expr} AS frequent", "count(*) AS total_lines")
        .selectExpr("inline(frequent) AS (gtin, estimated_lines)", "total_lines")
        .filter(f"estimated_lines / total_lines >= {min_share!r}D")
    )
