"""Dependency keys that match failed events to the incoming rows that may resolve them."""

from pyspark.sql import DataFrame

from orderwire.operators.matching import ORIGIN_KEY_EXPRS

BODY = "concat('body ', box_id, ' ', message_id)"
ORDER_DEPENDENCY = "concat('order ', order_day, ' ', order_number)"
LINES_DEPENDENCY = "concat('lines of ', order_id)"
MASTER_DATA_DEPENDENCY = "'master data'"


def add_missing_dependencies(outcomes: DataFrame) -> DataFrame:
    """Add ``lacks``, the dependency keys that could change each outcome; null if only a new setting or handler could.

    A change with a bad line also depends on its order number, which may later resolve to a different order.
    """
    dependencies_expr = f"""CASE outcome WHEN 'BAD_BODY' THEN array({BODY})
                             WHEN 'ORDER_NOT_FOUND' THEN array({ORDER_DEPENDENCY})
                             WHEN 'LINE_NOT_FOUND' THEN array({ORDER_DEPENDENCY}, {LINES_DEPENDENCY})
                             WHEN 'INVALID_LINE' THEN array({ORDER_DEPENDENCY}, {LINES_DEPENDENCY}, {MASTER_DATA_DEPENDENCY}) END"""
    return outcomes.selectExpr(
        "*", *ORIGIN_KEY_EXPRS, f"array_compact({dependencies_expr}) AS lacks"
    ).drop("order_number", "order_day")
