"""Validate, quarantine and convert raw JSON string columns."""

from pyspark.sql import DataFrame

from orderwire.functions.codes import quote
from orderwire.functions.json_text import looks_like_json_object, is_json_object
from orderwire.functions.json_tree import object_as_xml


def json_verdict_expr(text_expr: str, is_valid_expr: str) -> str:
    """Return a SQL expression that classifies ``text_expr``. ``is_valid_expr`` is true if it parsed as a JSON object."""
    return f"CASE WHEN {is_valid_expr} THEN 'VALID' WHEN {looks_like_json_object(text_expr)} THEN 'MALFORMED' ELSE 'NON_OBJECT' END"


def validate_payloads(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``verdict``: VALID for a single standard JSON object, MALFORMED for other text in braces, else NON_OBJECT."""
    return df.withColumn("_valid", is_json_object(column)).selectExpr(
        "* EXCEPT (_valid)", f"{json_verdict_expr(column, '_valid')} AS verdict"
    )


def build_quarantine_rows(
    rejected_rows: DataFrame,
    source_table: str,
    key_expr: str,
    verdict_expr: str = "verdict",
) -> DataFrame:
    """Project ``rejected_rows`` from ``source_table`` to the quarantine schema, deduplicated on ``key_expr``."""
    return rejected_rows.selectExpr(
        f"{quote(source_table)} AS source",
        f"CAST({key_expr} AS STRING) AS record_id",
        f"{verdict_expr} AS verdict",
        "payload",
    ).dropDuplicates(["record_id"])


def json_to_xml(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``xml`` by converting a JSON column with an arbitrary schema.

    Text not enclosed in braces yields an empty root element. Text in braces that cannot be converted yields null.
    """
    return df.withColumn("_converted", object_as_xml(column)).selectExpr(
        "* EXCEPT (_converted)",
        f"coalesce(_converted, IF({looks_like_json_object(column)}, NULL, '<root></root>')) AS xml",
    )
