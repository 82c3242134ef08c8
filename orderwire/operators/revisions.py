"""Version changed orders instead of updating them in place: retire the original and create a successor."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderwire import texts
from orderwire.functions.codes import folded, quote, render_template, stable_id
from orderwire.operators.keyed import aggregate, lookup
from orderwire.operators.matching import (
    IS_ORDER_ROW,
    ORDER_KEY,
    ORIGIN_KEY_EXPRS,
    REGISTRY_ORDER_KEY_EXPRS,
)
from orderwire.operators.reconcile import (
    IS_REJECTED,
    LINE_VALUE_COLUMNS,
    reconcile_lines,
)
from orderwire.vocabulary import (
    LINE_OPEN,
    LINE_REJECTED,
    ORDER_DOC_TYPE,
    ORDER_NOT_READY,
)

_SUCCESSOR_ID = stable_id("successor order", "event_id")


def build_order_versions(
    orders: DataFrame, outcomes: DataFrame, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Build an OLD and a NEW row for each changed order, adding source_order_id, version and status_text.

    The OLD row's name is suffixed with ``as_of``. The NEW row takes the order number referenced in the supplier's response.
    """
    sent_names = aggregate(
        registry.filter(IS_ORDER_ROW),
        [*REGISTRY_ORDER_KEY_EXPRS, "doc_id AS order_id"],
        "max_by(doc_name, msg_id) AS sent_name",
    )
    changes = outcomes.filter("outcome = 'CHANGED'").selectExpr(
        "run_id", "event_id", "seq", "order_id", *ORIGIN_KEY_EXPRS
    )
    retired_name_expr = (
        f"concat(name, {quote('_' + as_of.strftime(texts.REVISION_STAMP_FORMAT))})"
    )
    successor_status_expr = render_template(
        texts.SUCCESSOR_ORDER_CREATED, name=retired_name_expr
    )
    return (
        orders.join(
            changes.join(sent_names, [*ORDER_KEY, "order_id"]).drop(*ORDER_KEY),
            "order_id",
        )
        .selectExpr("*", "explode(array('OLD', 'NEW')) AS version")
        .selectExpr(
            "* EXCEPT (order_id, previous_order_id, name, sent_name, status_code)",
            "order_id AS source_order_id",
            f"IF(version = 'OLD', order_id, {_SUCCESSOR_ID}) AS order_id",
            "IF(version = 'OLD', previous_order_id, order_id) AS previous_order_id",
            f"IF(version = 'OLD', {retired_name_expr}, sent_name) AS name",
            f"{ORDER_NOT_READY} AS status_code",
            f"IF(version = 'OLD', {quote(texts.ORDER_RETIRED)}, {successor_status_expr}) AS status_text",
        )
    )


def rename_registry_rows(registry: DataFrame, versions: DataFrame) -> DataFrame:
    """Update retired orders' registry rows with their timestamped names, freeing each order number for its successor."""
    retired_orders = versions.filter("version = 'OLD'").selectExpr(
        "order_id AS doc_id", "name", "true AS retired"
    )
    return lookup(registry, retired_orders, ["doc_id"]).selectExpr(
        "* EXCEPT (doc_name, name, retired)",
        f"(retired AND {IS_ORDER_ROW}) IS TRUE AS renamed",
        "IF(renamed, name, doc_name) AS doc_name",
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build status history rows for the OLD and NEW order versions."""
    return versions.selectExpr(
        "run_id",
        "event_id",
        "order_id AS doc_id",
        f"{quote(folded(ORDER_DOC_TYPE))} AS doc_type",
        "status_text",
        "seq",
    )


def build_successor_lines(
    order_lines: DataFrame, staged_changes: DataFrame
) -> DataFrame:
    """Build one successor order line per response line. Order lines missing from the response are not copied."""
    revised_lines = reconcile_lines(staged_changes).selectExpr(
        "order_id AS source_order_id",
        "line_id AS source_line_id",
        "line_pos",
        f"{_SUCCESSOR_ID} AS order_id",
        f"{stable_id('successor line', 'event_id', 'line_pos')} AS line_id",
        f"IF({IS_REJECTED}, {LINE_REJECTED}, {LINE_OPEN}) AS state_code",
        *(f"new_{column} AS {column}" for column in LINE_VALUE_COLUMNS),
    )
    source_lines = order_lines.drop(
        "order_id", "state_code", *LINE_VALUE_COLUMNS
    ).withColumnRenamed("line_id", "source_line_id")
    return lookup(revised_lines, source_lines, ["source_line_id"], "inner")
