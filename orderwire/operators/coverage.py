"""Reconciliation of response lines against order lines."""

from pyspark.sql import DataFrame

from orderwire.functions.codes import normalize_code, distinct_words
from orderwire.operators.documents import explode_lines
from orderwire.operators.keyed import first_per_key, lookup, semi_join
from orderwire.operators.matching import LINE_ORDER, match_lines
from orderwire.operators.pairs import tiled_join
from orderwire.operators.similarity import find_similar_word_sets
from orderwire.sources.scratch import materialize


def _add_omitted_lines(
    joined_lines: DataFrame,
    response_keys: DataFrame,
    responses: DataFrame,
    order_lines: DataFrame,
) -> DataFrame:
    """Label the response lines in ``joined_lines`` as MATCHED or ADDED, and append each response's OMITTED order lines.

    An order line is omitted unless it matches a row of ``response_keys`` on all of that row's columns. This is a full
    outer join written as a left join and an anti-join, so that skewed keys can be split.
    """
    expected_lines = tiled_join(
        order_lines, responses.selectExpr("message_id", "order_id"), ["order_id"]
    )
    omitted_lines = lookup(
        expected_lines,
        response_keys.dropna().distinct(),
        response_keys.columns,
        "left_anti",
    )
    return (
        joined_lines.selectExpr(
            "*", "IF(line_id IS NULL, 'ADDED', 'MATCHED') AS coverage"
        )
        .unionByName(
            omitted_lines.selectExpr("*", "'OMITTED' AS coverage"),
            allowMissingColumns=True,
        )
        .selectExpr(*joined_lines.columns, "coverage")
    )


def coverage_by_gtin(
    responses: DataFrame, order_lines: DataFrame, gtin_type_id: str
) -> DataFrame:
    """Return (message_id, line_pos, line_id, order_id, code, coverage), using the same matching as a processing run."""
    joined_lines = match_lines(
        explode_lines(responses), order_lines, gtin_type_id
    ).selectExpr("message_id", "line_pos", "line_id", "order_id", "gtin AS code")
    keyed_order_lines = order_lines.selectExpr(
        "order_id", "line_id", "identifier_code AS code"
    )
    return _add_omitted_lines(
        joined_lines,
        joined_lines.select("message_id", "line_id"),
        responses,
        keyed_order_lines,
    )


def coverage_by_buyer_code(responses: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return (message_id, line_pos, line_id, order_id, coverage), joining on product; duplicates yield all pairs."""
    keyed_order_lines = order_lines.selectExpr(
        "order_id", "line_id", f"{normalize_code('product_id')} AS product_key"
    )
    response_lines = explode_lines(responses).selectExpr(
        "message_id",
        "line_pos",
        "order_id",
        f"{normalize_code('internal_buyer_code')} AS product_key",
    )
    joined_lines = tiled_join(
        response_lines, keyed_order_lines, ["order_id", "product_key"], "left"
    ).selectExpr("message_id", "line_pos", "line_id", "order_id")
    return _add_omitted_lines(
        joined_lines,
        response_lines.select("message_id", "product_key"),
        responses,
        keyed_order_lines,
    )


def suggest_line_matches(
    lines: DataFrame, order_lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Fuzzy-match each line's description to its order's item names, adding the best ``line_id`` and ``similarity``."""
    tokenized_lines = materialize(
        lines.selectExpr(
            "* EXCEPT (description)", f"{distinct_words('description')} AS words"
        )
    )
    candidates = semi_join(order_lines, tokenized_lines, ["order_id"]).selectExpr(
        "order_id", f"{distinct_words('item_name')} AS words", "line_no", "line_id"
    )
    candidates = materialize(
        first_per_key(candidates, ["order_id", "words"], LINE_ORDER)
    )
    matches = lookup(
        find_similar_word_sets(tokenized_lines, candidates, "order_id", min_similarity),
        candidates.withColumnRenamed("words", "candidate_words"),
        ["order_id", "candidate_words"],
        "inner",
    )
    best_matches = first_per_key(
        matches.drop("candidate_words"),
        ["order_id", "words"],
        f"-similarity, {LINE_ORDER}",
    )
    return lookup(tokenized_lines, best_matches, ["order_id", "words"]).drop(
        "words", "line_no"
    )
