"""Suffix array and longest common prefix (LCP) array construction using only DataFrame operations.

The input has one row (doc, pos, symbol) per symbol. A *string* is a maximal run of consecutive positions in a doc,
and a suffix ends where its string ends. A suffix's *rank* is the number of smaller suffixes, so ties share a rank.

Suffixes are counted with aggregations and assigned ranks with joins, so any number of identical suffixes is supported.
"""

from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame

from orderwire.operators.keyed import aggregate, lookup
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _rank_by_prefix(symbols: DataFrame, prefix_len: int) -> DataFrame:
    """Rank suffixes by their first ``prefix_len`` symbols. ``agreed`` is the LCP with the next smaller suffix."""
    by_string = "PARTITION BY doc, string"
    with_prefixes = materialize(
        symbols.selectExpr(
            "*", "pos - row_number() OVER (PARTITION BY doc ORDER BY pos) AS string"
        ).selectExpr(
            "*",
            f"count(*) OVER ({by_string}) AS string_length",
            f"max(pos) OVER ({by_string}) - pos + 1 AS remaining",
            f"collect_list(symbol) OVER ({by_string} ORDER BY pos ROWS BETWEEN CURRENT ROW AND {prefix_len - 1} FOLLOWING) head",
        )
    )
    prefix_counts = aggregate(with_prefixes, ["head"], "count(*) AS n").selectExpr(
        "0 AS everything", "*"
    )
    prefix_ranks = add_running_aggregates(
        prefix_counts,
        ["everything"],
        ["head"],
        smaller=("sum", "n"),
        previous=("max", "head"),
    ).selectExpr(
        "head",
        "coalesce(smaller, 0) AS rank",
        "coalesce(array_position(zip_with(head, previous, (a, b) -> a <=> b), false) - 1, 0) AS agreed",
    )
    return materialize(
        lookup(with_prefixes, prefix_ranks, ["head"], "inner").drop("head")
    )


def _prefix_doubling_step(
    suffixes: DataFrame, prefix_len: int, bucket_width: int
) -> DataFrame:
    """Refine ranks based on ``prefix_len`` symbols into ranks based on twice as many.

    A suffix's rank increases by the number of tied suffixes that have a smaller rank ``prefix_len`` positions ahead.
    If its rank changes, its LCP with its new predecessor is at least ``prefix_len`` and less than twice that.
    Running counts are bucketed by the lookahead rank to limit each window partition to about ``bucket_width`` rows.
    """
    with_next_rank = suffixes.selectExpr(
        "*",
        f"CASE WHEN remaining > {prefix_len} THEN lead(rank, {prefix_len}) OVER (PARTITION BY doc ORDER BY pos)"
        f" WHEN remaining = {prefix_len} THEN -1 END AS next",
    )
    pair_counts = aggregate(
        with_next_rank.filter("next IS NOT NULL"), ["rank", "next"], "count(*) AS n"
    ).selectExpr("rank", f"next DIV {bucket_width} AS slice", "next", "n")
    bucket_offsets = aggregate(
        pair_counts, ["rank", "slice"], "sum(n) AS n"
    ).selectExpr(
        "rank",
        "slice",
        "NULL AS next",
        f"sum(n) OVER (PARTITION BY rank ORDER BY slice {_PRECEDING_ROWS_FRAME}) AS n",
    )
    rank_increments = (
        pair_counts.union(bucket_offsets.filter("n IS NOT NULL"))
        .selectExpr(
            "rank",
            "next",
            f"sum(n) OVER (PARTITION BY rank, slice ORDER BY next {_PRECEDING_ROWS_FRAME}) AS move",
        )
        .filter("next IS NOT NULL AND move IS NOT NULL")
    )
    return materialize(
        lookup(with_next_rank, rank_increments, ["rank", "next"]).selectExpr(
            "* EXCEPT (rank, next, move, agreed)",
            "rank + coalesce(move, 0) AS rank",
            f"IF(move IS NULL, agreed, {prefix_len}) AS agreed",
        )
    )


def _compute_lcp(suffixes: DataFrame, initial_prefix_len: int) -> DataFrame:
    """Return (rank, lcp) for each distinct suffix.

    Below ``initial_prefix_len``, ``agreed`` is the exact LCP; otherwise the LCP is between ``agreed`` and twice that.
    Pairs of adjacent suffixes that start within ``agreed`` symbols of each other, with the same shift between the
    same two docs, share their first mismatch. It is located once per group, so the cost of a long repeat is a small
    multiple of its length.
    """
    distinct_suffixes = aggregate(
        suffixes,
        ["rank"],
        "count(*) AS n",
        "max(agreed) AS agreed",
        "min(struct(doc, pos)) AS at",
    )
    group_keys = ["doc", "other_doc", "shift", "agreed", "block"]
    adjacent_pairs = materialize(
        distinct_suffixes.filter(f"agreed >= {initial_prefix_len}")
        .join(distinct_suffixes.selectExpr("rank + n AS rank", "at AS other"), "rank")
        .selectExpr(
            "rank",
            "agreed",
            "at.*",
            "other.doc AS other_doc",
            "other.pos - at.pos AS shift",
            "at.pos DIV agreed AS block",
        )
    )
    probes = aggregate(adjacent_pairs, group_keys, "max(pos) AS last").selectExpr(
        *group_keys, "explode(sequence(last + agreed, last + 2 * agreed - 1)) AS pos"
    )
    symbols = suffixes.filter(f"string_length >= {initial_prefix_len}").select(
        "doc", "pos", "symbol"
    )
    symbol_pairs = lookup(
        lookup(probes, symbols, ["doc", "pos"]).selectExpr(
            "*", "pos + shift AS other_pos"
        ),
        symbols.toDF("other_doc", "other_pos", "other_symbol"),
        ["other_doc", "other_pos"],
    )
    first_mismatches = aggregate(
        symbol_pairs.filter("(symbol = other_symbol) IS NOT TRUE"),
        group_keys,
        "min(pos) AS stop",
    )
    long_lcps = lookup(
        adjacent_pairs, first_mismatches, group_keys, "inner"
    ).selectExpr("rank", "stop - pos AS lcp")
    return long_lcps.union(
        distinct_suffixes.filter(f"agreed < {initial_prefix_len}").select(
            "rank", "agreed"
        )
    )


def build_suffix_array(
    symbols: DataFrame, initial_prefix_len: int = 16
) -> tuple[DataFrame, DataFrame]:
    """Return ``symbols`` with ``string`` and ``rank`` columns added, and (rank, lcp) for each distinct suffix.

    ``string`` identifies a string within its doc. ``lcp`` is the prefix length shared with the next smaller suffix.
    The first sort compares ``initial_prefix_len`` symbols, and each prefix-doubling round doubles that length. A round
    only reads strings at least as long as its prefix, so one very long string adds no work for shorter ones.
    Iteration stops once a round changes no ranks, since later rounds could not change any either.
    """
    suffixes = _rank_by_prefix(symbols, initial_prefix_len)
    n_suffixes, max_string_len = suffixes.selectExpr(
        "count(*)", "coalesce(max(string_length), 0)"
    ).first()
    finished, prefix_len = [], initial_prefix_len
    while prefix_len < max_string_len:
        finished.append(suffixes.filter(f"string_length < {prefix_len}"))
        suffixes = _prefix_doubling_step(
            suffixes.filter(f"string_length >= {prefix_len}"),
            prefix_len,
            isqrt(n_suffixes) + 1,
        )
        if suffixes.filter(f"agreed = {prefix_len}").isEmpty():
            break
        prefix_len *= 2
    suffixes = reduce(DataFrame.unionByName, finished, suffixes)
    return suffixes.select(*symbols.columns, "string", "rank"), _compute_lcp(
        suffixes, initial_prefix_len
    )
