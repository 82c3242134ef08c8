"""Exact similarity join on word sets, using prefix filtering to avoid comparing all pairs."""

from pyspark.sql import DataFrame

from orderwire.operators.keyed import aggregate, lookup
from orderwire.sources.scratch import materialize


def find_similar_word_sets(
    probes: DataFrame, candidates: DataFrame, blocking_key: str, threshold: float
) -> DataFrame:
    """Find distinct pairs of ``words`` arrays with the same blocking key and Jaccard similarity >= ``threshold``.

    Returns the ``blocking_key`` column, ``words``, ``candidate_words`` and ``similarity``.

    Two sets that meet the threshold must share one of their ``n - ceil(threshold * n) + 1`` rarest words (prefix
    filtering; Chaudhuri et al., 2006). Joining only on those words keeps common words in a large block from
    exploding the join, without losing any qualifying pair. Each candidate pair is then scored on all its words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    word_sets = materialize(
        probes.selectExpr(blocking_key, "words", "true AS is_probe")
        .union(candidates.selectExpr(blocking_key, "words", "false"))
        .distinct()
        .selectExpr(
            "*",
            f"unhex(sha2(to_json(struct({blocking_key}, words, is_probe)), 256)) AS set_id",
        )
    )
    tokens = word_sets.selectExpr(
        blocking_key, "set_id", "is_probe", "size(words) AS n", "explode(words) AS word"
    )
    frequencies = aggregate(tokens, [blocking_key, "word"], "count(*) AS frequency")
    # The epsilon stops floating-point error from rounding a product like 0.7 * 10 up past its exact value.
    prefix_tokens = (
        lookup(tokens, frequencies, [blocking_key, "word"], "inner")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY is_probe, set_id ORDER BY frequency, word) AS rarity",
        )
        .filter(f"rarity <= n - ceil({threshold!r}D * n - 1e-9) + 1")
    )
    candidate_tokens = prefix_tokens.filter("NOT is_probe").selectExpr(
        blocking_key, "word", "set_id AS candidate_id", "n AS candidate_n"
    )
    pairs = (
        prefix_tokens.filter("is_probe")
        .join(candidate_tokens, [blocking_key, "word"])
        .filter(f"least(n, candidate_n) / greatest(n, candidate_n) >= {threshold!r}D")
        .selectExpr("set_id", "candidate_id")
        .distinct()
    )
    pairs = lookup(pairs, word_sets, ["set_id"], "inner")
    pairs = lookup(
        pairs,
        word_sets.selectExpr("set_id AS candidate_id", "words AS candidate_words"),
        ["candidate_id"],
    )
    jaccard_expr = "size(array_intersect(words, candidate_words)) / size(array_union(words, candidate_words))"
    return pairs.selectExpr(
        blocking_key, "words", "candidate_words", f"{jaccard_expr} AS similarity"
    ).filter(f"similarity >= {threshold!r}D")
