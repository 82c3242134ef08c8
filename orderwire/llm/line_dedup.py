"""Deduplicate runs of consecutive lines using a suffix array over the whole corpus.

A line is removed if it is part of a run of at least ``min_chars`` characters, including line breaks, that also starts
at an earlier position: in a document with a smaller id, or earlier in the same document. A long line can therefore be
removed on its own, while a blank line or a single brace is only removed as part of a longer duplicate run. The first
occurrence of every line is kept.

Implemented entirely with DataFrame expressions. Text is shuffled once, for the join with the deletion masks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwire.llm.suffix_array import build_suffix_array
from orderwire.llm.workers import DOCUMENT_KEY, TEXT_EXPR
from orderwire.operators.keyed import aggregate, lookup
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import materialize

_LINES = rf"split({TEXT_EXPR}, '\n')"


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return (doc, pos, symbol, chars) for lines that occur more than once. No duplicate run spans a unique line."""
    lines = materialize(
        docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
        .selectExpr("doc", f"posexplode({_LINES}) AS (pos, line)")
        .selectExpr(
            "doc",
            "bigint(pos) AS pos",
            "unhex(md5(line)) AS symbol",
            "length(line) + 1L AS chars",
        )
        .distinct()
    )
    return lookup(
        lines,
        aggregate(lines, ["symbol"], "count(*) AS n").filter("n > 1"),
        ["symbol"],
        "left_semi",
    )


def _find_minimal_runs(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Return (doc, pos, depth, rank) for the shortest runs of at least ``min_chars`` starting or ending at each line.

    Any longer run is covered by the minimal runs it contains, so only these need to be looked up.
    """
    partition = "PARTITION BY doc, string"
    following = f"{partition} ORDER BY upto - chars RANGE BETWEEN CURRENT ROW AND {min_chars - 1} FOLLOWING"
    preceding = f"{partition} ORDER BY upto RANGE BETWEEN {min_chars - 1} PRECEDING AND CURRENT ROW"
    return (
        suffixes.selectExpr(
            "*",
            f"sum(chars) OVER ({partition} ORDER BY pos) upto",
            f"sum(chars) OVER ({partition}) total",
        )
        .selectExpr(
            "doc",
            f"IF(total - upto + chars >= {min_chars}, struct(pos, count(*) OVER ({following}) AS depth, rank), NULL) a",
            f"IF(upto >= {min_chars}, struct(first(pos) OVER ({preceding}) AS pos, count(*) OVER ({preceding}) AS depth,"
            f" first(rank) OVER ({preceding}) AS rank), NULL) b",
        )
        .selectExpr("doc", "inline(array_compact(array(a, nullif(b, a))))")
    )


def _find_duplicate_runs(runs: DataFrame, lcp_array: DataFrame) -> DataFrame:
    """Return the ``runs`` that duplicate an earlier run, with the first occurrence's position as ``original``.

    All occurrences of a run of ``depth`` lines are adjacent in the suffix array. They form an LCP interval, which
    starts at a suffix that shares fewer than ``depth`` lines with its predecessor.
    """
    members = lookup(
        aggregate(runs, ["depth", "rank"], "min(struct(doc, pos)) AS place"),
        lcp_array,
        ["rank"],
        "inner",
    )
    interval_start = "IF(lcp < depth, rank, NULL)"
    members = add_running_aggregates(
        members, ["depth"], ["rank"], opened=("max", interval_start)
    ).selectExpr(
        "depth", "rank", "place", f"coalesce({interval_start}, opened) AS opened"
    )
    originals = aggregate(members, ["depth", "opened"], "min(place) AS original")
    members = lookup(members, originals, ["depth", "opened"], "inner").select(
        "depth", "rank", "original"
    )
    return lookup(runs, members, ["depth", "rank"], "inner").filter(
        "struct(doc, pos) != original"
    )


def _find_deletion_ranges(
    docs: DataFrame, min_chars: int, first_span: int
) -> tuple[DataFrame, DataFrame]:
    """Find duplicate runs and merge adjacent or overlapping ones into deletion ranges.

    Returns the ranges (doc, first_line, n_lines, lines_between, copied_from) and counts (doc, n_later), where
    ``n_later`` is the number of lines in a document that duplicate an earlier line, whether or not they are deleted.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    suffixes, lcp_array = build_suffix_array(_find_duplicate_lines(docs), first_span)
    duplicates = _find_duplicate_runs(
        materialize(_find_minimal_runs(suffixes, min_chars)), lcp_array
    )
    window = "PARTITION BY doc ORDER BY pos, depth ROWS BETWEEN UNBOUNDED PRECEDING AND"
    numbered = duplicates.selectExpr(
        "*", f"coalesce(max(pos + depth) OVER ({window} 1 PRECEDING), 0) reach"
    ).selectExpr("*", f"count_if(pos > reach) OVER ({window} CURRENT ROW) AS number")
    ranges = aggregate(
        numbered,
        ["doc", "number"],
        "min(pos) AS first_line",
        "max(pos + depth) - min(pos) AS n_lines",
        "max(pos - reach) AS lines_between",
        "min(original.doc.doc_id) AS copied_from",
    )
    originals = aggregate(suffixes, ["symbol"], "min(doc) AS doc").selectExpr(
        "doc", "-1 AS later"
    )
    return ranges, aggregate(
        originals.union(suffixes.selectExpr("doc", "1")),
        ["doc"],
        "sum(later) AS n_later",
    )


def _build_deletion_masks(ranges: DataFrame) -> DataFrame:
    """Return (doc, deleted, n_deleted), where ``deleted`` is a boolean mask up to the last deleted line."""
    return aggregate(
        ranges,
        ["doc"],
        "flatten(transform(sort_array(collect_list(struct(first_line, lines_between, n_lines))),"
        " run -> array_repeat(false, int(run.lines_between)) || array_repeat(true, int(run.n_lines)))) AS deleted",
        "sum(n_lines) AS n_deleted",
    )


def _apply_deletion_masks(docs: DataFrame, masks: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with its mask and remaining text, both null if no line is deleted."""
    rows = lookup(
        docs.selectExpr(f"{DOCUMENT_KEY} AS doc", "struct(*) AS row"), masks, ["doc"]
    )
    remaining_text = rf"array_join(zip_with(deleted, {_LINES}, (gone, line) -> IF(gone, NULL, line)), '\n') AS rest"
    return rows.selectExpr("*", "row.text").selectExpr("*", remaining_text)


def _deduplicated_row(docs: DataFrame) -> Column:
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("rest").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    return row


def get_original_texts(deduplicated: DataFrame, originals: DataFrame) -> DataFrame:
    """Look up the text in ``originals`` for each ``deduplicated`` document that had lines removed.

    Returns (owner, text), where ``owner`` is the document's current key. Ids may be duplicated or null, so an
    original must also be longer and contain the document's longest line.
    """
    longest_line_hash = f"array_max(transform({_LINES}, line -> struct(octet_length(line), xxhash64(line) AS line))).line"
    fingerprints = deduplicated.selectExpr(
        f"{DOCUMENT_KEY} AS owner",
        "octet_length(text) AS n_bytes",
        f"{longest_line_hash} AS longest",
    )
    fingerprints = materialize(
        fingerprints.selectExpr(
            "*", "named_struct('doc_id', owner.doc_id) AS id"
        ).distinct()
    )
    return (
        originals.selectExpr("named_struct('doc_id', bigint(doc_id)) AS id", "text")
        .join(fingerprints, "id")
        .filter(
            f"octet_length(text) > n_bytes AND exists({_LINES}, line -> xxhash64(line) = longest)"
        )
        .select("owner", "text")
    )


def find_repeated_runs(
    docs: DataFrame, *, min_chars: int = 20, first_span: int = 16
) -> DataFrame:
    """Return (doc_id, first_line, n_lines, copied_from) for each maximal run ``remove_repeated_lines`` deletes.

    Line numbers are 0-based. ``copied_from`` is the smallest id among documents containing an original of the run.
    """
    ranges, _ = _find_deletion_ranges(docs, min_chars, first_span)
    return ranges.selectExpr("doc.doc_id", "first_line", "n_lines", "copied_from")


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_words_left: int = 1,
    first_span: int = 16,
) -> DataFrame:
    """Remove duplicate runs of lines from ``docs`` (doc_id, text), keeping the first occurrence.

    A document is dropped if removing lines leaves it with fewer than ``min_words_left`` words. Use 0 to keep all rows.

    Lines are split on line feeds and compared exactly. ``first_span`` only affects performance; see
    ``build_suffix_array``. An ``n_chars`` column, if present, is updated where the text changes. Other columns pass
    through regardless of name.

    Null or empty text is treated as one empty line, and long text is not truncated. Null ids sort first. Rows with
    the same id and text count as one document, so they get the same result and are not deduplicated against each
    other. Different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    ranges, _ = _find_deletion_ranges(docs, min_chars, first_span)
    filtered = _apply_deletion_masks(docs, _build_deletion_masks(ranges)).filter(
        rf"rest IS NULL OR rest RLIKE r'^(?:\s*+\S++){{{min_words_left}}}'"
    )
    return filtered.select(_deduplicated_row(docs).alias("row")).select("row.*")


def report_repeated_lines(
    docs: DataFrame, *, min_chars: int = 20, first_span: int = 16
) -> DataFrame:
    """Deduplicate lines as in ``remove_repeated_lines``, keeping every row and adding per-document statistics.

    ``n_deleted_lines`` counts removed lines. ``n_spared_lines`` counts lines that duplicate an earlier line but are
    kept because they are not part of a duplicate run of at least ``min_chars``. ``emptied`` is true if lines were
    removed and only whitespace remains. These three overwrite any existing columns with the same names. Edge cases
    and empty input are handled as in ``remove_repeated_lines``.
    """
    ranges, duplicate_counts = _find_deletion_ranges(docs, min_chars, first_span)
    row = (
        _deduplicated_row(docs)
        .withField("n_deleted_lines", F.expr("coalesce(n_deleted, 0)"))
        .withField(
            "n_spared_lines", F.expr("coalesce(n_later, 0) - coalesce(n_deleted, 0)")
        )
        .withField("emptied", F.expr(r"rest IS NOT NULL AND rest NOT RLIKE r'\S'"))
    )
    return (
        _apply_deletion_masks(
            docs, lookup(duplicate_counts, _build_deletion_masks(ranges), ["doc"])
        )
        .select(row.alias("row"))
        .select("row.*")
    )
