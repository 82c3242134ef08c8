import random
from os.path import commonprefix

import pytest

from orderwire.llm.line_dedup import (
    remove_repeated_lines,
    find_repeated_runs,
    report_repeated_lines,
)
from orderwire.llm.suffix_array import build_suffix_array
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import without_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_random_text,
)


def generate_repetitive_sequences(symbols, count):
    """Generate sequences with long runs repeated both within and across sequences."""
    rng = random.Random(0)
    sequences = [[symbols[0]] * 20]
    for _ in range(count):
        copied_run = rng.choice(sequences)[rng.randrange(4) :][: rng.randrange(24)]
        sequences.append(
            rng.choices(symbols, k=rng.randrange(1, 4))
            + copied_run
            + rng.choices(symbols, k=2)
        )
    return sequences


@pytest.mark.parametrize("first_span", [1, 3])
def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark, first_span):
    sequences = generate_repetitive_sequences([1, 1, 2, 2, 3, None], 60)
    rows = [
        (doc, pos, symbol)
        for doc, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
        if symbol
    ]
    terminated_suffixes = {
        (doc, pos): [*sequences[doc][pos:], None] for doc, pos, _ in rows
    }
    suffixes = {
        location: suffix[: suffix.index(None)]
        for location, suffix in terminated_suffixes.items()
    }
    sorted_suffixes = sorted(suffixes.values())
    ranks = {
        location: sorted_suffixes.index(suffix) for location, suffix in suffixes.items()
    }

    ranks_df, lcp_df = build_suffix_array(
        spark.createDataFrame(rows, "doc long, pos long, symbol int"), first_span
    )
    assert_same_rows(
        collect_rows(ranks_df, "doc", "pos", "rank"),
        [(*location, rank) for location, rank in ranks.items()],
    )
    expected_lcp = [
        (rank, rank and len(commonprefix(sorted_suffixes[rank - 1 : rank + 1])))
        for rank in set(ranks.values())
    ]
    assert_same_rows(lcp_df, expected_lcp)


def test_removes_only_later_occurrences_of_repeated_lines(spark):
    lines = [
        "",
        "}",
        "else",
        "return x",
        "a longer line",
        "a line that is long enough by itself",
        "é" * 18,
        "end\r",
    ]
    rows = [
        (doc_id, "\n".join(sequence))
        for doc_id, sequence in enumerate(generate_repetitive_sequences(lines, 120))
    ]
    edge_rows = make_edge_case_rows()
    rows += [
        (200, edge_rows[3][1]),
        (201, f"new\n{edge_rows[4][1]}\nalso new"),
        (202, edge_rows[-1][1]),
    ]
    deduped_texts = without_repeated_lines(
        [text for _, text in edge_rows[3:]] + [text for _, text in rows], 20
    )[len(edge_rows[3:]) :]
    expected = edge_rows + [
        (doc_id, deduped)
        for (doc_id, text), deduped in zip(rows, deduped_texts)
        if deduped == text or deduped.strip()
    ]
    assert expected[-1] == (201, "new\nalso new")

    docs_df = documents(spark, rows + edge_rows)
    result_df = remove_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, documents(spark, expected))


def test_repeated_runs_are_maximal_and_reference_source_document(spark):
    passage = "x\n" + generate_random_text(1, 75) + "\ny"
    rows = [
        (3, f"a\n{passage}"),
        (5, f"b\nc\n{passage}\nd\n{passage}"),
        (4, "x\ny\nx\ny"),
    ]
    assert sorted(collect_rows(find_repeated_runs(documents(spark, rows)))) == [
        (5, 2, 5, 3),
        (5, 8, 5, 3),
    ]


def test_report_preserves_rows_and_counts_deleted_and_retained_duplicate_lines(spark):
    long_line = "a line that is long enough by itself"
    cases = [
        ((None, f"{long_line}\n}}"), (f"{long_line}\n}}", 0, 0, False)),
        ((1, None), (None, 0, 0, False)),
        ((2, ""), ("", 0, 1, False)),
        *[((3, f"}}\nnew\n{long_line}\n}}"), ("}\nnew", 2, 1, False))] * 2,
        ((4, f" \n{long_line}"), (" ", 1, 0, True)),
        ((5, "x\nx\nx"), ("x\nx\nx", 0, 2, False)),
    ]
    report_df = report_repeated_lines(
        documents(spark, [row for row, _ in cases]).selectExpr("*", "'x' AS emptied")
    )
    actual = collect_rows(
        report_df, "doc_id", "text", "n_deleted_lines", "n_spared_lines", "emptied"
    )
    assert_same_rows(actual, [(doc_id, *expected) for (doc_id, _), expected in cases])
    assert set(CONFLICTING_COLUMNS) < set(report_df.columns)


def test_empty_input_returns_empty_result(spark):
    result_df = remove_repeated_lines(documents(spark, []))
    assert result_df.isEmpty() and set(CONFLICTING_COLUMNS) < set(result_df.columns)
