import zlib

import pyarrow as pa
import pytest

from orderwire.llm.importance import compute_importance_scores, resample_documents
from orderwire.llm.ngram_checksums import compute_ngram_checksums
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    generate_random_text,
)


@pytest.mark.parametrize(
    "texts",
    [
        generate_edge_case_texts(500),
        ["", " .", ""],
        ["one"],
        ["a aa a aaa a", "ab b, abab", "he she hers his"],
        [
            f"before {'x' * 500_000} {'é' * 513}.{'x' * 500_000} WORD7",
            "y" * 1024,
            "y" * 1025,
        ],
    ],
)
def test_combined_checksums_match_crc32_of_materialized_ngrams(texts):
    for size, (checksums, text_indices) in enumerate(
        compute_ngram_checksums(pa.array(texts), 4), 1
    ):
        expected = [
            (zlib.crc32(ngram), i)
            for i, text in enumerate(texts)
            for ngram in brute_force.extract_word_ngrams(text, size)
        ]
        assert list(zip(checksums.tolist(), text_indices.tolist())) == expected


def test_edge_case_scores_and_ranks_match_reference(spark):
    texts = generate_edge_case_texts(50) + [
        generate_random_text(seed, 18 + seed) for seed in range(40)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        *[(7, generate_random_text(7, 25))] * 30,
    ]
    target = [None, "", generate_random_text(7, 25), generate_random_text(3, 90)]
    scored_df = compute_importance_scores(
        documents(spark, rows),
        documents(spark, enumerate(target)),
        share=0.29,
        n_buckets=97,
    )
    assert_same_rows(
        scored_df,
        brute_force.sample_by_importance(rows, target, percent=29, n_buckets=97),
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = [(doc_id, generate_random_text("same", 20)) for doc_id in range(400)]
    expected = brute_force.sample_by_importance(rows, [], percent=100)
    assert len({score for *_, score, _, _ in expected}) < len(rows)
    assert_same_rows(
        compute_importance_scores(
            documents(spark, rows[::-1]), documents(spark, []), share=1
        ),
        expected,
    )


def test_resampling_selects_unseen_documents_matching_target_distribution(spark):
    rows = [
        (seed, generate_random_text(seed, 40, "xyz" if seed % 10 == 0 else "abc"))
        for seed in range(300)
    ]
    docs_df = documents(spark, rows)
    target_df = documents(spark, [(0, generate_random_text("target", 5000, "xyz"))])
    sampled_df = resample_documents(docs_df, target_df, share=0.1)
    assert sampled_df.columns == docs_df.columns
    assert_same_rows(collect_rows(sampled_df, "doc_id", "text"), rows[::10])


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_rows(
            compute_importance_scores(
                documents(spark, []), documents(spark, [(1, "a target")])
            )
        )
        == []
    )
