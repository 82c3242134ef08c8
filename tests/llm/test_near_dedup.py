import random

import numpy as np
import pyarrow as pa
import pytest

from orderwire.llm import near_dedup
from orderwire.llm.arrays import lengths_to_offsets
from orderwire.llm.bag_minhash import build_shingle_bags, compute_signatures
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import (
    count_shingles,
    find_similarity_clusters,
    weighted_jaccard,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_random_text


@pytest.mark.parametrize(
    "a, b",
    [
        ("x " * 3, "x " * 4),
        ("x " * 700 + "y " * 30, "x " * 300 + "y " * 90 + "z"),
        (
            generate_random_text(0, 300),
            generate_random_text(0, 200) + " " + generate_random_text(1, 50),
        ),
        (generate_random_text(0, 900, "ab"), generate_random_text(1, 400, "ab")),
    ],
    ids=["light", "heavy", "sets", "mixed"],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    signature_a, signature_b = compute_signatures(
        build_shingle_bags(pa.array([a, b]), 1), 8000
    )
    similarity = weighted_jaccard(count_shingles(a, 1), count_shingles(b, 1))
    assert np.mean(signature_a == signature_b) == pytest.approx(
        similarity, abs=4 * 0.5 / 8000**0.5
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_random_text(seed, seed * 5, "ab") for seed in range(60)])
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(texts[i : i + 1], 2), 50)[0]
        for i in range(len(texts))
    ]
    assert (
        compute_signatures(build_shingle_bags(texts, 2), 50) == unbatched_signatures
    ).all()


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


def generate_near_threshold_corpus():
    """Generate texts with similarities just above and below the threshold.

    LSH buckets then span multiple clusters, so comparing against a bucket's first member resolves few candidates.
    """
    rng = random.Random(0)
    base_text = generate_random_text("base", 120)
    passage = generate_random_text("passage", 90)
    texts = [apply_random_edits(rng, base_text, rng.randint(2, 4)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]]
    texts += [
        f"{passage} {generate_random_text(seed % 50, 30)} {seed}" for seed in range(70)
    ]
    edit_chain = [generate_random_text("chain", 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    at_threshold = [
        generate_random_text("edge", 104),
        generate_random_text("edge", 84),
        generate_random_text("other edge", 104),
        generate_random_text("other edge", 83),
    ]
    repetitive_texts = ["one two three " * count for count in (10, 12, 40)]
    return (
        texts
        + edit_chain
        + at_threshold
        + repetitive_texts
        + [base_text.upper() + "!"] * 30
        + ["Hi, you", "hi you", "hi", "?", "!"]
    )


def test_clusters_match_brute_force_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 8000)
    texts = generate_near_threshold_corpus()
    rows = (
        list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
        + make_edge_case_rows()
    )
    clusters = find_similarity_clusters([text for _, text in rows])
    min_doc_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    ]

    actual = collect_rows(
        near_dedup.find_near_duplicate_clusters(documents(spark, rows))
    )
    assert_same_rows(
        [row[:3] for row in actual],
        zip([row[0] for row in rows], min_doc_ids, map(len, clusters)),
    )
    representatives = [
        (doc_id, cluster_id) for doc_id, cluster_id, _, is_kept, *_ in actual if is_kept
    ]
    assert all(
        (size > 1) == (n_links > 0) == ((max_similarity or 0) >= 0.8)
        for _, _, size, _, n_links, max_similarity in actual
    )
    assert_same_rows(
        representatives,
        [
            (cluster_id, cluster_id)
            for cluster_id in dict(zip(clusters, min_doc_ids)).values()
        ],
    )


def test_links_meet_similarity_threshold_and_connect_each_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 8000)
    texts = generate_near_threshold_corpus()
    clusters = find_similarity_clusters(texts)
    components = [{doc_id} for doc_id in range(len(texts))]
    for cluster_id, a, b, similarity in collect_rows(
        near_dedup.find_near_duplicate_links(documents(spark, enumerate(texts)))
    ):
        assert similarity == pytest.approx(
            weighted_jaccard(count_shingles(texts[a], 5), count_shingles(texts[b], 5))
        )
        assert similarity >= 0.8 and cluster_id == min(clusters[a])
        for doc_id in (merged := components[a] | components[b]):
            components[doc_id] = merged
    assert components == list(map(set, clusters))


def test_documents_just_below_threshold_are_pruned_before_tiling(spark, monkeypatch):
    tile_input_counts = []
    original_tiles = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda members_df: tile_input_counts.append(members_df.count())
        or original_tiles(members_df),
    )
    texts = [
        f"{generate_random_text('form letter', 104)} {generate_random_text(seed, 13, 'bcdfghjkmpquvwxyz0123456789')}"
        for seed in range(150)
    ]
    assert max(map(len, find_similarity_clusters(texts))) == 1
    clusters_df = near_dedup.find_near_duplicate_clusters(
        documents(spark, enumerate(texts))
    )
    assert collect_rows(clusters_df, "class_size") == [(1,)] * len(
        texts
    ) and tile_input_counts == [0]


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_random_text(0, 100)
    edge_rows = make_edge_case_rows()
    docs_df = documents(
        spark,
        [
            (3, text),
            (1, text + " more", "fr", None),
            (1, text + " more", "de", None),
            *edge_rows,
        ],
    )
    expected = [(1, text + " more", "de", None), *edge_rows[1:4], *edge_rows[5:]]
    assert_same_rows(
        near_dedup.drop_near_duplicates(docs_df), documents(spark, expected)
    )


def test_empty_input_returns_empty_result(spark):
    assert near_dedup.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_overlaps_match_set_intersections_for_rare_and_frequent_elements():
    rng = random.Random(0)
    sets = [set(rng.sample(range(3000), rng.choice([5, 2000]))) for _ in range(40)]
    overlap_counts = near_dedup.overlaps(
        np.array([element for elements in sets for element in elements]),
        lengths_to_offsets(list(map(len, sets))),
    )
    assert overlap_counts.tolist() == [
        [0 if a is b else len(a & b) for b in sets] for a in sets
    ]
