import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwire.llm.top_k import (
    VectorBlock,
    quantize,
    search_block,
    search_stripe,
    top_inner_products,
)
from tests.compare import assert_same_rows, collect_rows


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["length", "score", "rank", "query_id"], F.lit("x"))
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        yield from (
            (query_id, rank + 1, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k])
        )


@pytest.mark.parametrize(
    "k, block_rows, energy, shuffled",
    [(5, 64, 0.85, False), (40, 30, 0.3, False), (5, 30, 0.85, True)],
)
def test_top_k_matches_brute_force(spark, monkeypatch, k, block_rows, energy, shuffled):
    if shuffled:
        monkeypatch.setattr("orderwire.llm.top_k.files_for_tasks", lambda df: [])
    rng = np.random.default_rng(0)
    random_vectors = (
        rng.normal(size=(300, 12))
        * rng.lognormal(3, 1, (300, 1))
        * 0.7 ** np.arange(12)
    )
    tied_vectors = rng.integers(-1, 2, (100, 12)).tolist() + [[90] * 12] * 100
    vectors = (
        random_vectors.astype(int).tolist()
        + tied_vectors
        + [[], [0] * 12, [-7], [1] * 20, [2_000_000_001] * 2]
    )
    candidates = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = candidates[::7] + candidates[-5:-1] + [(900, [-1] * 30)]
    invalid_rows = [(None, [999] * 12), (901, None), (902, [999, None])]
    result_df = top_inner_products(
        create_vectors_df(spark, queries + invalid_rows),
        create_vectors_df(spark, candidates + candidates[:50] + invalid_rows),
        k=k,
        block_rows=block_rows,
        energy=energy,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, candidates, k))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [-3])])
    empty_df = create_vectors_df(spark, [])
    assert sorted(collect_rows(top_inner_products(vectors_df, vectors_df))) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        top_inner_products(vectors_df, empty_df).isEmpty()
        and top_inner_products(empty_df, vectors_df).isEmpty()
    )


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    scored_counts = []
    original_einsum = np.einsum
    vectors = (
        rng.normal(size=(3000, 32))
        * rng.lognormal(5, 0.3, (3000, 1))
        * 0.8 ** np.arange(32)
    ).astype(int)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, a, b: scored_counts.append(len(a))
        or original_einsum(subscripts, a, b),
    )
    queries = VectorBlock(np.arange(100), vectors[::30])
    svd_basis = np.linalg.svd(vectors, full_matrices=False)[2][:6].T
    search_block(
        queries,
        np.full(100, -(2**63)),
        VectorBlock(np.arange(3000), vectors),
        svd_basis,
        5,
        False,
    )
    assert sum(scored_counts) < 0.05 * 100 * 3000


def test_search_skips_low_norm_blocks_in_unsorted_stripe():
    norms = np.array([50, 2, 100, 3, 1])
    blocks = (VectorBlock(np.array([norm]), np.array([[norm, 0]])) for norm in norms)
    query = VectorBlock(np.array([0]), np.array([[1, 0]]))
    assert search_stripe(
        query, np.array([-(2**63)]), blocks, norms, np.eye(2), 1, False
    ).tolist() == [[0, 100, 100]]
    assert len(list(blocks)) == 2


def test_shuffle_bytes_scale_linearly_with_input_size(spark):
    scala_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        scala_context.listenerBus().waitUntilEmpty()
        return scala_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_bytes(n_vectors):
        rows = list(
            enumerate(
                np.random.default_rng(2).integers(-999, 999, (n_vectors, 16)).tolist()
            )
        )
        bytes_before = get_total_shuffle_bytes()
        vectors_df = create_vectors_df(spark, rows)
        assert (
            len(
                collect_rows(
                    top_inner_products(
                        vectors_df.filter("vec_id % 2 = 0"), vectors_df, block_rows=25
                    )
                )
            )
            == n_vectors * 2.5
        )
        return get_total_shuffle_bytes() - bytes_before

    assert 0 < measure_shuffle_bytes(2000) < 5 * measure_shuffle_bytes(400)


def test_quantize_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [None],
        [float("nan")],
        [float("-inf")],
        [2.0**100],
    ]
    embeddings_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )
    assert sorted(collect_rows(quantize(embeddings_df))) == [
        (0, [128, -1, 255]),
        (1, []),
        (6, [2**108]),
    ]


def test_large_norm_vectors_raise_only_when_returned_score_overflows(spark):
    embeddings = [
        [1.0, 0.0],
        [2e7, 0.0],
        [3.0, 2.0**100],
        [-(2.0**100), 0.0],
        [2.0, 0.0],
    ]
    vectors_df = quantize(
        spark.createDataFrame(
            list(enumerate(embeddings)), "vec_id long, embedding array<float>"
        )
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=3)
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 20_000_000 * 256**2),
        (0, 2, 2, 3 * 256**2),
        (0, 3, 4, 2 * 256**2),
    ]
    with pytest.raises(Exception, match="0 and 3 does not fit"):
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=4).collect()
