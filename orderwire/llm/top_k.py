"""Exact top-k maximum inner product search (MIPS) over integer vectors.

Candidates are scanned in descending norm order. By the Cauchy-Schwarz inequality, a query can stop early once its
norm times the next candidate's norm is below its current k-th best score. Vectors are first rotated onto the
singular vectors of the candidates, which concentrates most of their norm in the leading coordinates. The partial
inner product over those, plus the product of the two residual norms, is an upper bound on the score. Exact scores
are computed only for pairs whose bound reaches the k-th best score.

Candidates are partitioned once into *stripes*, at most one per shuffle partition, each a file of blocks sorted by
descending norm. A task holds one query block and reads a stripe directly from storage until the norm bound prunes
every query. Shuffle volume therefore grows with the sum of the query and candidate counts, not with their product.
"""

from collections.abc import Iterator
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwire.llm.arrays import to_list_array, flat_lists
from orderwire.llm.in_place import files_for_tasks, open_parquet_file
from orderwire.llm.workers import map_batches, once_per_worker, get_shuffle_partitions
from orderwire.operators.keyed import aggregate
from orderwire.sources.scratch import materialize

# Scores that overflow int64 are clamped to these. The lower is also the threshold for a query with fewer than k scores.
_NO_SCORE, _TOO_HIGH = -(2**63), 2**63 - 1
# Bounds are widened by this fraction of the product of the norms, far more than any rounding error.
_BOUND_TOLERANCE = 1e-9
_SQUARED_NORM = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
# Up to this norm, no partial sum in the inner product of two vectors overflows int64.
_MAX_SAFE_NORM = 2.0**31


class VectorBlock(NamedTuple):
    """A block of ids and their vectors, one per row."""

    ids: np.ndarray
    vectors: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embeddings`` (vec_id, embedding) to (vec_id, vector), mapping each component x to floor(scale * x).

    The integers are stored as doubles, which is exact at any magnitude. Embeddings that are null, or that have a
    null or non-finite component, are dropped.
    """
    scaled = f"{scale} * double(x)"
    return embeddings.filter(
        "forall(embedding, x -> abs(x) < double('inf'))"
    ).selectExpr(
        "vec_id",
        f"transform(embedding, x -> IF(abs({scaled}) < {2**52}, double(floor({scaled})), {scaled})) AS vector",
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "double" if dict(vectors.dtypes)["vector"] == "array<double>" else "long"
    )
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(vector AS array<{element_type}>) AS vector",
    )
    valid = typed.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    deduplicated = aggregate(valid, ["vec_id"], "min(vector) AS vector")
    return materialize(deduplicated.selectExpr("*", f"sqrt({_SQUARED_NORM}) AS length"))


def _to_padded_matrix(vectors: pa.Array, min_dim: int) -> np.ndarray:
    """Convert the vectors to matrix rows, zero-padded to at least ``min_dim`` components."""
    values, offsets = flat_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dim)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _build_block(ids: pa.Array, vectors: pa.Array, dim: int) -> VectorBlock:
    return VectorBlock(ids.to_numpy(), _to_padded_matrix(vectors, dim)[:, :dim])


def leading_directions(candidates: DataFrame, energy: float) -> np.ndarray:
    """Return as columns the fewest right singular vectors that capture the fraction ``energy`` of the squared norms."""

    def compute_partial_gram(batches):
        gram = np.zeros((0, 0))
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"], len(gram)).clip(
                -_MAX_SAFE_NORM, _MAX_SAFE_NORM
            )
            gram = np.pad(gram, (0, matrix.shape[1] - len(gram))) + matrix.T @ matrix
        rows, columns = np.tril_indices(len(gram))
        yield rows, columns, gram[rows, columns]

    partial_grams = map_batches(
        candidates.select("vector"),
        compute_partial_gram,
        "i int, j int, product double",
    )
    i, j, products = (
        c.to_numpy()
        for c in aggregate(partial_grams, ["i", "j"], "sum(product)").toArrow().columns
    )
    gram = np.zeros((i.max(initial=0) + 1,) * 2)
    gram[i, j] = products
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    n_components = (
        np.searchsorted(np.cumsum(eigenvalues[::-1]), energy * eigenvalues.sum()) + 1
    )
    return eigenvectors[:, ::-1][:, :n_components].copy()


def _summarize_vectors(
    vectors: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return norms and summary rows (projection, residual norm, slack) whose inner products bound the true scores."""
    float_vectors = vectors.astype(float)
    norms = np.linalg.norm(float_vectors, axis=1)
    projections = float_vectors @ basis
    residual_norms = np.linalg.norm(float_vectors - projections @ basis.T, axis=1)
    return norms, np.column_stack(
        [projections, residual_norms, norms * _BOUND_TOLERANCE**0.5]
    )


def _exact_scores(a: np.ndarray, b: np.ndarray, is_safe: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products in int64 where ``is_safe``, otherwise in Python integers clamped to int64."""
    scores = np.empty(len(a), np.int64)
    scores[is_safe] = np.einsum(
        "ij,ij->i", a[is_safe].astype(np.int64), b[is_safe].astype(np.int64)
    )
    for i in np.flatnonzero(~is_safe):
        scores[i] = min(
            max(sum(map(mul, map(int, a[i]), map(int, b[i]))), _NO_SCORE), _TOO_HIGH
        )
    return scores


def _keep_top_k(matches: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` (query index, candidate id, score) per query; set ``thresholds`` in place to the k-th score."""
    matches = matches[np.lexsort((matches[:, 1], ~matches[:, 2], matches[:, 0]))]
    rank = np.arange(len(matches)) - np.searchsorted(matches[:, 0], matches[:, 0])
    thresholds[matches[rank == k - 1, 0]] = matches[rank == k - 1, 2]
    return matches[rank < k]


def _min_candidate_norm(queries: VectorBlock, thresholds: np.ndarray) -> float:
    """Return the minimum norm a candidate needs to reach the score threshold of any of the ``queries``."""
    norms = np.linalg.norm(queries.vectors.astype(float), axis=1)
    return (thresholds / np.maximum(norms, 1) * (1 - _BOUND_TOLERANCE)).min()


def search_block(
    queries: VectorBlock,
    thresholds: np.ndarray,
    candidates: VectorBlock,
    basis: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's top ``k`` matches that reach its threshold. ``candidates`` must be sorted by descending norm.

    Returns (query index, candidate id, score) rows, and the thresholds raised to the k-th best scores.
    """
    query_norms, query_summaries = _summarize_vectors(queries.vectors, basis)
    candidate_norms, candidate_summaries = _summarize_vectors(candidates.vectors, basis)
    thresholds = thresholds.copy()
    top_k = np.empty((0, 3), np.int64)
    batch_size = 2**20 // len(basis) + 1
    start = 0
    while start < len(candidate_norms):
        # A bound that has overflowed is NaN, and prunes nothing.
        min_scores = np.where(thresholds == _NO_SCORE, -np.inf, thresholds)
        active_queries = np.flatnonzero(
            ~(
                query_norms * candidate_norms[start] * (1 + _BOUND_TOLERANCE)
                < min_scores
            )
        )
        if not len(active_queries):
            break
        # Start with small steps so that the thresholds rise before many pairs are evaluated at once.
        stop = start + min(start + 16, 512)
        upper_bounds = (
            query_summaries[active_queries] @ candidate_summaries[start:stop].T
        )
        query_idx, candidate_idx = np.nonzero(
            ~(upper_bounds < min_scores[active_queries, None])
        )
        query_idx = active_queries[query_idx]
        candidate_idx = candidate_idx + start
        matches = [top_k]
        for offset in range(0, len(query_idx), batch_size):
            q = query_idx[offset : offset + batch_size]
            c = candidate_idx[offset : offset + batch_size]
            is_safe = np.maximum(query_norms[q], candidate_norms[c]) <= _MAX_SAFE_NORM
            scores = _exact_scores(queries.vectors[q], candidates.vectors[c], is_safe)
            is_excluded = skip_own_id & (queries.ids[q] == candidates.ids[c])
            matches.append(
                np.column_stack([q, candidates.ids[c], scores])[
                    (scores >= thresholds[q]) & ~is_excluded
                ]
            )
        top_k = _keep_top_k(np.concatenate(matches), thresholds, k)
        start = stop
    return top_k, thresholds


def search_stripe(
    queries: VectorBlock,
    thresholds: np.ndarray,
    blocks: Iterator[VectorBlock],
    max_norms: np.ndarray,
    basis: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> np.ndarray:
    """Merge the ``search_block`` results of several ``blocks``. ``max_norms`` holds the largest norm in each block.

    Thresholds carry over between blocks, and reading stops once all remaining norms are too small to reach them.
    """
    top_k = np.empty((0, 3), np.int64)
    for max_remaining_norm in np.maximum.accumulate(max_norms[::-1])[::-1]:
        if max_remaining_norm < _min_candidate_norm(queries, thresholds):
            break
        matches, thresholds = search_block(
            queries, thresholds, next(blocks), basis, k, skip_own_id
        )
        top_k = _keep_top_k(np.concatenate([top_k, matches]), thresholds, k)
    return top_k


def _to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 5,
    skip_own_id: bool = True,
    energy: float = 0.85,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the ``k`` highest-scoring ``candidates`` for each of the ``queries``; both are (vec_id, integer vector).

    Returns (query_id, 1-based rank, vec_id, score), with all candidates if there are fewer than ``k``. Ties go to the
    smaller vec_id. ``energy`` and ``block_rows`` affect only performance. One block is broadcast, and the driver
    collects a d x d matrix, where d is the vector dimension. Candidates are replicated to each query block through
    the shuffle only if Arrow cannot open the storage behind ``spark.checkpoint.dir``.

    Rows with a null id, vector or component are dropped. Components may be of any magnitude, and
    the job fails only if a score in the result overflows int64.
    Vectors with fewer components, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    first vector in sort order. Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, queries, candidates = (
        queries.sparkSession,
        _prepare_vectors(queries),
        _prepare_vectors(candidates),
    )
    query_type, candidate_type = (
        dict(df.dtypes)["vector"] for df in (queries, candidates)
    )
    n_query_groups = queries.count() // block_rows + 1
    n_tasks = get_shuffle_partitions(spark)
    n_stripes = min(candidates.count() // block_rows + 1, n_tasks)
    sort_columns = [candidates["length"].desc(), "vec_id"]
    basis = leading_directions(candidates, energy)
    dim = len(basis)
    top_by_norm = candidates.orderBy(*sort_columns).limit(block_rows).toArrow()
    seed_block = _build_block(
        top_by_norm["vec_id"].combine_chunks(),
        top_by_norm["vector"].combine_chunks(),
        dim,
    )
    get_seed_and_basis = once_per_worker(spark, lambda: (seed_block, basis))

    def pack_queries(rows: pa.Table) -> pa.Table:
        """Pack a query group into one row, with initial thresholds from the seed block and a minimum candidate norm."""
        ids = rows["vec_id"].combine_chunks()
        vectors = rows["vector"].combine_chunks()
        block = _build_block(ids, vectors, dim)
        _, thresholds = search_block(
            block, np.full(len(ids), _NO_SCORE), *get_seed_and_basis(), k, skip_own_id
        )
        columns = [
            rows["query_group"][:1],
            [_min_candidate_norm(block, thresholds)],
            *map(_to_single_row, (ids, vectors, thresholds)),
        ]
        return pa.table(
            columns, ["query_group", "needed", "query_ids", "query_vectors", "floors"]
        )

    def pack_candidates(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for rows in (
                batch.slice(start, block_rows)
                for start in range(0, batch.num_rows, block_rows)
            ):
                yield rows["length"][:1], _to_single_row(
                    rows["vec_id"]
                ), _to_single_row(rows["vector"])

    def search_tile(
        tile: pa.RecordBatch, rows: Iterator[pa.RecordBatch], max_norms: pa.Array
    ):
        query_block = _build_block(
            tile["query_ids"][0].values, tile["query_vectors"][0].values, dim
        )
        blocks = (
            _build_block(row["ids"][0].values, row["vectors"][0].values, dim)
            for row in rows
        )
        thresholds = tile["floors"][0].values.to_numpy()
        top_k = search_stripe(
            query_block,
            thresholds,
            blocks,
            max_norms.to_numpy(),
            get_seed_and_basis()[1],
            k,
            skip_own_id,
        )
        return query_block.ids[top_k[:, 0]], top_k[:, 1], top_k[:, 2]

    def search_partition(batches: Iterator[pa.RecordBatch]):
        for tile in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            if files:
                with open_parquet_file(files[tile["stripe"][0].as_py()]) as file:
                    max_norms = file.read(["longest"], use_threads=False)["longest"]
                    yield search_tile(
                        tile, file.iter_batches(1, use_threads=False), max_norms
                    )
            else:
                yield search_tile(tile, iter([tile]), tile["longest"])

    query_blocks = (
        queries.selectExpr(
            f"pmod(xxhash64(vec_id), {n_query_groups}) AS query_group",
            "vec_id",
            "vector",
        )
        .groupBy("query_group")
        .applyInArrow(
            pack_queries,
            f"query_group long, needed double, query_ids array<long>, query_vectors array<{query_type}>,"
            " floors array<long>",
        )
    )
    stripes = materialize(
        map_batches(
            candidates.repartition(n_stripes, "vec_id").sortWithinPartitions(
                *sort_columns
            ),
            pack_candidates,
            f"longest double, ids array<long>, vectors array<{candidate_type}>",
        )
    )
    files = files_for_tasks(stripes)
    tiles = query_blocks.selectExpr(
        "*", f"explode(sequence(0L, {(len(files) or n_stripes) - 1})) AS stripe"
    )
    if files:
        tiles = tiles.selectExpr(
            "*", f"int((query_group * {len(files)} + stripe) % {n_tasks}) AS task"
        )
        tiles = tiles.repartitionById(min(n_tasks, n_query_groups * len(files)), "task")
    else:
        replicated_stripes = stripes.selectExpr(
            "*",
            f"pmod(xxhash64(ids[0]), {n_stripes}) AS stripe",
            f"explode(sequence(0L, {n_query_groups - 1})) AS query_group",
        )
        # Force a sort-merge join: Spark's size estimates ignore the replication and could trigger a broadcast.
        tiles = (
            tiles.hint("merge")
            .join(replicated_stripes, ["query_group", "stripe"])
            .filter("longest >= needed")
        )
    overflow_error = "raise_error(concat('The score of ', query_id, ' and ', vec_id, ' does not fit 64 bits'))"
    return (
        map_batches(tiles, search_partition, "query_id long, vec_id long, score long")
        .selectExpr(
            "query_id",
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
            "vec_id",
            "score",
        )
        .filter(f"rank <= {k}")
        .selectExpr(
            "* EXCEPT (score)",
            f"IF(score IN ({_NO_SCORE}L, {_TOO_HIGH}L), {overflow_error}, score) AS score",
        )
    )
