"""Exact BM25 search over a full corpus, using documents as queries and an inverted index sharded by document.

A term is the 64-bit hash of a word. Document frequencies live in a table that is never collected to the driver. Each
indexing task streams that table to build and store the inverted index of one shard. Each search task then runs a group
of queries against all stored shards, keeping only the running top hits. A task therefore holds one shard and one query
group regardless of corpus size, and neither the scores nor the number of hits depend on the number of shards.
"""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderwire.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flat_bytes,
    parent_indices,
)
from orderwire.llm.in_place import files_for_tasks, open_parquet_file
from orderwire.llm.words import hash_words
from orderwire.llm.workers import Columns, map_batches, slice_text_batches
from orderwire.operators.keyed import aggregate
from orderwire.sources.scratch import materialize

# A document's distinct terms and their frequencies. ``load`` is the document's contribution to the shard size.
TERM_SCHEMA = (
    "n_words long, load long, terms struct<codes binary, spelled binary>, counts binary"
)
# The standard BM25 parameters k1 and b.
SATURATION, LENGTH_DISCOUNT = 1.2, 0.75

# The most frequent terms are stored as two-byte codes. This sentinel marks any other term, stored as its full hash.
_OOV_TERM_CODE = 2**16 - 1
# Fixed load per row on top of its terms, which bounds the row count of a shard of tiny documents.
_ROW_OVERHEAD = 32
# Weights are quantized to this step so that float32 sums are order-independent, up to a score of 16,384.
_WEIGHT_STEP = 2**-10
# Terms in at least this fraction of a shard's documents may score faster by matrix multiplication than by postings.
_COMMON_TERM_FRACTION = 0.05
# Approximate cost of accumulating one posting, measured in matrix multiply-add operations.
_POSTING_COST = 150
_SCORES_PER_BATCH = 2**21
_POSTING_DTYPE = np.dtype([("doc", np.int32), ("weight", np.float32)], align=True)
_HIT_DTYPE = np.dtype(
    [
        ("seed", np.int64),
        ("doc", np.int64),
        ("size", np.int64),
        ("score", np.float32),
        ("reserved", bool),
    ]
)

Block = dict[str, np.ndarray]


class CorpusStatistics(NamedTuple):
    """Serialized document frequencies of terms in multiple documents, dictionary-encoded terms, and corpus size."""

    frequencies: DataFrame
    coded_terms: np.ndarray
    n_docs: int
    n_words: int


def _serialize_block(
    save_fn: Callable = np.savez_compressed, **arrays: np.ndarray
) -> bytes:
    buffer = BytesIO()
    save_fn(buffer, **arrays)
    return buffer.getvalue()


def _deserialize_block(row: dict) -> Block:
    return dict(np.load(BytesIO(row["block"])))


def _read_blocks(files: list[str]) -> Iterator[Block]:
    for uri in files:
        with open_parquet_file(uri) as file:
            for batch in file.iter_batches(1, use_threads=False):
                yield from map(_deserialize_block, batch.to_pylist())


def decode_term_hashes(
    column: pa.StructArray, coded_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ``terms`` column into a flat array of term hashes and its row offsets."""
    (codes, byte_offsets), (oov_hashes, _) = map(flat_bytes, column.flatten())
    terms = np.append(coded_terms, 0).take(codes.view(np.uint16), mode="clip")
    terms[codes.view(np.uint16) == _OOV_TERM_CODE] = oov_hashes.view(np.int64)
    return terms, byte_offsets // 2


def _invert_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``terms`` in ascending order, their counts, and the indices that sort ``terms``."""
    return *np.unique(terms, return_counts=True), np.argsort(terms)


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integer values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _postings(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms (flattened), their frequencies, the row offsets, and each text's word count."""
    hashes, offsets = hash_words(texts)
    words = pa.array(hashes.view(np.int64)).dictionary_encode()
    pairs, counts = np.unique(
        parent_indices(offsets) << 32 | words.indices.to_numpy(), return_counts=True
    )
    terms = pa.DictionaryArray.from_arrays(pairs & 0xFFFFFFFF, words.dictionary)
    return (
        terms,
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(offsets))),
        np.diff(offsets),
    )


def count_terms(texts: pa.Array, coded_terms: np.ndarray) -> Columns:
    """Compute the ``TERM_SCHEMA`` columns for ``texts``, which must not contain nulls."""
    terms, counts, offsets, n_words = _postings(texts)
    code_lookup = pc.index_in(terms.dictionary, pa.array(coded_terms)).fill_null(
        _OOV_TERM_CODE
    )
    codes = code_lookup.take(terms.indices).to_numpy().astype(np.uint16)
    oov_idx = np.flatnonzero(codes == _OOV_TERM_CODE)
    oov_hashes = to_binary_array(
        terms.take(oov_idx).dictionary_decode().to_numpy(),
        np.searchsorted(oov_idx, offsets),
    )
    encoded_terms = pa.StructArray.from_arrays(
        [to_binary_array(codes, offsets), oov_hashes], ["codes", "spelled"]
    )
    return (
        n_words,
        np.diff(offsets) + _ROW_OVERHEAD,
        encoded_terms,
        to_binary_array(counts.astype(np.int32), offsets),
    )


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute statistics over all ``texts`` (non-null text), collecting only the 65,535 most frequent terms."""

    def count_doc_freqs(batches):
        for batch in slice_text_batches(batches, 2**21):
            terms, _, _, n_words = _postings(batch["text"])
            doc_freqs = np.bincount(terms.indices.to_numpy())
            yield terms.dictionary, doc_freqs, np.zeros_like(doc_freqs)
            yield [None], [batch.num_rows], [n_words.sum()]

    def serialize(batches):
        for batch in batches:
            yield [
                [
                    _serialize_block(
                        terms=batch["term"].to_numpy(),
                        n_docs=batch["n_docs"].to_numpy(),
                    )
                ]
            ]

    # The row with a null term holds the corpus totals.
    partial_counts = map_batches(
        texts.select("text"), count_doc_freqs, "term long, n_docs long, n_words long"
    )
    totals = aggregate(
        partial_counts, ["term"], "sum(n_docs) AS n_docs", "sum(n_words) AS n_words"
    )
    totals = materialize(totals.filter("term IS NULL OR n_docs > 1"))
    shared_terms = totals.filter("term IS NOT NULL").drop("n_words")
    top_terms = (
        shared_terms.orderBy(-shared_terms["n_docs"], "term")
        .limit(_OOV_TERM_CODE)
        .toArrow()["term"]
        .to_numpy()
    )
    corpus_size = totals.filter("term IS NULL").select("n_docs", "n_words").first() or (
        0,
        0,
    )
    return CorpusStatistics(
        materialize(map_batches(shared_terms, serialize, "block binary")),
        top_terms,
        *corpus_size,
    )


def _lookup_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    if not len(vocabulary):
        return np.full(len(terms), -1)
    indices = np.searchsorted(vocabulary, terms)
    return np.where(vocabulary.take(indices, mode="clip") == terms, indices, -1)


def _build_weighted_postings(
    docs: list[dict],
    freq_blocks: Iterable[Block],
    coded_terms: np.ndarray,
    n_docs: int,
    n_words: int,
) -> Block:
    """Build the postings of ``docs``, sorted by term, with BM25 weights in units of ``_WEIGHT_STEP``."""
    terms, offsets = decode_term_hashes(
        pa.array([doc["terms"] for doc in docs]), coded_terms
    )
    vocabulary, lengths, order = _invert_terms(terms)
    doc_indices = np.repeat(
        np.arange(len(docs), dtype=np.int32), np.diff(offsets)
    ).take(order)
    # Terms missing from the frequency blocks have a document frequency of 1.
    doc_freqs = np.ones(len(vocabulary))
    for block in freq_blocks:
        term_indices = _lookup_term_indices(vocabulary, block["terms"])
        doc_freqs[term_indices[term_indices >= 0]] = block["n_docs"][term_indices >= 0]
    doc_lengths = np.array([doc["n_words"] for doc in docs])
    scaled_idf = (
        np.log((n_docs + 1) / (doc_freqs + 0.5)) * (SATURATION + 1) / _WEIGHT_STEP
    )
    length_norm = SATURATION * (
        1 - LENGTH_DISCOUNT + LENGTH_DISCOUNT * doc_lengths * (n_docs / max(n_words, 1))
    )
    weights = (
        np.frombuffer(b"".join(doc["counts"] for doc in docs), np.int32)
        .take(order)
        .astype(np.float32)
    )
    weights /= weights + length_norm.astype(np.float32)[doc_indices]
    weights *= np.repeat(scaled_idf.astype(np.float32), lengths)
    postings = {"lengths": lengths, "holders": doc_indices, "steps": np.rint(weights)}
    metadata = {name: np.array([doc[name] for doc in docs]) for name in ("doc", "size")}
    return {"terms": vocabulary, **metadata} | {
        name: _downcast_unsigned(values) for name, values in postings.items()
    }


class InvertedIndex:
    """In-memory inverted index for a single shard."""

    def __init__(self, shard: Block):
        self._vocabulary = shard["terms"]
        self._starts = lengths_to_offsets(shard["lengths"])
        self._postings = np.empty(len(shard["holders"]), _POSTING_DTYPE)
        docs = self._postings["doc"]
        weights = self._postings["weight"]
        docs[:], weights[:] = shard["holders"], shard["steps"]
        weights *= np.float32(_WEIGHT_STEP)
        common_terms = np.flatnonzero(
            shard["lengths"] >= _COMMON_TERM_FRACTION * len(shard["doc"])
        )
        common_terms = common_terms[np.argsort(shard["lengths"][common_terms])[::-1]]
        self._common_lengths = shard["lengths"][common_terms].astype(np.int64)
        self._row = np.full(len(self._vocabulary), len(common_terms), np.int32)
        self._row[common_terms] = np.arange(len(common_terms))
        self._common = np.zeros((len(common_terms), len(shard["doc"])), np.float32)
        for row, start, stop in zip(
            self._common, self._starts[common_terms], self._starts[common_terms + 1]
        ):
            row[docs[start:stop]] = weights[start:stop]

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Return the index of each term in the shard's vocabulary, or -1 if it is absent."""
        return _lookup_term_indices(self._vocabulary, terms)

    def scores(
        self, queries: list[np.ndarray], out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a query-by-document score matrix. Each query holds the indices of its distinct terms, from ``places``.

        A cost estimate picks how many of the most frequent terms use matrix multiplication. Scores are unaffected.
        """
        queries = [term_indices[term_indices >= 0] for term_indices in queries]
        rows_by_query = [self._row.take(term_indices) for term_indices in queries]
        # The last column is a placeholder for all terms without a row in the dense matrix.
        query_mask = np.zeros((len(queries), len(self._common) + 1), np.float32)
        for term_mask, dense_rows in zip(query_mask, rows_by_query):
            term_mask[dense_rows] = 1
        savings = (
            query_mask[:, :-1].sum(axis=0) * self._common_lengths * _POSTING_COST
            - len(queries) * self._common.shape[1]
        )
        n_dense_terms = np.append(0, savings.cumsum()).argmax()
        scores = np.matmul(
            query_mask[:, :n_dense_terms], self._common[:n_dense_terms], out=out
        )
        postings_view = memoryview(self._postings.view(np.int64))
        for query_scores, term_indices, dense_rows in zip(
            scores, queries, rows_by_query
        ):
            sparse_terms = term_indices[dense_rows >= n_dense_terms]
            spans = map(
                slice,
                self._starts.take(sparse_terms).tolist(),
                self._starts.take(sparse_terms + 1).tolist(),
            )
            postings = np.frombuffer(
                b"".join(map(postings_view.__getitem__, spans)), _POSTING_DTYPE
            )
            np.add.at(query_scores, postings["doc"], postings["weight"])
        return scores


def _map_groups(
    df: DataFrame,
    sort_col: str,
    n_groups: int,
    blocks: DataFrame,
    group_fn: Callable[[list[dict], Iterable[Block]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``group_fn`` with each shard's rows, sorted by ``sort_col``, and a stream of all materialized ``blocks``.

    Tasks read the blocks directly from storage. If Arrow cannot open that storage, the blocks are instead replicated
    to every group through the shuffle.
    """
    files = files_for_tasks(blocks)

    def process_partition(batches):
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            subgroups = groupby(group, itemgetter("is_block"))
            is_block, rows = next(subgroups)
            if not is_block:
                rows, (_, block_rows) = list(rows), next(subgroups, (True, ()))
                yield from group_fn(
                    rows,
                    (
                        _read_blocks(files)
                        if files
                        else map(_deserialize_block, block_rows)
                    ),
                )

    tagged_df = df.selectExpr("*", "false AS is_block")
    if not files:
        replicas_df = blocks.selectExpr(
            f"explode(sequence(0, {n_groups - 1})) AS shard",
            "true AS is_block",
            "block",
        )
        tagged_df = tagged_df.unionByName(replicas_df, allowMissingColumns=True)
    partitioned_df = tagged_df.repartitionById(n_groups, "shard").sortWithinPartitions(
        "shard", "is_block", sort_col
    )
    return map_batches(partitioned_df, process_partition, schema)


def map_shards(
    docs: DataFrame,
    statistics: CorpusStatistics,
    n_shards: int,
    shard_fn: Callable[[list[dict], Block], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Shard and index ``docs`` (doc, size, ``TERM_SCHEMA``), then call ``shard_fn`` on each non-empty shard.

    ``shard_fn`` receives the shard's rows sorted by doc, and the arrays needed to build its ``InvertedIndex``.
    """
    frequencies, *corpus_stats = statistics

    def index_shard(rows, blocks):
        return shard_fn(rows, _build_weighted_postings(rows, blocks, *corpus_stats))

    sharded_docs = docs.selectExpr(
        f"int(pmod(xxhash64(doc), {n_shards})) AS shard", "*"
    )
    return _map_groups(sharded_docs, "doc", n_shards, frequencies, index_shard, schema)


def _reserve_documents(
    scores: np.ndarray, budgets: np.ndarray, sizes: np.ndarray, reserved: np.ndarray
) -> list[int]:
    """Greedily fill each seed's budget with top unreserved documents; update ``reserved`` and return flat indices."""
    flat_indices = []
    for seed, budget in enumerate(budgets.tolist()):
        candidate_scores = np.where(reserved, -1, scores[seed])
        while (
            budget > 0 and candidate_scores[best_doc := candidate_scores.argmax()] >= 0
        ):
            candidate_scores[best_doc], reserved[best_doc] = -1, True
            budget -= sizes[best_doc]
            flat_indices.append(seed * len(sizes) + best_doc)
    return flat_indices


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of the top ``k`` scores in each row, breaking ties by lowest index."""
    indices = np.empty((min(k, scores.shape[1]), len(scores)), np.int64)
    flat_scores = scores.reshape(-1)
    top_scores = np.empty(indices.shape, scores.dtype)
    for rank in range(len(indices)):
        indices[rank] = np.arange(len(scores)) * scores.shape[1] + scores.argmax(axis=1)
        top_scores[rank], flat_scores[indices[rank]] = flat_scores[indices[rank]], -1
    flat_scores[indices] = top_scores
    return indices.ravel()


def _search_shard(
    shard: Block,
    index: InvertedIndex,
    queries: list[np.ndarray],
    budgets: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` hits in the shard and its reserved documents. ``seed`` is the query's index."""
    doc_ids, sizes = shard["doc"], shard["size"]
    reserved = np.zeros(len(doc_ids), bool)
    batch_size = _SCORES_PER_BATCH // max(len(doc_ids), 2**13) + 1
    # Batching queries of similar length is more efficient, but reservations must be made in input order.
    order = (
        np.arange(len(queries))
        if len(budgets)
        else np.argsort([len(term_indices) for term_indices in queries])
    )
    score_buffer = np.empty((min(batch_size, len(queries)), len(doc_ids)), np.float32)
    for start in range(0, len(queries), batch_size):
        batch_seeds = order[start : start + batch_size]
        scores = index.scores(
            [queries[seed] for seed in batch_seeds], score_buffer[: len(batch_seeds)]
        )
        reserved_idx = np.array(
            _reserve_documents(
                scores, budgets[start : start + batch_size], sizes, reserved
            ),
            np.int64,
        )
        hit_idx = np.union1d(_top_k_indices(scores, k), reserved_idx)
        seed, doc = np.divmod(hit_idx, len(doc_ids))
        hit_columns = (
            batch_seeds[seed],
            doc_ids[doc],
            sizes[doc],
            scores[seed, doc],
            np.isin(hit_idx, reserved_idx),
        )
        yield np.rec.fromarrays(hit_columns, _HIT_DTYPE)


def _select_top_hits(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``hits`` that are reserved or in their seed's top ``k``, along with their 1-based ranks."""
    hits = hits[np.lexsort((hits["doc"], -hits["score"], hits["seed"]))]
    ranks = np.arange(1, len(hits) + 1) - np.searchsorted(hits["seed"], hits["seed"])
    keep_mask = (ranks <= k) | hits["reserved"]
    return hits[keep_mask], ranks[keep_mask]


def search(
    seeds: DataFrame,
    docs: DataFrame,
    statistics: CorpusStatistics,
    *,
    k: int,
    n_shards: int,
    salt: int = 0,
) -> DataFrame:
    """Find the top ``k`` of all ``docs`` (doc, size, ``TERM_SCHEMA``) for each row of ``seeds`` (seed, room, terms).

    Returns (seed, room, doc, size, score, reserved, rank). Ranks are 1-based, with ties broken by ascending doc.

    Many seeds may compete for the same few documents, so a seed with a positive size budget (``room``) also *reserves*
    documents from one shard, selected by ``salt``. It takes the highest-scoring unreserved documents until their total
    size reaches the budget. For a reserved document outside the top ``k``, the rank exceeds ``k`` but is not exact.
    """
    coded_terms = statistics.coded_terms

    # Store shards uncompressed, because every query group deserializes every shard.
    def serialize_shard(rows, shard):
        yield [[_serialize_block(np.savez, number=rows[0]["shard"], **shard)]]

    def search_group(rows, shards):
        seed_ids, budgets = (
            np.array([row[name] for row in rows]) for name in ("seed", "room")
        )
        terms, offsets = decode_term_hashes(
            pa.array([row["terms"] for row in rows]), coded_terms
        )
        (vocabulary, terms), (hits, ranks) = np.unique(
            terms, return_inverse=True
        ), _select_top_hits(np.empty(0, _HIT_DTYPE), k)
        for shard in shards:
            index = InvertedIndex(shard)
            is_assigned_shard = shard["number"] == rows[0]["shard"]
            queries = np.split(index.places(vocabulary).take(terms), offsets[1:-1])
            shard_hits = _search_shard(
                shard, index, queries, budgets if is_assigned_shard else budgets[:0], k
            )
            hits, ranks = _select_top_hits(np.concatenate([hits, *shard_hits]), k)
        yield seed_ids[hits["seed"]], budgets[hits["seed"]], *(
            hits[name].copy() for name in _HIT_DTYPE.names[1:]
        ), ranks

    doc_terms = docs.select("doc", "size", "n_words", "terms", "counts")
    shards = materialize(
        map_shards(doc_terms, statistics, n_shards, serialize_shard, "block binary")
    )
    sharded_seeds = seeds.selectExpr(
        f"int(pmod(xxhash64(seed, 'home', {salt}), {n_shards})) AS shard",
        "seed",
        "room",
        "terms",
    )
    schema = "seed long, room long, doc long, size long, score float, reserved boolean, rank int"
    return _map_groups(sharded_seeds, "seed", n_shards, shards, search_group, schema)
