"""Pack documents into training sequences so that each sequence holds related texts.

Full windows of a long document become sequences of their own. The remainder of each document enters a pool that is
packed in rounds. In each round, some documents are sampled as *seeds* to start new sequences. Every seed with spare
capacity queries all shards of a BM25 index over the unplaced documents for its top matches. A document matched by
several seeds is assigned to one of them, and each seed appends its documents in score order. A document that
overflows the window is split, and its remainder stays in the pool. Once the pool is a small fraction of one shard,
a single task processes the remaining seeds sequentially.

Every seed is scored against every unplaced document, so the cost is quadratic in the corpus size.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwire.llm.arrays import to_binary_array, flat_lists, parent_indices
from orderwire.llm.bm25 import (
    TERM_SCHEMA,
    CorpusStatistics,
    InvertedIndex,
    compute_corpus_statistics,
    count_terms,
    map_shards,
    search,
    decode_term_hashes,
)
from orderwire.llm.tokenizing import broadcast_encoder
from orderwire.llm.workers import DOCUMENT_KEY, TEXT_EXPR, map_texts, shuffles_released
from orderwire.operators.keyed import aggregate, first_per_key, lookup
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import (
    iterate_until_converged,
    materialize,
    materialize_with_cleanup,
)

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary"
# The first ``length`` of a document's remaining ``size`` tokens are placed at ``offset`` in the sequence of ``seed``.
_PLACEMENT_SCHEMA = "doc long, size long, length long, seed long, offset long"
# Each round opens this fraction of the sequences the pool could fill, so the last seeds still have candidates.
_OPEN_SEQUENCE_FRACTION = 0.8
# A single task finishes the pool once it shrinks to this fraction of a shard.
_FINAL_ROUND_FRACTION = 1 / 8


def _assign_doc_indices(texts: DataFrame) -> DataFrame:
    """Return (key, doc), where ``doc`` is the zero-based index of each row of ``texts`` in key order."""
    key_counts = aggregate(texts, ["key"], "count(*) AS n").selectExpr(
        "0 AS everything", "*"
    )
    running_counts = add_running_aggregates(
        key_counts, ["everything"], ["key"], earlier=("sum", "n")
    )
    return materialize(
        running_counts.selectExpr(
            "key", "explode(sequence(nvl(earlier, 0), nvl(earlier, 0) + n - 1)) AS doc"
        )
    )


def _resolve_placements(hits: DataFrame, neighbours: int, strict: bool) -> DataFrame:
    """Assign each document in the search ``hits`` to at most one seed.

    Priority goes to seeds that have capacity for the document even if they get all their better matches, then to
    seeds that rank it in their top ``neighbours``, then to the seed that has it as a fallback. Ties go to the
    highest score.
    """
    preceding_size_expr = "sum(size) OVER (PARTITION BY seed ORDER BY score DESC, doc ROWS UNBOUNDED PRECEDING) - size"
    candidates = hits.selectExpr(
        "*",
        f"CASE WHEN rank > {neighbours} THEN 2 WHEN {preceding_size_expr} >= room THEN 1 ELSE 0 END turn",
    )
    assignments = first_per_key(
        candidates.filter("turn = 0") if strict else candidates,
        ["doc"],
        "turn, -score, seed",
    )
    return assignments.selectExpr(
        "doc", "size", "seed", f"room - ({preceding_size_expr}) AS room"
    ).filter("room > 0")


def _place_remaining(
    pool: DataFrame, statistics: CorpusStatistics, window: int
) -> DataFrame:
    """Place all of a small ``pool`` in a single task, filling open sequences before starting new ones."""
    coded_terms = statistics.coded_terms

    def pack_shard(members, shard):
        index = InvertedIndex(shard)
        sizes = shard["size"].copy()
        open_seeds = [seed for seed, member in enumerate(members) if member["filled"]]
        placements = []
        while sizes.any():
            seed = open_seeds.pop() if open_seeds else np.flatnonzero(sizes)[0]
            filled = members[seed]["filled"]
            terms = decode_term_hashes(pa.array([members[seed]["terms"]]), coded_terms)[
                0
            ]
            scores = np.where(sizes > 0, index.scores([index.places(terms)])[0], -1)
            scores[seed] = np.inf if sizes[seed] else -1
            while filled < window and scores[best := scores.argmax()] >= 0:
                length = min(sizes[best], window - filled)
                placements.append(
                    (
                        members[best]["doc"],
                        sizes[best],
                        length,
                        members[seed]["doc"],
                        filled,
                    )
                )
                sizes[best], scores[best], filled = (
                    sizes[best] - length,
                    -1,
                    filled + length,
                )
        yield np.array(placements, np.int64).reshape(-1, 5).T.copy()

    return map_shards(pool, statistics, 1, pack_shard, _PLACEMENT_SCHEMA)


def place_documents(
    docs: DataFrame,
    statistics: CorpusStatistics,
    *,
    window: int,
    neighbours: int,
    strict: bool,
    shard_load: int,
) -> DataFrame:
    """Assign ``docs`` (doc, size from 1 to ``window`` - 1, ``TERM_SCHEMA``) to sequences; doc must be unique.

    Returns (doc, size, length, seed, offset, round): in that round, the first ``length`` of the document's remaining
    ``size`` tokens were placed at ``offset`` in the sequence started by document ``seed``.
    """
    round_counter, placements = count(), []

    def compute_placements(pool: DataFrame, round_number: int) -> DataFrame:
        load, n_tokens, n_open, n_unplaced = pool.selectExpr(
            "coalesce(sum(load), 0)",
            "sum(size + filled)",
            "count_if(size = 0)",
            "count_if(size > 0)",
        ).first()
        if load <= shard_load * _FINAL_ROUND_FRACTION or n_open + n_unplaced == 1:
            return _place_remaining(pool, statistics, window)
        seed_fraction = (
            max(_OPEN_SEQUENCE_FRACTION * n_tokens / window, 1) - n_open
        ) / n_unplaced
        is_new_seed = f"size > 0 AND pmod(xxhash64(doc, {round_number}), {2**40}) < {seed_fraction * 2**40}D"
        seeds = pool.filter(f"size = 0 OR {is_new_seed}").selectExpr(
            "doc AS seed", f"{window} - filled - size room", "terms"
        )
        candidates = pool.filter(f"size > 0 AND NOT ({is_new_seed})")
        hits = search(
            seeds,
            candidates,
            statistics,
            k=neighbours,
            n_shards=load // shard_load + 1,
            salt=round_number,
        )
        return (
            _resolve_placements(hits, neighbours, strict)
            .selectExpr(
                "doc",
                "size",
                "least(size, room) AS length",
                "seed",
                f"{window} - room AS offset",
            )
            .union(
                pool.filter(is_new_seed).selectExpr("doc", "size", "size", "doc", "0L")
            )
        )

    def run_round(pool: DataFrame) -> DataFrame:
        round_number = next(round_counter)
        round_placements = materialize_with_cleanup(
            lambda: compute_placements(pool, round_number).selectExpr(
                "*", f"{round_number} AS round"
            )
        )
        placements.append(round_placements)
        token_deltas = round_placements.selectExpr(
            "stack(2, doc, length, 0L, seed, 0L, length) AS (doc, used, added)"
        )
        return (
            lookup(
                pool,
                aggregate(
                    token_deltas, ["doc"], "sum(used) AS used", "sum(added) AS added"
                ),
                ["doc"],
            )
            .selectExpr(
                "* EXCEPT (size, filled, used, added)",
                "size - coalesce(used, 0) AS size",
                "filled + coalesce(added, 0) AS filled",
            )
            .filter(f"size > 0 OR filled BETWEEN 1 AND {window - 1}")
        )

    # A seed stays in the pool with size 0 while its sequence is partially filled.
    iterate_until_converged(docs.selectExpr("*", "0L AS filled"), run_round, "size > 0")
    return reduce(DataFrame.union, placements)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 2048,
    end_id: int = 1,
    neighbours: int = 5,
    strict: bool = False,
    shard_load: int = 6_000_000,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text), each followed by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per piece: ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, placed at
    ``offset`` in sequence ``sequence_id``. ``token_bytes`` holds the token ids as little-endian 32-bit integers.
    Sequence ids are unique but not consecutive. The result does not depend on how the input is partitioned.

    In each round, a seed selects its top ``neighbours`` among all unplaced documents. If they go to other seeds or
    do not fill the window, it uses the best fallback candidates reserved for it by one shard, which keeps the number
    of rounds low. With ``strict`` it searches again instead and never skips a better unplaced document; this takes
    many rounds when seeds compete for the same documents. ``shard_load`` is the approximate postings count per task.

    A null or empty text is encoded as just ``end_id``, and a long text spans several sequences. Every row is packed,
    including duplicates and rows with a null id. Score ties go to the smaller doc_id. Other columns are ignored, and
    empty input returns no rows.
    """
    if min(window, neighbours, shard_load) < 1:
        raise ValueError("window, neighbours and shard_load must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS key", f"{TEXT_EXPR} AS text")

    def count_tokens_and_terms(batch):
        return (
            batch["doc"],
            np.diff(encoder().encode(batch["text"])[1]) + 1,
            *count_terms(batch["text"], coded_terms),
        )

    # Token ids are larger than their texts, so tokenize again here rather than storing them across rounds.
    def split_into_pieces(batch):
        token_ids, doc_bounds = encoder().encode(batch["text"], end_id)
        (starts, piece_bounds), (sequences, _), (offsets, _) = map(
            flat_lists, batch.columns[2:]
        )
        doc_idx = parent_indices(piece_bounds)
        split_points = np.append(doc_bounds[doc_idx] + starts, len(token_ids))
        token_bytes = to_binary_array(token_ids.astype("<i4", copy=False), split_points)
        return (
            batch["doc_id"].take(doc_idx),
            starts,
            np.diff(split_points),
            np.diff(doc_bounds)[doc_idx],
            sequences,
            offsets,
            token_bytes,
        )

    with shuffles_released(docs.sparkSession):
        statistics = compute_corpus_statistics(texts)
        doc_indices = _assign_doc_indices(texts)
        coded_terms = statistics.coded_terms
        distinct_texts = texts.dropDuplicates(["key"])
        indexed_texts = distinct_texts.join(doc_indices, "key").select("doc", "text")
        doc_stats = materialize(
            map_texts(
                indexed_texts,
                count_tokens_and_terms,
                f"doc long, n_tokens long, {TERM_SCHEMA}",
            )
        )
        pool = doc_stats.selectExpr(
            "* EXCEPT (n_tokens)", f"n_tokens % {window} AS size"
        ).filter("size > 0")
        placements = place_documents(
            pool,
            statistics,
            window=window,
            neighbours=neighbours,
            strict=strict,
            shard_load=shard_load,
        )

    # A sequence's id is its seed's document index. Full-window sequences get ids above all document indices.
    tail_placements = aggregate(
        placements,
        ["doc"],
        "sort_array(collect_list(struct(size, seed, offset)), false) AS tail",
    )
    split_plans = (
        doc_indices.join(doc_stats.select("doc", "n_tokens"), "doc")
        .join(tail_placements, "doc", "left")
        .selectExpr(
            "*",
            f"array_remove(sequence(0L, n_tokens DIV {window}), n_tokens DIV {window}) AS whole",
        )
        .selectExpr(
            "key",
            f"transform(whole, n -> n * {window}) || nvl(transform(tail.size, n -> n_tokens - n), array()) AS starts",
            f"transform(whole, n -> doc + (n + 1) * {statistics.n_docs}) || nvl(tail.seed, array()) AS sequences",
            "transform(whole, n -> 0L) || nvl(tail.offset, array()) AS offsets",
        )
    )
    texts_with_splits = distinct_texts.join(split_plans, "key").select(
        "key.doc_id", "text", "starts", "sequences", "offsets"
    )
    return map_texts(texts_with_splits, split_into_pieces, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pieces`` into (sequence_id, n_tokens, doc_ids, offsets, token_bytes), padded to ``window`` tokens.

    A sequence has at most ``window`` pieces, so group size is bounded. ``doc_ids`` has one entry per piece, including
    null and duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', CAST({window} - n_tokens AS int)))"
    return aggregate(
        pieces,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(struct(offset, doc_id, token_bytes))) AS pieces",
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"concat(aggregate(pieces.token_bytes, X'', (head, piece) -> concat(head, piece)), {padding_expr}) AS token_bytes",
    )
