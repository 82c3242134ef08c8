import math
import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from orderwire.llm.bm25 import (
    TERM_SCHEMA,
    InvertedIndex,
    compute_corpus_statistics,
    count_terms,
    search,
)
from orderwire.llm.packing import assemble_sequences, pack_documents, place_documents
from orderwire.llm.workers import select_id_and_text, map_batches, map_texts
from orderwire.sources.scratch import materialize
from tests.brute_force.world import group_by
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_random_text,
)


def generate_topic_texts(n_topics, docs_per_topic):
    """Generate short texts in round-robin topic order, each mixing topic-specific and common words."""
    rng = random.Random(0)
    common_words = generate_random_text("common", 10).split()
    topic_vocabularies = [
        generate_random_text(topic, 12).split() for topic in range(n_topics)
    ]
    return [
        " ".join(rng.choices(words + common_words, k=rng.randint(15, 30)))
        for words in topic_vocabularies * docs_per_topic
    ]


def test_packs_each_token_exactly_once_without_gaps(spark, byte_tokenizer):
    rows = make_edge_case_rows() + list(
        enumerate(
            generate_edge_case_texts(100)
            + generate_topic_texts(10, 30)
            + [generate_random_text("hot", 40)] * 300
        )
    )
    docs_df = documents(spark, rows)
    packed_df = pack_documents(
        docs_df, byte_tokenizer, window=128, end_id=9, shard_load=60_000
    )
    chunks = packed_df.collect()

    encoded_docs = [
        [*ids, 9]
        for ids in encode_with_reference_tokenizer(
            byte_tokenizer, [text for _, text in rows]
        )
    ]
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens, *indexed_token)
        for chunk in chunks
        for indexed_token in enumerate(
            np.frombuffer(chunk.token_bytes, "<u4").tolist(), chunk.start
        )
    ) == Counter(
        (row[0], len(ids), *indexed_token)
        for row, ids in zip(rows, encoded_docs)
        for indexed_token in enumerate(ids)
    )
    sequences = group_by(
        sorted(chunks, key=lambda chunk: chunk.offset), lambda chunk: chunk.sequence_id
    ).values()
    for sequence in sequences:
        end_offsets = np.cumsum([chunk.length for chunk in sequence]).tolist()
        assert [chunk.offset for chunk in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 128
    assert sum(map(len, encoded_docs)) > 0.99 * 128 * len(sequences)
    repacked_df = pack_documents(
        docs_df.repartition(3), byte_tokenizer, window=128, end_id=9, shard_load=60_000
    )
    assert_same_rows(repacked_df, map(tuple, chunks))


def test_sequences_group_documents_by_topic(spark, byte_tokenizer):
    docs_df = documents(spark, enumerate(generate_topic_texts(20, 40)))
    packed_df = pack_documents(docs_df, byte_tokenizer, window=200, shard_load=20_000)
    sequences = collect_rows(
        assemble_sequences(packed_df, window=200), "doc_ids", "length(token_bytes)"
    )
    assert {size for _, size in sequences} == {800}
    assert (
        np.mean(
            [
                doc_id % 20 == doc_ids[0] % 20
                for doc_ids, _ in sequences
                for doc_id in doc_ids[1:]
            ]
        )
        > 0.7
    )


def make_bm25_scorer(texts):
    """Return a reference BM25 scorer that takes a query and a document as indices into ``texts``."""
    term_counts = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    mean_length = np.mean([counts.total() for counts in term_counts])
    idf = {
        term: math.log(1 + (len(term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def score(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * term_counts[doc].total() / mean_length)
        return sum(
            idf[term]
            * term_counts[doc][term]
            * 2.2
            / (term_counts[doc][term] + length_norm)
            for term in term_counts[seed]
        )

    return score


def build_term_index(spark, texts, size_expr):
    texts_df = select_id_and_text(documents(spark, enumerate(texts)))
    corpus_stats = compute_corpus_statistics(texts_df)
    # Drop half of the coded terms so that shared terms use both the coded and uncoded representations.
    coded_terms = corpus_stats.coded_terms[::2].copy()

    def count_batch_terms(batch):
        return batch["doc_id"], *count_terms(batch["text"], coded_terms)

    docs_df = map_texts(
        texts_df, count_batch_terms, f"doc long, {TERM_SCHEMA}"
    ).selectExpr("*", f"bigint({size_expr}) AS size")
    return materialize(docs_df), corpus_stats._replace(coded_terms=coded_terms)


@pytest.mark.parametrize(
    "n_shards, shuffled", [(1, False), (7, False), (70, False), (7, True)]
)
def test_search_returns_global_top_k_regardless_of_sharding(
    spark, monkeypatch, n_shards, shuffled
):
    if shuffled:
        monkeypatch.setattr("orderwire.llm.bm25.files_for_tasks", lambda df: [])
    texts = [
        f"{text} {generate_random_text(seed, seed % 60, 'abc')}"
        for seed, text in enumerate(generate_topic_texts(40, 15))
    ]
    (docs_df, corpus_stats), score = build_term_index(
        spark, texts, 1
    ), make_bm25_scorer(texts)
    seeds_df = docs_df.filter("doc % 20 = 0").selectExpr(
        "doc AS seed", "0L AS room", "terms"
    )
    hits = collect_rows(
        search(seeds_df, docs_df, corpus_stats, k=6, n_shards=n_shards),
        "seed",
        "rank",
        "doc",
        "score",
    )
    ranked_scores = {
        seed: sorted((score(seed, doc) for doc in range(600)), reverse=True)
        for seed in range(0, 600, 20)
    }
    assert (
        len({(seed, doc) for seed, _, doc, _ in hits})
        == len(hits)
        == 6 * len(ranked_scores)
    )
    for seed, rank, doc, actual_score in hits:
        assert [score(seed, doc), ranked_scores[seed][rank - 1]] == pytest.approx(
            [actual_score] * 2, abs=0.01
        )


def test_strict_mode_never_skips_higher_scoring_available_document(spark):
    texts = generate_topic_texts(12, 8)
    (docs_df, corpus_stats), score = build_term_index(
        spark, texts, "3 + doc % 5"
    ), make_bm25_scorer(texts)
    chunks = place_documents(
        docs_df, corpus_stats, window=16, neighbours=5, strict=True, shard_load=2500
    ).collect()
    last_round_by_doc = {
        chunk.doc: chunk.round for chunk in chunks if chunk.length == chunk.size
    }
    assert len(last_round_by_doc) == len(texts) and max(last_round_by_doc.values()) > 1
    assigned_doc_rounds = {(chunk.doc, chunk.round) for chunk in chunks}
    for chunk in chunks:
        available_docs = [
            doc
            for doc, last_round in last_round_by_doc.items()
            if last_round > chunk.round
            and (doc, chunk.round) not in assigned_doc_rounds
        ]
        if chunk.offset:
            assert all(
                score(chunk.seed, doc) <= score(chunk.seed, chunk.doc) + 0.01
                for doc in available_docs
            )


def test_duplicates_competing_for_same_neighbours_are_placed_in_few_rounds(spark):
    docs_df, corpus_stats = build_term_index(
        spark, [generate_random_text("hot", 40)] * 3000, 5
    )
    placements_df = place_documents(
        docs_df, corpus_stats, window=32, neighbours=5, strict=False, shard_load=50_000
    )
    n_tokens, n_sequences, last_round = placements_df.selectExpr(
        "sum(length)", "count(DISTINCT seed)", "max(round)"
    ).first()
    assert (n_tokens, n_sequences) == (
        15_000,
        math.ceil(15_000 / 32),
    ) and last_round < 6


def test_handles_empty_input_and_null_or_empty_text(spark, byte_tokenizer):
    assert pack_documents(documents(spark, []), byte_tokenizer).isEmpty()
    packed_df = pack_documents(documents(spark, [(1, None), (2, "")]), byte_tokenizer)
    assert sorted(collect_rows(packed_df, "doc_id", "length", "offset")) == [
        (1, 1, 0),
        (2, 1, 1),
    ]


def test_search_stages_emit_only_top_k_hits_regardless_of_shard_count(
    spark, monkeypatch
):
    docs_df, corpus_stats = build_term_index(spark, generate_topic_texts(10, 20), 1)
    seeds_df = docs_df.filter("doc % 20 = 0").selectExpr(
        "doc AS seed", "0L AS room", "terms"
    )
    stage_outputs = []

    def spy_map_batches(*args):
        stage_outputs.append(map_batches(*args))
        return stage_outputs[-1]

    monkeypatch.setattr("orderwire.llm.bm25.map_batches", spy_map_batches)
    assert search(seeds_df, docs_df, corpus_stats, k=3, n_shards=8).count() == 30
    assert max(df.count() for df in stage_outputs) == 30


def test_term_counting_batches_are_limited_to_about_one_megabyte(
    spark, byte_tokenizer, settings, monkeypatch
):
    def count_terms_with_size_check(texts, coded_terms):
        assert pc.sum(pc.binary_length(texts)).as_py() < 1.2 * 2**20
        return count_terms(texts, coded_terms)

    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(
        "orderwire.llm.packing.count_terms", count_terms_with_size_check
    )
    text = "one two three " * 4000
    packed_df = pack_documents(
        documents(spark, enumerate([text] * 50)).coalesce(1), byte_tokenizer
    )
    assert packed_df.selectExpr("sum(length)").first()[0] == 50 * (
        len(encode_with_reference_tokenizer(byte_tokenizer, [text])[0]) + 1
    )


@pytest.mark.parametrize("posting_cost", [0, 5, 10**6])
def test_scores_are_independent_of_dense_sparse_term_split(monkeypatch, posting_cost):
    monkeypatch.setattr("orderwire.llm.bm25._POSTING_COST", posting_cost)
    rng = np.random.default_rng(0)
    quantized_weights = rng.integers(1, 9000, (50, 200)) * (
        rng.random((50, 200)) < rng.random((50, 1)) ** 3
    )
    term_ids, doc_ids = quantized_weights.nonzero()
    postings = {
        "lengths": np.bincount(term_ids, minlength=50),
        "holders": doc_ids,
        "steps": quantized_weights[term_ids, doc_ids],
    }
    index = InvertedIndex({"terms": np.arange(50), "doc": np.arange(200), **postings})
    query_term_masks = rng.random((30, 50)) < 0.3
    score_buffer = np.full((30, 200), np.nan, np.float32)
    index.scores(
        [np.append(np.flatnonzero(mask), -1) for mask in query_term_masks], score_buffer
    )
    assert np.array_equal(score_buffer * 1024, query_term_masks @ quantized_weights)
