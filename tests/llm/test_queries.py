"""Test the queries and pipeline on sample data against reference implementations in Python and SQL."""

import re
from hashlib import sha256
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from orderwire.llm import queries
from tests.brute_force.world import group_by
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, ids_crc32, encode_with_reference_tokenizer


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


def read(folder, table, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{table}", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(folder):
    return dict(read(folder, "documents.parquet", "doc_id", "text"))


def test_license_report(spark, folder, texts):
    phrases = {
        "cc-by": ["cc", "by"],
        "gpl": ["general", "public", "license"],
        "reserved": ["all", "rights", "reserved"],
    }
    expected = []
    for doc_id, text in texts.items():
        words = [
            word.encode().lower().decode()
            for word in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text)
        ]
        matches = {
            i: label
            for label, p in phrases.items()
            for i in range(len(words))
            if words[i : i + len(p)] == p
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *match_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report = collect_rows(queries.report_licenses(spark, folder))
    assert_same_rows([row[:6] for row in report], expected)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"} <= {
        row[6] for row in report
    }


def test_line_dedup(spark, folder, texts):
    deduped_texts = brute_force.without_repeated_lines(list(texts.values()), 20)
    seen_lines = set()
    expected = []
    for (doc_id, text), deduped in zip(texts.items(), deduped_texts):
        lines = text.split("\n")
        expected.append(
            (
                doc_id,
                deduped,
                len(lines) - len(set(lines) - seen_lines),
                deduped != text and not deduped.strip(),
            )
        )
        seen_lines.update(lines)
    result_df = queries.deduplicate_lines(spark, folder)
    assert_same_rows(
        collect_rows(
            result_df, "doc_id", "text", "n_deleted_lines + n_spared_lines", "emptied"
        ),
        expected,
    )


def test_near_duplicate_clusters(spark, folder, texts):
    doc_ids = list(texts)
    clusters = brute_force.find_similarity_clusters(list(texts.values()))
    expected = [
        (doc_id, doc_ids[min(members)], len(members))
        for doc_id, members in zip(doc_ids, clusters)
    ]
    result_df = queries.group_near_duplicates(spark, folder)
    assert_same_rows(
        collect_rows(result_df, "doc_id", "class_id", "class_size"), expected
    )


def test_nearest_embeddings(spark, folder):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    expected = connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert_same_rows(queries.nearest_embeddings(spark, folder), expected)


def test_quality_filter_agrees_with_held_out_labels(spark, folder, texts):
    report = collect_rows(
        queries.report_quality(spark, folder).drop("cohort", "distance")
    )
    assert_same_rows(
        [row[:-1] for row in report],
        [(i, *brute_force.compute_base_counts(text)) for i, text in texts.items()],
    )
    predictions = {
        doc_id: is_kept
        for doc_id, *_, base_failed, is_kept in report
        if not base_failed
    }
    for label, rows in group_by(
        read(folder, "labels.parquet", "doc_id", "quality"), lambda row: row[1]
    ).items():
        is_correct = [
            predictions[doc_id] == label for doc_id, _ in rows if doc_id in predictions
        ]
        assert sum(is_correct) > 0.97 * len(is_correct)


def test_token_store(spark, folder, texts, byte_tokenizer):
    token_ids = [
        [*encoded, 0]
        for encoded in encode_with_reference_tokenizer(byte_tokenizer, texts.values())
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(ids_crc32, token_ids),
    )
    assert_same_rows(queries.store_token_ids(spark, folder), expected)


def assert_pieces_reconstruct_texts(chunks, texts, tokenizer):
    chunks_by_doc = group_by(sorted(chunks), lambda chunk: chunk[0])
    assert set(chunks_by_doc) == set(texts)
    for doc_id, encoded in zip(
        texts, encode_with_reference_tokenizer(tokenizer, texts.values())
    ):
        token_ids, next_start = [*encoded, 1], 0
        for _, start, length, crc, doc_tokens, *_ in chunks_by_doc[doc_id]:
            assert (start, crc, doc_tokens) == (
                next_start,
                ids_crc32(token_ids[start : start + length]),
                len(token_ids),
            )
            next_start += length
        assert next_start == len(token_ids)
    assert len({chunk[5] for chunk in chunks}) == -(
        -sum(chunk[2] for chunk in chunks) // 2048
    )


def test_packing(spark, folder, texts, byte_tokenizer):
    assert_pieces_reconstruct_texts(
        collect_rows(queries.pack_related_documents(spark, folder)),
        texts,
        byte_tokenizer,
    )


def test_encoding_and_decoding(spark, folder, texts, word_tokenizer):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(reference_tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            texts, encode_with_reference_tokenizer(word_tokenizer, texts.values())
        )
    ]
    assert_same_rows(queries.encode_and_decode(spark, folder), expected)


def test_page_url_filtering(spark, folder):
    expected = []
    for page_id, url in read(folder, "pages.parquet", "page_id", "url"):
        host, path, rule, pattern, verdict = brute_force.classify_url(
            url, queries.SITE_RULES, queries.PATTERN_RULES
        )
        expected.append((page_id, host, path, rule, verdict, pattern))
    assert_same_rows(queries.filter_page_urls(spark, folder), expected)


def test_importance_sampling_with_benchmark_target(spark, folder, texts):
    target_texts = [text for (text,) in read(folder, "benchmark.parquet", "text")]
    expected = brute_force.sample_by_importance(list(texts.items()), target_texts)
    assert_same_rows(queries.draw_like_benchmark(spark, folder), expected)


def test_substring_dedup(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduped_bytes) in zip(
            texts, brute_force.remove_repeated_windows(texts.values(), 400)
        )
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_same_rows(queries.deduplicate_substrings(spark, folder), expected)
