import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderwire.llm import tokenizing
from orderwire.llm.arrays import to_list_array, lengths_to_offsets
from orderwire.llm.bpe import compile_encoder, decode_documents, encode_documents
from orderwire.llm.bpe_automaton import TokenAutomaton
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
)


def apply_merges_sequentially(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            result[-1:] = (
                [merged]
                if result[-1:] + [token] == [left, right]
                else [*result[-1:], token]
            )
        word = result
    return word


@pytest.mark.parametrize("seed", range(20))
def test_automaton_encoding_and_acceptance_match_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(
            range(len(vocab)), [1 / len(symbols) for symbols in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton([0, 1], merges)

    words = [word for length in range(9) for word in product([0, 1], repeat=length)]
    encoded = automaton.encode(
        np.array([symbol for word in words for symbol in word]),
        lengths_to_offsets(list(map(len, words))),
    )
    assert to_list_array(*encoded).to_pylist() == [
        apply_merges_sequentially(word, merges) for word in words
    ]
    for word in words[1:]:
        assert automaton.encode(np.array(word), lengths_to_offsets([len(word)]))[
            0
        ].tolist() == apply_merges_sequentially(word, merges)
    for tokens in product(range(len(vocab)), repeat=3):
        word = [symbol for token in tokens for symbol in vocab[token]]
        assert automaton.accepts(tokens) == (
            apply_merges_sequentially(word, merges) == list(tokens)
        )


@pytest.mark.parametrize("tokenizer", ["word_tokenizer", "byte_tokenizer"])
def test_encoding_and_decoding_match_reference_tokenizer(spark, request, tokenizer):
    path = request.getfixturevalue(tokenizer)
    rows = make_edge_case_rows() + list(
        enumerate([*generate_edge_case_texts(2000), "a" * 5001, "ha" * 2000])
    )
    ids = encode_with_reference_tokenizer(path, [text for _, text in rows])
    expected = list(
        zip(
            [row[0] for row in rows],
            ids,
            Tokenizer.from_file(path).decode_batch(ids, False),
        )
    )
    encoded_df = encode_documents(
        documents(spark, rows).coalesce(1), path, with_decoded=True
    )
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        decode_documents(encoded_df, path),
        [(doc_id, decoded) for doc_id, _, decoded in expected],
    )


def test_mixed_long_and_short_words_match_reference_tokenizer(word_tokenizer):
    rng = random.Random(0)
    long_words = [
        "a" * 1_000_001,
        "-=" * 200_000,
        *("".join(rng.choices(alphabet, k=50_000)) for alphabet in ("etao", "日本語")),
    ]
    texts = [
        *generate_edge_case_texts(50),
        *(f"before {word} after" for word in long_words),
    ]
    encoder = compile_encoder(Path(word_tokenizer).read_text(encoding="utf-8"))()
    assert to_list_array(
        *encoder.encode(pa.array(texts))
    ).to_pylist() == encode_with_reference_tokenizer(word_tokenizer, texts)


def test_handles_empty_input_null_arrays_and_unknown_ids(spark, byte_tokenizer):
    assert encode_documents(documents(spark, []), byte_tokenizer).isEmpty()
    (hello_id,), (partial_emoji_id, *_) = encode_with_reference_tokenizer(
        byte_tokenizer, ["hello", "😀"]
    )
    rows = [(1, None), (2, [None, -5, hello_id, 10**9]), (3, [partial_emoji_id])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), byte_tokenizer
    )
    assert sorted(collect_rows(decoded_df)) == [
        (1, ""),
        (2, "hello"),
        (3, "\N{REPLACEMENT CHARACTER}"),
    ]


def test_chunk_cache_eviction_preserves_token_ids(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 100)
    encoder = tokenizing.build_library_encoder(Path(byte_tokenizer).read_text())
    texts = generate_edge_case_texts(3000)
    batches = (
        encoder.encode(pa.array(texts[start : start + 30]))
        for start in range(0, len(texts), 30)
    )
    assert [
        ids for batch in batches for ids in to_list_array(*batch).to_pylist()
    ] == encode_with_reference_tokenizer(byte_tokenizer, texts)


def test_unsupported_tokenizer_disables_chunking_or_is_rejected(byte_tokenizer):
    definition = json.loads(Path(byte_tokenizer).read_text())
    assert tokenizing.supports_chunking(definition)
    assert not tokenizing.supports_chunking(
        definition | {"normalizer": {"type": "Prepend", "prepend": "_"}}
    )
    with pytest.raises(ValueError, match="byte-level"):
        compile_encoder(json.dumps(definition | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton([0], [(0, 1, 2), (0, 0, 1)])
