"""Encode and decode a corpus with a token automaton compiled from a byte-level BPE tokenizer file.

The tokenizer's own normalizer and pre-tokenizer split texts into words; no merges are applied at run time.
The automaton is compiled once and broadcast. Its size depends only on the vocabulary.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderwire.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    flat_lists,
)
from orderwire.llm.bpe_automaton import TokenAutomaton
from orderwire.llm.tokenizing import TextEncoder, supports_chunking
from orderwire.llm.workers import (
    select_id_and_text,
    map_batches,
    map_texts,
    once_per_worker,
)


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(
            0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte
        ): byte
        for byte in range(256)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config.get("decoder")
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or '"ByteLevel"' not in json.dumps(config.get("pre_tokenizer"))
        or (decoder and decoder["type"] != "ByteLevel")
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be compiled into an automaton"
        )


@lru_cache(maxsize=2)
def compile_encoder(source: str) -> Callable[[], TextEncoder]:
    """Compile tokenizer JSON into an encoder factory that can be serialized and sent to workers."""
    config = json.loads(source)
    _check_supported(config)
    vocab = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    # Represent each special token as a single-symbol word, using a placeholder character outside the byte alphabet.
    placeholders = {
        content: chr(0x200 + index) for index, content in enumerate(special_ids)
    }
    inner_ids, final_ids = np.full((2, 0x200 + len(special_ids)), -1)
    for character in _byte_alphabet():
        inner_ids[ord(character)], final_ids[ord(character)] = (
            vocab[character],
            vocab[character + suffix],
        )
    final_ids[0x200:] = list(special_ids.values())

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    automaton = TokenAutomaton(
        sorted({*inner_ids.tolist(), *final_ids.tolist()} - {-1}), merges
    )
    special_re = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )
    preprocessor_json = json.dumps(
        config
        | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
    )
    can_chunk = supports_chunking(config)

    def make_encoder() -> TextEncoder:
        preprocessor = Tokenizer.from_str(preprocessor_json)
        normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        split = preprocessor.pre_tokenizer.pre_tokenize_str

        def encode_chunks(chunks: list[str]) -> list[bytes]:
            words, chunk_offsets = [], [0]
            for chunk in chunks:
                for part in special_re.split(chunk):
                    words += (
                        [placeholders[part]]
                        if part in placeholders
                        else [word for word, _ in split(normalize(part))]
                    )
                chunk_offsets.append(len(words))
            characters = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
            word_offsets = lengths_to_offsets(list(map(len, words)))
            symbols = inner_ids[characters]
            symbols[word_offsets[1:] - 1] = final_ids[characters[word_offsets[1:] - 1]]
            tokens, token_offsets = automaton.encode(symbols, word_offsets)
            return (
                to_binary_array(tokens, token_offsets[chunk_offsets])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )

        return TextEncoder(encode_chunks, can_chunk)

    return make_encoder


class ArcLabels:
    """Lookup table from token ids (automaton arcs) to their decoded bytes, built from tokenizer JSON."""

    def __init__(self, source: str):
        config = json.loads(source)
        _check_supported(config)
        texts = {token: text for text, token in config["model"]["vocab"].items()}
        texts |= {token["id"]: token["content"] for token in config["added_tokens"]}
        alphabet = _byte_alphabet() if config.get("decoder") else {}

        def to_bytes(text: str) -> bytes:
            return (
                bytes(map(alphabet.get, text))
                if alphabet.keys() >= set(text)
                else text.encode()
            )

        self._labels = pa.array(
            [
                to_bytes(texts[token]) if token in texts else None
                for token in range(max(texts) + 2)
            ]
        )
        self._exists = self._labels.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if alphabet else b" "

    def emit(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each token id sequence to bytes, skipping ids that are not in the vocabulary."""
        in_vocab = self._exists[ids.clip(-1, len(self._exists) - 1)]
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        return pc.binary_join(
            to_list_array(self._labels.take(ids), offsets), self._separator
        )


_DECODED_EXPR = "make_valid_utf8(CAST(decoded AS string)) AS decoded"


def encode_documents(
    docs: DataFrame, tokenizer_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Encode each row of ``docs`` (doc_id, text) as (doc_id, token_ids), using the ids in the tokenizer file.

    No special tokens are added, and nothing is truncated or padded. ``with_decoded`` also computes the ``decoded``
    column of ``decode_documents`` in the same pass.

    Null or empty texts produce no ids, and long texts are encoded in full. Duplicate rows and rows with a null id are
    encoded normally. Extra columns are ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = once_per_worker(spark, compile_encoder(source))
    labels = once_per_worker(spark, lambda: ArcLabels(source))

    def encode(batch):
        ids, offsets = encoder().encode(batch["text"])
        decoded = (
            labels().emit(ids, offsets)
            if with_decoded
            else pa.nulls(batch.num_rows, pa.binary())
        )
        return batch["doc_id"], to_list_array(ids, offsets), decoded

    encoded_df = map_texts(
        select_id_and_text(docs),
        encode,
        "doc_id long, token_ids array<int>, decoded binary",
        2**21,
    )
    return encoded_df.selectExpr("doc_id", "token_ids", *[_DECODED_EXPR] * with_decoded)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row of ``encoded_df`` (doc_id, token_ids) to (doc_id, decoded), including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null lists are treated as empty, null and unknown
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Extra columns are ignored.
    """
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    labels = once_per_worker(encoded_df.sparkSession, lambda: ArcLabels(source))

    def decode(batches):
        return (
            (batch["doc_id"], labels().emit(*flat_lists(batch["token_ids"])))
            for batch in batches
        )

    token_ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS long) AS doc_id",
        "coalesce(array_compact(token_ids), array()) AS token_ids",
    )
    return map_batches(token_ids_df, decode, "doc_id long, decoded binary").selectExpr(
        "doc_id", _DECODED_EXPR
    )
