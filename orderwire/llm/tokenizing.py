"""Tokenization with a chunk cache, so that only previously unseen words need to be encoded.

Subword tokenizers split text into words and encode each one independently, and most words in a corpus are repeats.
Texts are therefore split at boundaries the tokenizer is guaranteed to use, and each distinct chunk is encoded once.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderwire.llm.arrays import to_binary_array, flat_bytes
from orderwire.llm.workers import once_per_worker

# Per-worker cache limits: number of chunks and bytes per chunk. A full cache uses about 100 MB.
REMEMBERED_CHUNKS = 690_000
MAX_CACHED_CHUNK_BYTES = 32

# Tokenizer pipeline steps that never use context across a boundary found by ``_find_chunk_boundaries``.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOCAL_SPLITTERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def supports_chunking(config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids with and without chunking."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            config[stage].get(sequence_key, [config[stage]])
            if config.get(stage)
            else []
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_SPLITTERS
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between adjacent bytes that are word boundaries regardless of context.

    These occur before the last space preceding a word, before a period or comma that follows an ASCII letter, and
    before a newline that follows a visible ASCII character.
    """
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    previous, current = data[:-1], data[1:]
    is_boundary = ((current == ord(".")) | (current == ord(","))) & (
        (previous | 0x20) - ord("a") < 26
    )
    is_boundary |= (current == ord("\n")) & (previous - 0x21 < 0x5E)
    is_boundary[:-1] |= (current[:-1] == ord(" ")) & is_visible[2:]
    return is_boundary


class TextEncoder:
    """Encodes texts as token ids, given a function that maps chunks to their ids as packed int32 bytes."""

    def __init__(
        self, encode_chunks: Callable[[list[str]], list[bytes]], enable_chunking: bool
    ):
        self._encode_chunks = encode_chunks
        self._cut_texts = enable_chunking
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and per-text offsets, appending ``end_id`` to each if given."""
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cut_texts:
            is_boundary[1:-1] = _find_chunk_boundaries(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, id_offsets = flat_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        ids = id_bytes.view(np.int32)
        offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        encoded = list(map(cache.get, chunks))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(len(cache), len(cache) + len(miss_indices) - REMEMBERED_CHUNKS)
        ):
            cache.popitem()
        for i, ids in zip(
            miss_indices,
            self._encode_chunks([chunks[i].decode() for i in miss_indices]),
        ):
            encoded[i] = ids
            if len(chunks[i]) <= MAX_CACHED_CHUNK_BYTES:
                cache[chunks[i]] = ids
        return encoded


def build_library_encoder(source: str) -> TextEncoder:
    """Build an encoder backed by the ``tokenizers`` library from the JSON contents of a tokenizer file.

    It does not add special tokens, truncate or pad. Special tokens that appear literally in a text map to their ids.
    """
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for start in range(0, len(chunks), 256)
            for encoding in tokenizer.encode_batch_fast(
                chunks[start : start + 256], add_special_tokens=False
            )
        ]

    return TextEncoder(encode_chunks, supports_chunking(json.loads(source)))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Return an encoder getter that calls ``build_library_encoder`` once per worker. Only the driver needs the file."""
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    return once_per_worker(spark, lambda: build_library_encoder(source))
