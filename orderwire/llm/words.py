"""Vectorized word tokenization that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderwire.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flat_bytes,
    splitmix64,
)

# Lookup tables marking the bytes that belong to a word. Both treat every non-ASCII character as a letter.
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words in order: ``ids`` index into ``vocabulary``, and ``bounds`` are per-text offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that map to 1 in the 256-byte lookup ``table``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def _find_word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal run of word bytes, splitting runs at the text ``offsets``."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Split each text into maximal runs of ``word_bytes`` and dictionary-encode them."""
    data, offsets = flat_bytes(texts)
    is_word_byte = byte_mask(data, word_bytes)
    starts, lengths = _find_word_spans(is_word_byte, offsets)
    encoded = to_binary_array(
        data[is_word_byte], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets), encoded.dictionary
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, lowercased and without ASCII punctuation, and the per-text offsets.

    Words of up to 16 bytes are hashed from their first and last eight bytes, which avoids a loop over words.
    """
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    starts, lengths = _find_word_spans(byte_mask(data, ALPHANUMERIC), offsets)
    padded = data.tobytes() + bytes(8)
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = splitmix64(
        uint64_windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    )
    long_idx = np.flatnonzero(lengths > 8)
    begin = starts[long_idx]
    end = starts[long_idx] + lengths[long_idx]
    hashes[long_idx] = splitmix64(
        splitmix64(hashes[long_idx] ^ uint64_windows[end - 8])
        ^ (end - begin).view(np.uint64)
    )
    needs_fallback = end - begin > 16
    fallback_words = map(
        padded.__getitem__,
        map(slice, begin[needs_fallback].tolist(), end[needs_fallback].tolist()),
    )
    hashes[long_idx[needs_fallback]] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, fallback_words), np.uint64
    )
    return hashes, np.searchsorted(starts, offsets)
