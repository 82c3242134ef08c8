"""Compute the CRC-32 of every word n-gram without building the n-gram strings.

The distinct words in a batch of texts are added to an Aho-Corasick dictionary, each wrapped in delimiters and with
its CRC and length as payload. One scan of the automaton emits the payloads in text order. CRC-32 is affine, so an
n-gram's checksum can be derived from the checksum of its prefix and the payload of its last word.

A word is a sequence of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
"""

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from orderwire.llm.arrays import flat_bytes, parent_indices
from orderwire.llm.words import ALPHANUMERIC

# Lowercases A to Z and replaces every delimiter with a space.
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
# The automaton frees its trie recursively, so longer words are replaced with an alias to limit the depth.
_MAX_KEY_BYTES = 1024


def _pack_length_and_crc(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)


def _build_dictionary(text: bytes) -> tuple[dict[bytes, int], bytes]:
    """Return the payload of each distinct word in the normalized ``text``, and the text with long words aliased."""
    payloads = {word: _pack_length_and_crc(word) for word in set(text.split())}

    def replace_with_alias(match: re.Match) -> bytes:
        # Uppercase aliases cannot collide with normalized words, and padding preserves the offsets of later words.
        key = b"WORD%d" % match.start()
        payloads.pop(match[0], None)
        payloads[key] = _pack_length_and_crc(match[0])
        return key.ljust(len(match[0]))

    if max(payloads.values(), default=0) >> 32 > _MAX_KEY_BYTES:
        text = re.sub(
            rb"(?<= )[^ ]{%d,}" % (_MAX_KEY_BYTES + 1), replace_with_alias, text
        )
    return payloads, text


def scan_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the CRC-32 and byte length of each word in ``texts``, and the offsets delimiting each text's words."""
    data, offsets = flat_bytes(texts)
    payloads, text = _build_dictionary(
        np.insert(data, offsets, ord(" ")).tobytes().translate(_NORMALIZATION_TABLE)
    )
    automaton = ahocorasick.Automaton()
    for word, payload in payloads.items():
        automaton.add_word(f" {word.decode('latin-1')} ", payload)
    automaton.make_automaton()
    matches = automaton.iter(text.decode("latin-1")) if payloads else ()
    match_ends, match_payloads = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    return (
        match_payloads.astype(np.uint32),
        match_payloads >> 32,
        np.searchsorted(match_ends, offsets + np.arange(len(offsets)), "right"),
    )


def _crc_extension_table(length: int) -> np.ndarray:
    """Build an XOR lookup table per prefix CRC byte for appending a space and a word of ``length`` bytes."""
    zero_suffix = b" " + bytes(length)
    base_crc = zlib.crc32(zero_suffix)
    bit_deltas = np.array(
        [zlib.crc32(zero_suffix, 1 << bit) ^ base_crc for bit in range(32)], np.uint32
    ).reshape(4, 8)
    table = np.zeros((4, 1), np.uint32)
    table[0] = base_crc ^ zlib.crc32(zero_suffix[1:])
    for bit in bit_deltas.T:
        table = np.hstack([table, table ^ bit[:, None]])
    return table


def compute_ngram_checksums(
    texts: pa.Array, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_words``, yield the CRC-32 of each space-joined n-gram and the index of its text."""
    word_crcs, lengths, offsets = scan_words(texts)
    text_indices = parent_indices(offsets)
    encoded_lengths = pa.array(lengths).dictionary_encode()
    tables = np.array(
        [
            _crc_extension_table(length)
            for length in encoded_lengths.dictionary.to_pylist()
        ],
        np.uint32,
    ).ravel()
    table_offsets = encoded_lengths.indices.to_numpy().astype(np.int64) * 1024
    ngram_crcs = word_crcs
    yield ngram_crcs, text_indices
    for prefix_len in range(1, max_words):
        prefix_crcs = ngram_crcs[:-1]
        ngram_crcs = word_crcs[prefix_len:].copy()
        for byte in range(4):
            ngram_crcs ^= tables[256 * byte :].take(
                table_offsets[prefix_len:] + (prefix_crcs >> 8 * byte & 255)
            )
        within_text = text_indices[prefix_len:] == text_indices[: len(ngram_crcs)]
        yield ngram_crcs[within_text], text_indices[prefix_len:][within_text]
