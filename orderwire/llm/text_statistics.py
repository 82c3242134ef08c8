"""Per-text statistics used by quality rules. A word is a run of characters other than ASCII whitespace."""

from string import punctuation

import numpy as np
import pyarrow as pa

from orderwire.llm.arrays import flat_bytes, parent_indices
from orderwire.llm.words import NON_WHITESPACE, Words, byte_mask, split_words

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "word_chars",  # Code points in words.
    "n_symbols",  # Characters among #*$%&|<>.
    "n_marks",  # ASCII punctuation, including the symbols above.
    "n_capitals",  # A to Z.
    "n_digits",  # 0 to 9.
    "n_lines",  # Non-blank lines.
    "n_dup_lines",  # Non-blank lines that duplicate an earlier line.
    "n_repeat_words",  # Words covered by a trigram that occurs more than once in the text.
)


def _byte_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_SYMBOLS = _byte_table(b"#*$%&|<>")
_PUNCTUATION = _byte_table(punctuation.encode())
_UPPERCASE = _byte_table(bytes(range(ord("A"), ord("Z") + 1)))
_DIGITS = _byte_table(b"0123456789")
_WHITESPACE_OR_CONTINUATION = _byte_table(b" \t\n\v\f\r" + bytes(range(0x80, 0xC0)))
_NOT_LINE_FEED = bytes(byte != ord("\n") for byte in range(256))


def _count_per_list(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_word_chars(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets) - _count_per_list(
        byte_mask(data, _WHITESPACE_OR_CONTINUATION), offsets
    )


def _count_distinct_words(words: Words) -> np.ndarray:
    sorted_keys = np.sort(parent_indices(words.bounds) << 32 | words.ids)
    return _count_per_list(np.diff(sorted_keys, prepend=-1) != 0, words.bounds)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = split_words(texts, _NOT_LINE_FEED)
    is_non_blank = (_count_word_chars(*flat_bytes(lines.vocabulary)) > 0).take(
        lines.ids
    )
    distinct_line_rows = (
        np.unique((parent_indices(lines.bounds) << 32 | lines.ids)[is_non_blank]) >> 32
    )
    n_lines = _count_per_list(is_non_blank, lines.bounds)
    return n_lines, n_lines - np.bincount(distinct_line_rows, minlength=len(texts))


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Count each text's words in repeated n-grams, extending candidates a word at a time and pruning unique ones."""
    group_ids = parent_indices(words.bounds)
    starts = np.flatnonzero(group_ids[ngram_size - 1 :] == group_ids[: 1 - ngram_size])
    group_ids = group_ids[starts]
    for offset in range(ngram_size):
        keys = group_ids << 32 | words.ids.take(starts + offset)
        order = np.argsort(keys)
        is_boundary = np.diff(keys.take(order), prepend=-1, append=-1) != 0
        is_repeated = ~(is_boundary[:-1] & is_boundary[1:])
        starts = starts.take(order[is_repeated])
        group_ids = np.cumsum(is_boundary[:-1][is_repeated])
    in_repeated_ngram = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        in_repeated_ngram[starts + offset] = True
    return _count_per_list(in_repeated_ngram, words.bounds)


def compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Return one array of per-text counts for each of ``COUNT_COLUMNS``, in that order."""
    data, offsets = flat_bytes(texts)
    words = split_words(texts, NON_WHITESPACE)
    return [
        np.diff(words.bounds),
        _count_distinct_words(words),
        _count_word_chars(data, offsets),
        *(
            _count_per_list(byte_mask(data, table), offsets)
            for table in (_SYMBOLS, _PUNCTUATION, _UPPERCASE, _DIGITS)
        ),
        *_count_lines(texts),
        _count_repeated_words(words),
    ]
