"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of the suffixes is ranked up front: those whose position modulo ``PERIOD`` is in the cover. For any two
positions, there is a common shift smaller than ``PERIOD`` that moves both to sampled positions. Suffixes that share
their first ``PERIOD`` bytes can therefore be ordered by two sample ranks, however long their common prefix is. This
allows the suffix array to be built one bucket at a time, without ever holding all of it in memory.
"""

from collections.abc import Iterator

import numpy as np

# The cover is a Wichmann ruler: every residue modulo the period is the difference of two of its elements.
PERIOD = 72
COVER = (0, 1, 3, 6, 13, 20, 27, 31, 35, 36)

_SAMPLED_AHEAD = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_SHIFT = (_SAMPLED_AHEAD[:, None] & _SAMPLED_AHEAD).argmax(axis=2)
# For each pair of residues: the sample index of the first after their common shift, relative to its period's start.
_SHIFTED_SAMPLE_INDEX = (np.cumsum(np.tile(_SAMPLED_AHEAD[0], 2)) - 1)[
    np.arange(PERIOD)[:, None] + _COMMON_SHIFT
]

# Comparing this many bytes as one integer is much faster than comparing strings, and distinguishes most suffixes.
_WORD_BYTES = 8
_BATCH_BYTES = 2**16


def _is_group_start(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _is_tied(is_start: np.ndarray) -> np.ndarray:
    return ~(is_start & np.roll(is_start, -1))


class SuffixSorter:
    """Sorts suffixes of a text, identified by start position. Stores the text and about one rank per seven bytes."""

    def __init__(self, text: np.ndarray):
        self._padded = text.tobytes() + bytes(3 * PERIOD)
        self._heads, self._words = self._view(f"S{PERIOD}"), self._view(
            f"<u{_WORD_BYTES}"
        )
        self._dice = np.random.default_rng(0)
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(len(text) // PERIOD + 2) * PERIOD, COVER).ravel()
        )

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive buckets of about ``bucket_size`` entries."""
        oversampling = 32
        n_buckets = len(suffixes) // bucket_size + 1
        if n_buckets == 1:
            yield self._sorted(suffixes)
            return
        sample = np.unique(self._dice.choice(suffixes, oversampling * n_buckets))
        splitters = self._sorted(sample)[
            np.arange(1, n_buckets) * len(sample) // n_buckets
        ]
        chunks = np.array_split(suffixes, n_buckets)
        bucket_ids = np.concatenate(
            [self._bucket_numbers(chunk, splitters) for chunk in chunks]
        )
        for bucket_id in range(n_buckets):
            yield self._sorted(suffixes[bucket_ids == bucket_id])

    def agreeing(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the suffix pairs whose first ``length`` bytes are equal."""
        pair_indices = np.arange(len(a))
        for offset in (length - _WORD_BYTES, 0) if length >= _WORD_BYTES else ():
            pair_indices = pair_indices[
                self._words[a[pair_indices] + offset]
                == self._words[b[pair_indices] + offset]
            ]
        a, b, is_equal = (
            a[pair_indices],
            b[pair_indices],
            np.ones(len(pair_indices), bool),
        )
        prefixes = self._view(f"S{length}")
        batch_size = _BATCH_BYTES // length + 1
        for start in range(0, len(pair_indices), batch_size):
            a_bytes, b_bytes = (
                prefixes[side[start : start + batch_size]].view(np.uint8)
                for side in (a, b)
            )
            is_equal[start + np.flatnonzero(a_bytes != b_bytes) // length] = False
        return pair_indices[is_equal]

    def _view(self, dtype: str) -> np.ndarray:
        """Return a zero-copy sliding window view with one ``dtype`` value starting at each byte offset."""
        return np.ndarray(
            len(self._padded) - np.dtype(dtype).itemsize + 1,
            dtype,
            self._padded,
            strides=1,
        )

    def _by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort ``positions`` by ``PERIOD``-byte prefix, and a mask of where it changes."""
        words = self._words[positions].byteswap()
        order = np.argsort(words)
        tied = np.flatnonzero(_is_tied(_is_group_start(words[order])))
        is_start = np.ones(len(positions), bool)
        members = order[tied]
        prefixes = self._heads[positions[members]]
        # The prefixes are already nearly sorted, which the stable sort takes advantage of.
        order[tied] = members[np.argsort(prefixes, kind="stable")]
        sorted_positions = positions[order[tied]]
        is_start[
            tied[self.agreeing(sorted_positions[:-1], sorted_positions[1:], PERIOD) + 1]
        ] = False
        return order, is_start

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then break ties by prefix doubling.

        This works because a sampled position shifted by a multiple of the period is also sampled.
        """
        (order, is_start), size = self._by_head(sample), len(sample)
        ranks = np.empty(size, np.int64)
        tied = np.arange(size)
        step = len(COVER)
        while len(tied):
            ranks[order[tied]] = np.maximum.accumulate(np.where(is_start, tied, 0))
            tied = tied[_is_tied(is_start)]
            members = order[tied]
            # If two suffixes both end before the step, the shorter one sorts first.
            next_ranks = np.where(
                members + step < size,
                ranks.take(members + step, mode="clip"),
                -1 - members,
            )
            keys = ranks[members] * 2 * size + next_ranks
            key_order = np.argsort(keys)
            order[tied], is_start, step = (
                members[key_order],
                _is_group_start(keys[key_order]),
                2 * step,
            )
        return ranks

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each."""
        a_period, b_period = a // PERIOD, b // PERIOD
        a = a - a_period * PERIOD
        b = b - b_period * PERIOD
        a_ranks = self._ranks.take(
            a_period * len(COVER) + _SHIFTED_SAMPLE_INDEX.take(a * PERIOD + b)
        )
        b_ranks = self._ranks.take(
            b_period * len(COVER) + _SHIFTED_SAMPLE_INDEX.take(b * PERIOD + a)
        )
        return np.sign(a_ranks - b_ranks)

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by ``PERIOD``-byte prefix, then quicksort on sample ranks, partitioning all tied groups per pass."""
        prefix_order, is_start = self._by_head(suffixes)
        order = suffixes[prefix_order]
        tied = np.arange(len(suffixes))
        while (still_tied := _is_tied(is_start)).any():
            tied = tied[still_tied]
            starts = np.flatnonzero(is_start[still_tied])
            members = order[tied]
            sizes = np.diff(starts, append=len(tied))
            pivots = members[starts + self._dice.integers(sizes)]
            keys = 3 * np.repeat(starts, sizes) + self._compare(
                members, np.repeat(pivots, sizes)
            )
            key_order = np.argsort(keys, kind="stable")
            order[tied], is_start = members[key_order], _is_group_start(keys[key_order])
        return order

    def _bucket_numbers(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's bucket id: the number of sorted ``splitters`` smaller than it."""
        words, splitter_keys = (
            self._words[suffixes].byteswap(),
            self._words[splitters].byteswap(),
        )
        low = np.searchsorted(splitter_keys, words)
        high = low.copy()
        tied = np.flatnonzero(splitter_keys.take(low, mode="clip") == words)
        prefixes, splitter_keys = self._heads[suffixes[tied]], self._heads[splitters]
        low[tied], high[tied] = (
            np.searchsorted(splitter_keys, prefixes, side) for side in ("left", "right")
        )
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) // 2
            is_greater = self._compare(suffixes[unresolved], splitters[mid]) > 0
            low[unresolved[is_greater]], high[unresolved[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low.astype(np.min_scalar_type(len(splitters)))
