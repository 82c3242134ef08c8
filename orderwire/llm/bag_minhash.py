"""BagMinHash signatures (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018) of word shingles.

Weights are discretized into integer units. Each unit of each element has a Poisson process of rate 1, whose points
are assigned to random signature components; each component keeps its earliest point. The probability that two bags
match in a component is then exactly their weighted Jaccard similarity, independently of all other components.

To avoid iterating over units, the ranges 1, 2, 3-4, 5-8 and so on each start as one process with their combined rate.
When such a process generates a point, it is split in half: one half inherits the point and the other restarts.
All randomness is derived from hashes of the element and its position in this tree, so every bag gets the same points.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from orderwire.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    parent_indices,
    concat_ranges,
)
from orderwire.llm.words import hash_words

_EMPTY = np.iinfo(np.uint64).max
_LOW_HALF = np.uint64(0xFFFFFFFF)
_HALF_BITS = np.uint64(32)


class ShingleBags(NamedTuple):
    """Each text's shingle hashes in ascending order, including duplicates. Bags are never empty."""

    shingles: np.ndarray
    bounds: np.ndarray

    def elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index and weight (occurrence count) of each distinct shingle in each bag."""
        is_run_start = np.ones(len(self.shingles) + 1, bool)
        is_run_start[1:-1] = self.shingles[1:] != self.shingles[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return run_starts[:-1], np.diff(run_starts)

    def units(self) -> np.ndarray:
        """Return each shingle hash plus its occurrence index, reducing multiset intersection to set intersection."""
        run_starts, weights = self.elements()
        return self.shingles.view(np.int64) + concat_ranges(
            np.zeros_like(run_starts), weights
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each bag."""
        return [
            xxhash.xxh3_128_digest(self.shingles[start:stop])
            for start, stop in pairwise(self.bounds.tolist())
        ]


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash all shingles of ``shingle_size`` words in each text.

    A shorter text yields a single shingle made of its words, or of its characters if it has no words.
    """
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    for text_id in np.flatnonzero(n_words == 0):
        padded[padded_offsets[text_id]] = xxhash.xxh3_64_intdigest(
            texts[text_id].as_py().encode()
        )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes = splitmix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    counts = np.diff(padded_offsets) - shingle_size + 1
    shingles = window_hashes.take(concat_ranges(padded_offsets[:-1], counts))
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    return ShingleBags(shingles, offsets)


def _exponential_waiting_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the high bits of random integers to exponential waiting times with mean 1."""
    return -np.log(((random_bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def _unit_processes(
    elements: np.ndarray,
    weights: np.ndarray,
    element_bag_ids: np.ndarray,
    horizons: np.ndarray,
) -> list:
    """Traverse the tree and return [bag index, seed, first point time] for each unit with a point within the horizon."""
    seed = splitmix64(elements)
    time = _exponential_waiting_times(seed)
    in_horizon = time <= horizons.take(element_bag_ids)
    processes = [(element_bag_ids[in_horizon], seed[in_horizon], time[in_horizon])]

    repeated_ids = np.flatnonzero(weights > 1)
    depths = np.frexp(weights[repeated_ids] - 1)[1]
    element_ids = np.repeat(repeated_ids, depths)
    width = 1 << concat_ranges(np.zeros_like(repeated_ids), depths)
    # Each process covers ``width`` units, of which the bag contains the first ``n_units``.
    bag_ids = element_bag_ids[element_ids]
    n_units = weights[element_ids] - width
    seed = splitmix64(elements[element_ids] + splitmix64(width))
    time = _exponential_waiting_times(seed) / width
    while len(bag_ids):
        is_active = (n_units > 0) & (time <= horizons[bag_ids])
        is_leaf = is_active & (width == 1)
        to_split = is_active & (width > 1)
        processes.append((bag_ids[is_leaf], seed[is_leaf], time[is_leaf]))
        bag_ids = bag_ids[to_split]
        n_units = n_units[to_split]
        seed = seed[to_split]
        time = time[to_split]
        width = width[to_split] // 2
        lower_seed = splitmix64(seed + 1)
        upper_seed = splitmix64(seed + 2)
        lower_inherits = splitmix64(seed + 3) & 1 == 0
        time = np.concatenate(
            [
                time + ~lower_inherits * _exponential_waiting_times(lower_seed) / width,
                time + lower_inherits * _exponential_waiting_times(upper_seed) / width,
            ]
        )
        seed = np.concatenate([lower_seed, upper_seed])
        n_units = np.concatenate([n_units, n_units - width])
        bag_ids = np.tile(bag_ids, 2)
        width = np.tile(width, 2)
    return [np.concatenate(column) for column in zip(*processes)]


def _record_points(
    min_points: np.ndarray,
    bag_ids: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizons: np.ndarray,
):
    """Advance unit processes to the time horizon, updating ``min_points`` in place.

    Each point is packed with its time in the high 32 bits and its ID in the low 32 bits.
    """
    signature_size, n_drawn = min_points.shape[1], 0
    while len(bag_ids):
        # Draw more points per process in each batch as fewer processes remain.
        batch_size = min(max(2**14 // len(bag_ids), 1), n_drawn + 1)
        random_bits = splitmix64(
            seed
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
        )
        times = np.vstack([time, _exponential_waiting_times(random_bits)])
        for row in range(batch_size):
            times[row + 1] += times[row]
        point_ids = random_bits & _LOW_HALF
        components = (point_ids * np.uint64(signature_size) >> _HALF_BITS).view(
            np.int64
        ) + bag_ids * signature_size
        points = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64)
            << _HALF_BITS
            | point_ids
        )
        np.minimum.at(min_points.reshape(-1), components.ravel(), points.ravel())
        active = np.flatnonzero(times[-1] <= horizons.take(bag_ids))
        bag_ids = bag_ids.take(active)
        seed = seed.take(active)
        time = times[-1].take(active)
        n_drawn = n_drawn + batch_size


def compute_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Compute one signature row of ``signature_size`` components per bag.

    Points are generated only up to a time horizon that is likely to fill all components. Bags with unfilled
    components are retried with a longer horizon, so the result is the same as running every process indefinitely.
    """
    run_starts, weights = bags.elements()
    elements = bags.shingles.take(run_starts)
    bag_ids = parent_indices(bags.bounds).take(run_starts)
    horizons = signature_size * (np.log(signature_size) + 2) / np.diff(bags.bounds)
    min_points = np.full((len(horizons), signature_size), _EMPTY)
    while len(bag_ids):
        _record_points(
            min_points, *_unit_processes(elements, weights, bag_ids, horizons), horizons
        )
        max_time_bits = (min_points.max(axis=1) >> _HALF_BITS).astype(np.uint32)
        unfinished = (
            max_time_bits >= horizons.astype(np.float32).view(np.uint32)
        ).take(bag_ids)
        elements = elements[unfinished]
        weights = weights[unfinished]
        bag_ids = bag_ids[unfinished]
        horizons = horizons * 1.6
    return min_points & _LOW_HALF


def lsh_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit key, seeded by band index so keys differ across bands."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = splitmix64(np.arange(bands.shape[1]))
    for row in range(rows_per_band):
        keys = splitmix64(keys + bands[:, :, row])
    return keys.view(np.int64)
