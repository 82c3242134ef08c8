"""Split texts into segments so that identical byte windows get the same key regardless of position.

A window's *anchor* is the minimum hash of the k-grams starting at its first ``winnow_size`` positions, as in
winnowing. It depends only on the window's bytes and is usually shared by adjacent windows. A *segment* is a
run of at most ``winnow_size`` consecutive windows with the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderwire.llm.arrays import splitmix64, concat_ranges

# Number of windows hashed per batch, regardless of text length.
_WINDOWS_PER_BATCH = 2**16


class AnchorSegments(NamedTuple):
    """Per-segment arrays: text index, byte offset in that text, size, anchor, and whether the anchor repeats nearby."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from ``width`` to ``target_width`` by merging it with shifted copies."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    width = 8 if length >= 8 else 1
    hashes = splitmix64(
        np.ndarray(len(data) - width + 1, f"<u{width}", data.tobytes(), strides=1)
    )
    for shift, factor in zip(
        _doubling_shifts(width, length), splitmix64(np.arange(64)) | np.uint64(1)
    ):
        shifted = hashes[shift:]
        hashes = hashes[:-shift] * factor
        hashes += shifted
    return hashes.view(np.int64)


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    for shift in _doubling_shifts(1, width):
        values = reducer(values[:-shift], values[shift:])
    return values


def _find_segments_in_batch(
    batch_start: int,
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    winnow_size: int,
) -> AnchorSegments:
    hashes = _rolling_hashes(
        data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
        window_size - winnow_size + 1,
    )
    anchors = _sliding_reduce(np.minimum, hashes, winnow_size)
    minimizers = hashes[
        hashes
        == _sliding_reduce(
            np.maximum, np.pad(anchors, winnow_size - 1, "edge"), winnow_size
        )
    ]
    repeated_anchors = minimizers[1:][minimizers[1:] == minimizers[:-1]]

    local_offsets = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [batch_start, batch_start + len(anchors) + window_size]
                )
            )
        ]
        - batch_start
    )
    boundaries = [
        [0, len(anchors)],
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
        local_offsets,
        local_offsets - window_size + 1,
    ]
    split_points = np.unique(np.concatenate(boundaries).clip(0, len(anchors)))
    n_segments = -(-np.diff(split_points) // winnow_size)
    starts = np.repeat(split_points[:-1], n_segments) + winnow_size * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    sizes = np.diff(starts, append=len(anchors)) + window_size - 1
    anchors = anchors[starts]
    text_ids = np.searchsorted(offsets, batch_start + starts, "right") - 1
    in_bounds = batch_start + starts + window_size <= offsets[text_ids + 1]
    columns = (
        text_ids,
        batch_start + starts - offsets[text_ids],
        sizes,
        anchors,
        np.isin(anchors, repeated_anchors),
    )
    return AnchorSegments(*(column[in_bounds] for column in columns))


def find_anchor_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, winnow_size: int
) -> Iterator[AnchorSegments]:
    """Yield segments that cover every window of ``window_size`` bytes in each text exactly once.

    ``winnow_size`` must not exceed ``window_size``. A window can have a duplicate only if two segments share its
    anchor or its own segment has ``recurs`` set.
    """
    batch_starts = range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH)
    for i in range(0, len(batch_starts), winnow_size):
        batches = [
            _find_segments_in_batch(start, data, offsets, window_size, winnow_size)
            for start in batch_starts[i : i + winnow_size]
        ]
        yield AnchorSegments(*map(np.concatenate, zip(*batches)))
