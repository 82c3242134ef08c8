"""Exact substring deduplication (Lee et al., 2022): use suffix arrays to remove long byte strings repeated in a corpus.

Suffixes that start with the same window of bytes are adjacent in a suffix array. The array is built in shards, which
do not need to be merged because identical windows always land in the same shard:

1. Split texts into segments of suffixes that share an anchor. Segments with a unique anchor cannot match and are
   dropped, and identical segments are deduplicated with a copy count. The dropped bytes are never shuffled.
2. Partition the segments into shards by anchor. Each shard is sorted one suffix bucket at a time using a difference
   cover, and adjacent suffixes are compared as each bucket is produced.
3. Re-split the segments of skewed anchors, such as the edges of a passage found in a third of all documents, using
   longer anchors. The recursion ends at the latest when an anchor spans a whole window.

Anchors only determine which shard sorts a suffix, so anchor collisions cannot affect the result.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwire.llm.anchors import find_anchor_segments
from orderwire.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    flat_bytes,
    parent_indices,
    concat_ranges,
)
from orderwire.llm.difference_cover import SuffixSorter
from orderwire.llm.workers import DOCUMENT_KEY, map_batches, get_shuffle_partitions
from orderwire.operators.keyed import aggregate, lookup
from orderwire.sources.scratch import materialize

# Each re-split divides the number of candidate anchor start positions by this factor.
_NARROWING_FACTOR = 16
# An anchor is considered skewed if fewer than this many anchors of its size would fill a shard.
_ANCHORS_PER_SHARD = 8
_SEGMENTS_PER_BATCH = 2**13


def _flatten_struct_fields(
    lists: pa.Array, *field_names: str
) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-struct column into each struct's parent row index and one array per requested field."""
    rows = parent_indices(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )
    return rows, *(lists.flatten().field(name).to_numpy() for name in field_names)


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[memoryview]:
    return map(
        memoryview(data).__getitem__,
        map(slice, starts.tolist(), (starts + sizes).tolist()),
    )


def _find_candidate_segments(
    texts: DataFrame, window_size: int, anchor_range: int
) -> DataFrame:
    """Return (key, start, size, anchor, digest, copies) for each segment whose anchor occurs more than once."""

    def find_segments(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch["data"])
            for rows, starts, sizes, anchors, recurs in find_anchor_segments(
                data, offsets, window_size, anchor_range
            ):
                digests = [
                    sha256(segment).digest()[:16]
                    for segment in _slice_bytes(data, offsets[rows] + starts, sizes)
                ]
                yield batch["key"].take(rows), starts, sizes, anchors, digests, batch[
                    "copies"
                ].take(rows), recurs

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, size int, anchor long, digest binary, copies long, recurs boolean"
    segments = materialize(map_batches(texts, find_segments, schema))
    shared_anchors = (
        aggregate(segments, ["anchor"], "sum(copies + int(recurs)) AS uses")
        .filter("uses > 1")
        .select("anchor")
    )
    return materialize(
        lookup(segments.drop("recurs"), shared_anchors, ["anchor"], "left_semi")
    )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (key, anchor, data, copies) for each distinct segment, keyed by its digest."""

    def extract_segments(batches):
        for batch in batches:
            (data, offsets), digests = flat_bytes(batch["data"]), batch[
                "wanted"
            ].flatten().field("digest")
            rows, starts, sizes, anchors, copies = _flatten_struct_fields(
                batch["wanted"], "start", "size", "anchor", "copies"
            )
            for chunk in (
                slice(i, i + _SEGMENTS_PER_BATCH)
                for i in range(0, len(rows), _SEGMENTS_PER_BATCH)
            ):
                byte_slices = _slice_bytes(
                    data, offsets[rows[chunk]] + starts[chunk], sizes[chunk]
                )
                buffer = np.frombuffer(b"".join(byte_slices), np.uint8)
                yield digests[chunk], anchors[chunk], to_binary_array(
                    buffer, lengths_to_offsets(sizes[chunk])
                ), copies[chunk]

    first_occurrences = aggregate(
        segments,
        ["anchor", "digest"],
        "sum(copies) AS copies",
        "min(struct(key, start, size)) AS at",
    )
    segments_by_text = aggregate(
        first_occurrences,
        ["at.key"],
        "collect_list(struct(at.start, at.size, anchor, copies, digest)) AS wanted",
    )
    source_texts = lookup(
        texts.select("key", "data"), materialize(segments_by_text), ["key"], "inner"
    ).dropDuplicates(["key"])
    return materialize(
        map_batches(
            source_texts,
            extract_segments,
            "key binary, anchor long, data binary, copies long",
        )
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into shards of about ``shard_bytes``, keeping each anchor in a single shard."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        offsets = flat_bytes(rows["data"])[1]
        shard_ids = offsets[np.searchsorted(anchors, anchors)] // shard_bytes
        starts = [0, *(np.flatnonzero(np.diff(shard_ids)) + 1)]
        yield from (
            rows.slice(start, stop - start) for start, stop in zip(starts, starts[1:])
        )
        pending = [rows.slice(starts[-1])]
    yield from pending


def _find_repeats_in_shards(
    segments: DataFrame, window_size: int, shard_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return (key, start, stop) covering each segment's repeated windows, which all overlap and so form one span."""

    def find_repeats(batches):
        for shard in _group_into_shards(batches, shard_bytes):
            data, offsets = flat_bytes(shard["data"])
            n_windows = np.diff(offsets) - window_size + 1
            suffixes = concat_ranges(offsets[:-1], n_windows)
            sorter = SuffixSorter(data)
            # Every window of a segment with multiple copies is already known to be a duplicate.
            is_repeated = np.zeros(len(data), bool)
            sorted_suffixes = suffixes[:0]
            is_repeated[suffixes] = np.repeat(shard["copies"].to_numpy() > 1, n_windows)
            for bucket in sorter.buckets(suffixes, bucket_suffixes):
                sorted_suffixes = np.concatenate([sorted_suffixes[-1:], bucket])
                matches = sorter.agreeing(
                    sorted_suffixes[:-1], sorted_suffixes[1:], window_size
                )
                is_repeated[sorted_suffixes[matches]] = is_repeated[
                    sorted_suffixes[matches + 1]
                ] = True
            positions = np.flatnonzero(is_repeated)
            row_splits = np.searchsorted(positions, offsets)
            rows = np.flatnonzero(np.diff(row_splits))
            first = positions[row_splits[rows]] - offsets[rows]
            last = positions[row_splits[rows + 1] - 1] - offsets[rows]
            yield shard["key"].take(rows), first, last + window_size

    partitioned = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return map_batches(partitioned, find_repeats, "key binary, start int, stop int")


def _find_repeated_spans(
    texts: DataFrame,
    window_size: int,
    anchor_range: int,
    shard_bytes: int,
    bucket_suffixes: int,
) -> DataFrame:
    """Return spans (key, start, stop) that together cover the repeated windows in ``texts`` (key, data, copies)."""
    candidates = _find_candidate_segments(texts, window_size, anchor_range)
    distinct_segments = _deduplicate_segments(candidates, texts)
    bytes_per_anchor = aggregate(
        candidates.select("anchor", "digest", "size").distinct(),
        ["anchor"],
        "sum(size) AS load",
    )
    skewed_anchors = materialize(
        bytes_per_anchor.filter(
            f"load * {_ANCHORS_PER_SHARD} > {shard_bytes} AND {anchor_range} > 1"
        ).select("anchor")
    )
    spans = _find_repeats_in_shards(
        lookup(distinct_segments, skewed_anchors, ["anchor"], "left_anti"),
        window_size,
        shard_bytes,
        bucket_suffixes,
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = materialize(
            lookup(distinct_segments, skewed_anchors, ["anchor"], "left_semi").drop(
                "anchor"
            )
        )
        skewed_spans = _find_repeated_spans(
            skewed_segments,
            window_size,
            max(anchor_range // _NARROWING_FACTOR, 1),
            shard_bytes,
            bucket_suffixes,
        )
        spans = spans.union(aggregate(skewed_spans, ["key"], "min(start)", "max(stop)"))
    spans = materialize(spans.toDF("digest", "first", "last"))
    return lookup(candidates, spans, ["digest"], "inner").selectExpr(
        "key", "start + first AS start", "start + last AS stop"
    )


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    """Merge each text's sorted ``spans`` where they are adjacent or overlap, and remove them from its ``data``."""
    data, offsets = flat_bytes(batch["data"])
    rows, starts, stops = _flatten_struct_fields(batch["spans"], "start", "stop")
    # Leave a one-byte gap between texts so that spans never merge across them.
    shift = offsets[rows] + rows
    running_max_stop = np.maximum.accumulate(np.append(-1, stops + shift))
    is_new_span = starts + shift > running_max_stop[:-1]
    rows = rows[is_new_span]
    starts = starts[is_new_span].astype(np.int64)
    stops = (running_max_stop[1:] - shift)[np.roll(is_new_span, -1)]

    boundaries = np.column_stack([starts, stops]) + offsets[rows, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(stops - starts)[span_offsets]
    )
    removed_spans = to_list_array(
        pa.StructArray.from_arrays([starts, stops - starts], ["start", "length"]),
        span_offsets,
    )
    return batch["doc_id"], np.diff(offsets), removed_spans, kept_bytes


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    shard_bytes: int = 2**21,
    bucket_suffixes: int = 2**15,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in ``docs`` (doc_id, text).

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries, and the remaining text is not rescanned. Returns (doc_id, n_bytes, removed, kept, text):
    ``removed`` lists the maximal spans as (start, length) in UTF-8 bytes, ``kept`` holds the remaining bytes, and
    ``text`` decodes them, replacing split characters with U+FFFD. ``shard_bytes`` and ``bucket_suffixes`` limit
    memory per task and do not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Every input row produces an output row, even
    with a null id, and duplicate rows count as repeats. Other columns are ignored. Empty input gives empty output.
    """
    if min(min_bytes, shard_bytes, bucket_suffixes) < 1:
        raise ValueError(
            "min_bytes, shard_bytes and bucket_suffixes must be at least 1"
        )
    texts = docs.selectExpr(
        f"{DOCUMENT_KEY} AS key", "binary(coalesce(text, '')) AS data", "1L AS copies"
    )
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, max(2 * min_bytes // 3, 1), shard_bytes, bucket_suffixes
    )
    spans_by_doc = materialize(
        aggregate(
            repeated_spans,
            ["key"],
            "sort_array(collect_set(struct(start, stop))) AS spans",
        )
    )
    return map_batches(
        lookup(texts, spans_by_doc, ["key"]).select("key.doc_id", "data", "spans"),
        lambda batches: map(_remove_spans, batches),
        "doc_id long, n_bytes long, removed array<struct<start long, length long>>, kept binary",
    ).selectExpr("*", "make_valid_utf8(string(kept)) AS text")
