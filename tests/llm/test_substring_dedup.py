import random

import numpy as np
import pyarrow as pa
import pytest

from orderwire.llm.anchors import find_anchor_segments
from orderwire.llm.arrays import flat_bytes
from orderwire.llm.difference_cover import COVER, PERIOD, SuffixSorter
from orderwire.llm.substring_dedup import remove_repeated_substrings
from tests.brute_force.world import group_by
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    generate_random_text,
)


def fibonacci_word(length: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def assert_matches_brute_force(spark, rows, min_bytes, **dedup_kwargs):
    result_df = remove_repeated_substrings(
        documents(spark, rows), min_bytes=min_bytes, **dedup_kwargs
    )
    actual = [
        (
            doc_id,
            n_bytes,
            [(span["start"], span["length"]) for span in removed_spans],
            deduped_bytes,
        )
        for doc_id, n_bytes, removed_spans, deduped_bytes, _ in collect_rows(result_df)
    ]
    expected = brute_force.remove_repeated_windows(
        [text for _, text in rows], min_bytes
    )
    assert_same_rows(
        actual, [(doc_id, *fields) for (doc_id, _), fields in zip(rows, expected)]
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"x",
        bytes(3000),
        b"ab\x00" * 999,
        fibonacci_word(3000),
        random.Random(0).randbytes(700) * 4 + b"\xff",
    ],
    ids=["empty", "one byte", "zeros", "periodic", "fibonacci", "long repeats"],
)
def test_buckets_form_suffix_array_and_stay_bounded_with_long_common_prefixes(text):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(np.arange(len(text)), 200)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) < 400


@pytest.mark.parametrize("window, reach", [(1, 1), (5, 3), (40, 26), (40, 1), (40, 40)])
def test_segments_cover_each_window_once_and_duplicates_share_a_candidate_anchor(
    window, reach
):
    texts = [
        *map(
            str.encode,
            [
                "",
                "ab" * 22,
                generate_random_text(0, 12_000),
                "",
                *generate_edge_case_texts(80),
                generate_random_text(0, 300),
                "z" * 99,
            ],
        )
    ]
    segments = [
        row
        for batch in find_anchor_segments(*flat_bytes(pa.array(texts)), window, reach)
        for row in zip(*batch)
    ]
    windows = [
        (doc, pos, anchor)
        for doc, start, size, anchor, _ in segments
        for pos in range(start, start + size - window + 1)
    ]
    assert [row[:2] for row in windows] == [
        (doc, pos)
        for doc, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
    segments_by_anchor = group_by(segments, lambda segment: segment[3])
    for occurrences in group_by(
        windows, lambda row: texts[row[0]][row[1] : row[1] + window]
    ).values():
        (anchor,) = {row[2] for row in occurrences}
        assert (
            len(occurrences) == 1
            or len(segments_by_anchor[anchor]) > 1
            or segments_by_anchor[anchor][0][4]
        )


def test_repeat_patterns_and_edge_cases_match_brute_force(spark):
    passage = generate_random_text("passage", 40)
    split_passage = generate_random_text("halves", 30)[:100]
    texts = [
        f"<{passage[:100]}>",
        f"[{passage[:100]}]",
        f"({passage[100:199]})",
        f"{{{passage[100:199]}}}",
        split_passage[:50],
        split_passage[50:],
        split_passage,
        "q" * 100,
        "r" * 101,
        "xyz" * 35,
        f"{generate_random_text('twice', 30)}|{generate_random_text('between', 9)}/{generate_random_text('twice', 30)}",
        f"é{generate_random_text('cut', 30)}é",
        f"ũ{generate_random_text('cut', 30)}è",
        generate_random_text("left", 30) + generate_random_text("right", 30),
        generate_random_text("left", 30),
        generate_random_text("right", 30),
        fibonacci_word(400).decode(),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], 100, bucket_suffixes=64
    )


def test_high_frequency_passage_is_split_to_fit_shard_size(spark):
    long_passage = generate_random_text("long passage", 120)
    short_passage = generate_random_text("short passage", 80)[:390]
    texts = [
        f"{generate_random_text(n, 70)}{[long_passage, short_passage, ''][n % 3]}{generate_random_text(-n - 0.5, 70)}"
        for n in range(240)
    ]
    texts += [generate_random_text(2, 99)] * 120
    assert_matches_brute_force(spark, list(enumerate(texts)), 400, shard_bytes=20_000)


def test_short_windows(spark):
    assert_matches_brute_force(spark, list(enumerate(generate_edge_case_texts(60))), 4)


def test_empty_input_returns_empty_result(spark):
    assert_matches_brute_force(spark, [], 400)
