"""Tests for license detection. The notices and copyright holders are fictional."""

import random
import re

import pyarrow as pa
import pytest

from orderwire.llm.licenses import TemplateAutomaton, scan_licenses
from orderwire.llm.words import ALPHANUMERIC, split_words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import generate_edge_case_texts, documents, make_edge_case_rows

BSD_LICENSE_TEXT = """Copyright 2020 Example Works. Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS AND FRIENDS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES"""
NON_ENDORSEMENT_CLAUSE = """(c) Neither the name of Example Works nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


def test_only_replaceable_and_optional_text_may_vary(spark):
    expected = {
        BSD_LICENSE_TEXT.format(""): ["bsd-2-clause"],
        BSD_LICENSE_TEXT.format(NON_ENDORSEMENT_CLAUSE): ["bsd-3-clause"],
        BSD_LICENSE_TEXT.format("").replace("FRIENDS", "friends as well " * 3000): [
            "bsd-2-clause"
        ],
        f"{BSD_LICENSE_TEXT.format('')} and then {BSD_LICENSE_TEXT.format('')}": [
            "bsd-2-clause"
        ]
        * 2,
        BSD_LICENSE_TEXT.format("").replace("WARRANTIES", ""): [],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "SPDX-License-Identifier: GPL-3.0-only SPDX-License-Identifier: BSD-3-Clause": [
            "gpl-3.0",
            "bsd-3-clause",
        ],
        BSD_LICENSE_TEXT.format("You owe us a coffee."): [],
        BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"): [],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "RELEASED UNDER apache license 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under CC BY-NC 4.0. All rights reserved": [
            "cc-by",
            "cc-by-nc-4.0",
            "reserved",
        ],
        "cc cc by by écc by": ["cc-by"],
        "all rights": [],
        "reserved": [],
    }
    labels_by_id = dict(
        collect_rows(
            scan_licenses(documents(spark, enumerate(expected)).coalesce(1)),
            "doc_id",
            "matches.label",
        )
    )
    assert [labels_by_id[doc_id] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_automaton_matches_equivalent_regex():
    markup = (
        'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="x";words="2">>'
        ' <<var;name="y";match="d|a b">> c'
    )
    pattern = re.compile("a(bc?)?.{0,2}(d|ab)c")
    automaton = TemplateAutomaton([("label", markup)])
    rng, n_matches = random.Random(0), 0
    for _ in range(500):
        letters = "".join(rng.choices("abcde", k=20))
        spans = [
            (i, j)
            for i in range(20)
            for j in range(i, 21)
            if pattern.fullmatch(letters, i, j)
        ]
        start_by_stop = {stop: start for start, stop in reversed(dict(spans).items())}
        matches = automaton.find(
            split_words(pa.array([" ".join(letters)]), ALPHANUMERIC)
        )
        assert matches[:, :2].tolist() == sorted(
            [start, stop] for stop, start in start_by_stop.items()
        )
        n_matches += len(matches)
    assert n_matches > 100


@pytest.mark.parametrize(
    "pattern, accepted, refused",
    [
        (
            "(hereby )?permitted",
            ["permitted", "hereby permitted"],
            ["strictly forbidden", "hereby", ""],
        ),
        (
            "(?:a|the) licen[sc]es?|free",
            ["a licence", "the licenses", "free"],
            ["licence", "a free"],
        ),
        (".+", ["x", "for for x " * 50], [""]),
        (".*", ["", "x y z"], []),
    ],
)
def test_replaceable_region_accepts_only_matching_phrases(pattern, accepted, refused):
    automaton = TemplateAutomaton(
        [("label", f'use is <<var;name="v";match="{pattern}">> for all')]
    )
    for phrase in accepted + refused:
        matches = automaton.find(
            split_words(pa.array([f"use is {phrase} for all"]), ALPHANUMERIC)
        )
        assert len(matches) == (phrase in accepted)


def test_returns_one_result_per_edge_case_row(spark):
    rows = make_edge_case_rows() + list(enumerate(generate_edge_case_texts(200)))
    expected = [
        (doc_id, len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")), 0, 0.0)
        for doc_id, text in rows
    ]
    scanned_df = scan_licenses(
        documents(spark, [*rows, (500, "see CC BY-SA 4.0 for terms")])
    )
    assert_same_rows(
        collect_rows(scanned_df, "doc_id", "n_words", "size(matches)", "score"),
        [*expected, (500, 8, 2, 5 / 8)],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>",
        "a <<endOptional>>",
        'a <<var;match="[0-9]+">> b',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([("label", markup)])
