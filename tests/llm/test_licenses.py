"""Tests for patience alignment and license scanning on synthetic documents."""

import random
from itertools import combinations

import pytest

from shelfmark.llm.alignment import longest_increasing_subsequence, patience_align
from shelfmark.llm.license_templates import DEFAULT_TEMPLATES, Template
from shelfmark.llm.licenses import LicenseMatcher, scan_licenses
from shelfmark.llm.queries import license_scan
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import run_corpus_sql, documents, generate_text

MATCHER = LicenseMatcher(DEFAULT_TEMPLATES, 0.8)
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def is_strictly_increasing(pairs) -> bool:
    return all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("seed", range(20))
def test_longest_increasing_subsequence_matches_brute_force(seed):
    pairs = list(enumerate(random.Random(seed).sample(range(9), 9)))
    max_length = max(
        size
        for size in range(10)
        for subset in combinations(pairs, size)
        if is_strictly_increasing(subset)
    )
    subsequence = longest_increasing_subsequence(pairs)
    assert (
        is_strictly_increasing(subsequence)
        and len(subsequence) == max_length
        and set(subsequence) <= set(pairs)
    )


@pytest.mark.parametrize("seed", range(20))
def test_alignment_pairs_equal_words_in_order(seed):
    rng = random.Random(seed)
    text = rng.choices("abcdefghijkl", k=25)
    template = rng.choices("abcdefghijkl", k=20)
    pairs = patience_align(text, template)
    assert is_strictly_increasing(pairs) and all(
        text[i] == template[j] for i, j in pairs
    )


def test_aligns_repeated_words_within_anchor_gaps():
    text = "x the y anchor z the w".split()
    template = "a the b anchor c the d".split()
    assert patience_align(text, template) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license():
    rng = random.Random(3)
    for template in DEFAULT_TEMPLATES:
        prefix = f"İ {generate_text(rng, 40)} the license\n"
        ((license_id, coverage, start, end),) = MATCHER.matches(
            f"{prefix}{template.text.upper()} {generate_text(rng, 40)}"
        )
        assert (license_id, coverage, start) == (template.license, 1.0, len(prefix))
        assert end - start == len(template.text.rstrip("./"))


@pytest.mark.parametrize(
    "line, licenses",
    [
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->", ["CC-BY-NC-SA-4.0"]),
        ("The identifier MIT stands for a university.", []),
    ],
)
def test_matches_spdx_tags_but_not_similar_prose(line, licenses):
    assert [match[0] for match in MATCHER.matches(line)] == licenses


def test_missing_words_reduce_coverage():
    words = generate_text(
        random.Random(1), 100, [f"term{i}" for i in range(150)]
    ).split()
    matcher = LicenseMatcher([Template("Own", " ".join(words))], 0.8)
    edited_words = [*words[:20], "by", "Anne", "Marlow", *words[20:50], *words[60:]]
    assert [match[:2] for match in matcher.matches(" ".join(edited_words))] == [
        ("Own", 0.9)
    ]
    assert (
        matcher.matches(" ".join(words[:70]))
        == matcher.matches(" ".join(words[::-1]))
        == []
    )


def test_matches_repeated_notices_and_rejects_near_misses():
    assert [match[0] for match in MATCHER.matches(" ".join([*NOTICES] * 2))] == [
        *NOTICES.values()
    ] * 2
    assert len(MATCHER.matches("All rights reserved. " * 5)) == 5
    for text in (
        "Released under the Harbour License.",
        "Licensed under CC BY-NC 3.0",
        "all rights are reserved",
    ):
        assert MATCHER.matches(text) == []


@pytest.mark.parametrize(
    "notice, license_id",
    [
        ("Distributed under the terms of the MIT License", "MIT"),
        ("Distributed under the terms of the ISC License", "ISC"),
        ("Released under the terms and conditions of the GPLv2", "GPL-2.0"),
        (
            "Distributed in the hope that it will be useful under the terms and conditions of the GPLv3",
            "GPL-3.0",
        ),
    ],
)
def test_short_notice_matches_fully_despite_inserted_words(notice, license_id):
    starts = [i * (len(notice) + 2) for i in range(3)]
    assert MATCHER.matches(f"{notice}. " * 3) == [
        (license_id, 1.0, start, start + len(notice)) for start in starts
    ]


def test_match_span_excludes_adjacent_text():
    two_notices = "This work is licensed under CC0 1.0. Licensed under the MIT License."
    assert MATCHER.matches(two_notices) == [
        ("CC0-1.0", 1.0, 0, 35),
        ("MIT", 1.0, 37, 67),
    ]
    notice_after_prose = (
        "It is a long way to the sea. Licensed under the Apache License, Version 2.0."
    )
    assert MATCHER.matches(notice_after_prose) == [("Apache-2.0", 1.0, 29, 75)]


def test_scan_returns_one_result_per_row_for_edge_cases(spark):
    long_text = (
        generate_text(random.Random(2), 200_000) + " Released under the MIT License"
    )
    rows = [(1, None), (2, ""), (3, long_text), *[(None, "Licensed under CC0 1.0")] * 2]
    expected = [
        (1, [], 0.0),
        (2, [], 0.0),
        (3, ["MIT"], 1.0),
        *[(None, ["CC0-1.0"], 1.0)] * 2,
    ]
    assert_same_rows(
        collect_sorted_rows(
            scan_licenses(documents(spark, rows)), "doc_id", "licenses", "coverage"
        ),
        expected,
    )
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_scan_detects_sample_notices_without_false_positives(spark, sample):
    licenses_by_doc = dict(
        collect_sorted_rows(license_scan(spark, sample), "doc_id", "licenses")
    )
    for doc_id, text in run_corpus_sql(sample, "SELECT doc_id, text FROM documents"):
        assert {
            license_id for notice, license_id in NOTICES.items() if notice in text
        } <= set(licenses_by_doc[doc_id])
        assert not licenses_by_doc[doc_id] or "under" in text or "rights" in text
    assert any(licenses_by_doc.values())
