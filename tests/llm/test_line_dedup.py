"""Tests for line deduplication against a brute-force pairwise reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.errors import ConfigError
from shelfmark.llm.line_dedup import BLOCK_ROWS, dedup_lines, drop_repeated_lines
from shelfmark.llm.line_index import (
    NUM_COUNTERS,
    PostingLists,
    hash_words,
    compute_line_signatures,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    VOCABULARY,
    documents,
    make_near_duplicate,
    split_lowercase_words,
    generate_text,
)


def reference_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_idx, words in enumerate(
            set(split_lowercase_words(line)) for line in lines
        ):
            if words and any(
                len(words & other) / len(words | other) >= threshold for other in seen
            ):
                removed.append(line_idx)
            seen.append(words)
        deduped_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed
        )
        results[doc_id, text] = doc_id, text and deduped_text, len(lines), removed
    return [results[row] for row in rows]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    long_line = " ".join(f"w{i}" for i in range(2_500))
    base_lines = [
        generate_text(rng, rng.choice([1, 2, 4, 5, 9, 10, 20, 70, 150, 400]))
        for _ in range(25)
    ]

    def generate_line() -> str:
        near_duplicate = make_near_duplicate(
            rng, rng.choice(base_lines), rng.choice([0, 1, 1, 2, 3, 10, 30])
        )
        return rng.choice(
            [
                near_duplicate,
                near_duplicate,
                generate_text(rng, rng.randint(1, 9), VOCABULARY[:9]),
                "",
                " \t",
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(170)
    ]
    texts += [
        None,
        "",
        "\n\n",
        "A b C d\r\na B c D e\nÉ\né",
        "x" * 5_000,
        "x" * 5_001,
        "x" * 5_000,
    ]
    texts += [
        long_line,
        make_near_duplicate(rng, long_line, 100),
        make_near_duplicate(rng, long_line, 900),
    ]
    doc_rows = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    return [*doc_rows, doc_rows[0], (None, f"{base_lines[0]}\nonly here")]


@pytest.mark.parametrize("threshold, block_rows", [(0.8, BLOCK_ROWS), (0.5, 60)])
def test_dedup_lines_matches_brute_force(spark, rows, threshold, block_rows):
    assert_same_rows(
        collect_sorted_rows(dedup_lines(documents(spark, rows), threshold, block_rows)),
        reference_dedup(rows, threshold),
    )


def test_filter_preserves_columns_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "a b c\nd e"),
        (2, "C B A"),
        (3, "d e\n\nnew"),
        (3, "same id"),
        (4, None),
        (5, " "),
    ]
    deduped_rows = collect_sorted_rows(drop_repeated_lines(documents(spark, rows)))
    assert {row[5:] for row in deduped_rows} == {CONFLICTING_COLUMNS}
    expected = [
        (1, "a b c\nd e", 9),
        (3, "\nnew", 4),
        (3, "same id", 7),
        (4, None, 0),
        (5, " ", 1),
    ]
    assert_same_rows([(row[0], row[1], row[4]) for row in deduped_rows], expected)


def test_word_hashes_are_case_insensitive_and_distinct_across_lengths():
    words = [
        char * length + suffix
        for char in (b"a", b"\0")
        for length in range(45)
        for suffix in (b"\0", b"b", b"c")
    ]
    hashes, counts = hash_words([b" ".join(words), b"", b"\t".join(words).upper()])
    assert list(counts) == [len(words), 0, len(words)]
    assert list(hashes[: len(words)]) == list(hashes[len(words) :]) and len(
        set(hashes)
    ) == len(set(words))


def test_large_cluster_yields_one_candidate_per_near_duplicate():
    num_lines = 5_000
    lines = [
        b"a b c d e f g h i j k l m n o p q r s own%d" % i for i in range(num_lines)
    ]
    signatures = compute_line_signatures(lines, np.zeros(NUM_COUNTERS, np.uint8), 0.8)
    zeros = np.zeros(num_lines, np.int32)
    postings = pa.table(
        {
            "token": zeros,
            "position": zeros + 1,
            "doc": np.arange(num_lines),
            "slot": zeros,
            **signatures,
        }
    )
    later_indices, _, _ = PostingLists(postings, 0.8).earlier_candidates(
        np.arange(num_lines), stop_at_first=True
    )
    assert len(later_indices) == len(set(later_indices)) == num_lines - 1


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []
    with pytest.raises(ConfigError):
        dedup_lines(documents(spark, []), threshold=0)
