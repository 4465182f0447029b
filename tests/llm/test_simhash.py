"""Tests for SimHash grouping against brute-force pairwise fingerprint comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from shelfmark.errors import ConfigError
from shelfmark.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_links,
    simhash_groups,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_near_duplicate,
    split_lowercase_words,
    generate_text,
)
from tests.llm.graphs import find_connected_components, partition


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    originals = [generate_text(rng, 500) for _ in range(12)]
    texts = [
        *originals,
        *(
            make_near_duplicate(rng, rng.choice(originals), rng.randrange(4))
            for _ in range(90)
        ),
    ]
    texts += [None, "", " \t\n", "One", "ONE", "two\vwords", "É é\N{NO-BREAK SPACE}x"]
    rng.shuffle(texts)
    doc_rows = list(enumerate(texts, 1))
    return [
        *doc_rows,
        doc_rows[0],
        (2, "another text under a used id"),
        (None, originals[0]),
        (None, "all alone"),
    ]


def test_fingerprints_long_text_without_truncation():
    text = generate_text(random.Random(0), 66_000)
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_groups_match_brute_force_connected_components(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 3)
    )
    assert len(set(components.values())) < len(set(fingerprints))
    member_ids = [
        [
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints)
            if components[other_fp] == components[fp]
        ]
        for fp in fingerprints
    ]
    min_ids = [min(filter(None, members), default=None) for members in member_ids]
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for (doc_id, _), fp, min_id in zip(rows, fingerprints, min_ids)
    ]
    assert_same_rows(
        collect_sorted_rows(simhash_groups(documents(spark, rows))), expected
    )

    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == documents(spark, rows).columns
    representatives = {
        components[fp]: (min_id, *CONFLICTING_COLUMNS)
        for fp, min_id in zip(fingerprints, min_ids)
    }
    assert_same_rows(
        [(row[0], *row[5:]) for row in collect_sorted_rows(deduped_df)],
        list(representatives.values()),
    )


@pytest.mark.parametrize(
    "distance, block_rows", [(3, 4096), (3, 40), (1, 4096), (5, 4096), (7, 4096)]
)
def test_links_connect_all_pairs_within_hamming_distance(spark, distance, block_rows):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [flip_random_bits(centres[0], 3) for _ in range(200)]
    fingerprints = {
        (value + 2**63) % 2**64 - 2**63
        for value in centres + neighbours + dense_cluster
    }
    edges = collect_sorted_rows(
        fingerprint_links(
            spark.createDataFrame(zip(fingerprints), "node long"), distance, block_rows
        )
    )
    assert partition(find_connected_components(fingerprints, edges)) == partition(
        find_connected_components(
            fingerprints, find_pairs_within_distance(fingerprints, distance)
        )
    )


def test_handles_empty_input_and_rejects_excessive_max_distance(spark):
    assert collect_sorted_rows(simhash_groups(documents(spark, []))) == []
    with pytest.raises(ConfigError):
        fingerprint_links(spark.createDataFrame([], "node long"), max_distance=8)
