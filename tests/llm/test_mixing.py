"""Tests for source mixing: targets, repetition caps, and consistency across usage, block and document outputs."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfmark.llm.mixing import capped_targets, mix_sources, permute, shard_counts
from shelfmark.llm.queries import source_mix
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, run_corpus_sql, documents, split_words

WEIGHTS = {"web": 1, "books": 6, "É": 2, None: 1}


def redistribute_capped_weights(
    weights: list[float], caps: list[float], total: float
) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining, uncapped_weight = total - sum(caps[i] for i in capped), sum(
            weights
        ) - sum(weights[i] for i in capped)
        targets = [
            caps[i] if i in capped else remaining * weights[i] / uncapped_weight
            for i in range(len(caps))
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > caps[i]}
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    """Return documents whose words encode their document ID and position, so output can be traced to its input."""
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "books", "É", None, "unweighted"], [8, 1, 2, 2, 1], k=150
    )
    sizes = [3_000, *(rng.randrange(60) for _ in sources[1:])]
    texts = [
        " \n".join(f"{doc_id}:{position}" for position in range(size))
        for doc_id, size in enumerate(sizes)
    ]
    return [
        *zip(range(150), texts, sources),
        (150, None, "web"),
        (None, "x:0 x:1", "books"),
    ]


def run_mix_sources(spark, rows):
    return mix_sources(
        documents(spark, rows),
        WEIGHTS,
        total_share=1.2,
        block_words=16,
        shard_blocks=50,
    )


@pytest.mark.parametrize("seed", range(10))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = random.Random(seed)
    weights = rng.choices([1, 2, 3], k=12)
    caps = rng.choices([0, 5, 50, 500, 5_000], k=12)
    assert capped_targets(weights, caps, 0.75 * sum(caps)) == pytest.approx(
        redistribute_capped_weights(weights, caps, 0.75 * sum(caps))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permute_returns_key_dependent_permutation(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        permute(indices, sizes, np.full(size + 1, key, np.uint64)).tolist()
        for key in (1, 2**40)
    )
    assert sorted(first) == sorted(second) == list(indices) and first[-1] == size
    assert size < 16 or first != second


def test_shard_counts_fill_shards_vary_randomly_and_sum_to_quotas():
    quotas = np.array([60_000, 0, 30_000, 10_050])
    offsets, counts = map(
        np.array,
        zip(*(shard_counts(quotas, shard, 1_000, seed=3) for shard in range(101))),
    )
    assert counts.sum(axis=1).tolist() == [1_000] * 100 + [50]
    assert (offsets == counts.cumsum(axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert 8 < counts[:100, 0].std() < 30


def test_usage_blocks_and_documents_are_consistent_and_meet_targets(spark, rows):
    mix = run_mix_sources(spark, rows)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in usage],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for source in mix.sources.collect():
        assert sum(row.taken for row in usage if row.source == source.source) == round(
            source.target
        )
        assert source.target == {"books": 2 * source.source_size, "unweighted": 0}.get(
            source.source, source.target
        )

    word_counts = Counter(word for block in blocks for word in block.text.split(" "))
    assert max(word_counts.values()) == 2
    assert sum(len(block.text.split(" ")) != 16 for block in blocks) <= 2 * len(WEIGHTS)
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    words_per_doc = Counter(word.split(":")[0] for word in word_counts.elements())
    assert all(
        row.taken == words_per_doc["x" if row.doc_id is None else str(row.doc_id)]
        for row in usage
    )

    mixed_rows = collect_sorted_rows(mix.documents())
    assert (
        Counter(word for row in mixed_rows for word in split_words(row[1]))
        == word_counts
    )
    assert all(
        row[4] == len(row[1]) and row[5:] == CONFLICTING_COLUMNS for row in mixed_rows
    )
    assert_same_rows(
        collect_sorted_rows(run_mix_sources(spark, rows[::-1]).usage()),
        list(map(tuple, usage)),
    )


def test_treats_duplicate_rows_as_separate_documents(spark):
    mix = mix_sources(
        documents(spark, [(1, "a b", "s")] * 3 + [(1, "c", "s")]),
        {"s": 1},
        total_share=2,
    )
    assert collect_sorted_rows(mix.usage(), "size", "taken") == [
        (1, 2),
        (2, 4),
        (2, 4),
        (2, 4),
    ]
    assert collect_sorted_rows(mix.documents(), "text") == [("a b",)] * 6 + [("c",)] * 2


def test_sample_mix_matches_recipe_targets(spark, sample):
    sizes = Counter()
    for source, text in run_corpus_sql(
        sample, "SELECT source, text FROM documents ORDER BY source NULLS LAST"
    ):
        sizes[source] += len(split_words(text))
    weights = ([3, 1, 2] * len(sizes))[: len(sizes)]
    caps = [2 * size for size in sizes.values()]
    targets = redistribute_capped_weights(weights, caps, 1.5 * sizes.total())
    actual_df = (
        source_mix(spark, sample)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [
            (*pair, float(target), round(target))
            for pair, target in zip(sizes.items(), targets)
        ],
    )


def test_empty_input_returns_empty_mix(spark):
    assert collect_sorted_rows(run_mix_sources(spark, []).usage()) == []
