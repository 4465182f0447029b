"""Tests for similarity joins and one-to-one assignment against brute-force results, including skewed buckets."""

import math
import random
import tracemalloc
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit, sha1, sqrt, translate

from shelfmark.functions.text import distinct_words
from shelfmark.matching import assignment, contests, fuzzy
from shelfmark.matching.assignment import assign_one_to_one
from shelfmark.matching.fuzzy import TitleIndex
from shelfmark.operators import blocking
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.edit_join import edit_candidates, edit_distance_join
from shelfmark.operators.entries import clean_entries
from shelfmark.operators.outline_join import template_join
from shelfmark.operators.overlap_join import (
    cosine,
    jaccard,
    overlap_join,
    scored_pairs,
    word_frequencies,
    word_vectors,
)
from shelfmark.operators.prefix_join import word_prefix_join
from shelfmark.queries.matching import (
    EDIT_DISTANCE_PAIRS,
    one_to_one_matches,
    weighted_title_search,
    word_overlap_matches,
)
from shelfmark.queries.registry import get_reference_sql
from shelfmark.sources.scratch import materialise
from shelfmark.sources.tables import read_tables
from tests.awkward import write_warehouse
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    largest_task_share,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["roomy", "crowded"])
def buckets(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(blocking, "CROWD", 4)
        monkeypatch.setattr(blocking, "TILE", 3)


def create_text_df(spark, texts: set):
    return materialise(spark.createDataFrame(sorted(texts), "block int, text string"))


def list_pairs_within_blocks(left: set, right: set) -> list[tuple]:
    return [
        (block, a, b)
        for block, a in left
        for right_block, b in right
        if block == right_block
    ]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, buckets, max_edits):
    rng = random.Random(max_edits)

    def generate_texts() -> set:
        suffixes = ["".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(250)]
        return {
            (rng.randrange(2), rng.choice(["", "", "report of "]) + suffix)
            for suffix in suffixes
        }

    left, right = generate_texts(), generate_texts()
    distances = [
        (*pair, edit_distance(*pair[1:]))
        for pair in list_pairs_within_blocks(left, right)
    ]
    joined = edit_distance_join(
        create_text_df(spark, left), create_text_df(spark, right), max_edits
    )
    assert_same_rows(
        collect_sorted_rows(joined),
        [pair for pair in distances if pair[3] <= max_edits],
    )


def generate_misspellings(title: str, count: int) -> list[str]:
    """Generate variants of the title with one character substituted."""
    variants = {
        title[:i] + letter + title[i + 1 :]
        for i in range(len(title))
        for letter in "bcfgjkmqvwxz"
    }
    return random.Random(0).sample(sorted(variants), count)


def test_edit_candidates_emits_each_near_duplicate_pair_once(spark, monkeypatch):
    monkeypatch.setattr(blocking, "TILE", 50)
    texts = create_text_df(
        spark,
        {
            (0, text)
            for text in generate_misspellings(
                "the annual report on leith and its tides", 400
            )
        },
    )
    pairs = (
        edit_candidates(texts, texts, 2)
        .groupBy("left_text", "right_text")
        .agg(F.count("*").alias("times"))
    )
    assert collect_sorted_rows(pairs.groupBy("times").count()) == [(1, 160_000)]


def test_edit_candidates_splits_common_prefix_bucket_to_avoid_cross_join(spark):
    suffix = translate(
        F.left(sha1(col("id").cast("string")), lit(20)), "0123456789", "ghijklmnop"
    )
    titles = (
        spark.range(3_000)
        .select(lit(0), concat(lit("annual report of "), suffix))
        .toDF("block", "text")
    )
    assert 3_000 <= edit_candidates(titles, titles, 2).count() < 30_000


def test_edit_candidates_prunes_common_prefix_bucket_below_split_threshold(spark):
    suffix = translate(
        F.left(sha1(col("id").cast("string")), lit(12)), "0123456789", "ghijklmnop"
    )
    titles = (
        spark.range(400)
        .select(lit(0), concat(lit("annual report of "), suffix))
        .toDF("block", "text")
    )
    assert 400 <= edit_candidates(titles, titles, 2).count() < 400**2 / 8


def generate_random_texts(seed: int) -> set:
    rng = random.Random(seed)
    vocabulary = "abcdefghij" + "xy"[seed]
    short_texts = {
        (rng.randrange(2), " ".join(rng.choices(vocabulary, k=rng.randint(1, 9))))
        for _ in range(250)
    }
    return short_texts | {
        (0, " ".join(f"w{n}" for n in range(300) if rng.random() < 0.85))
        for _ in range(8)
    }


@pytest.mark.parametrize("weighted", [False, True])
def test_overlap_join_finds_all_pairs_meeting_threshold(spark, buckets, weighted):
    left = generate_random_texts(0)
    right = generate_random_texts(1)
    frequencies = word_frequencies(create_text_df(spark, right), distinct_words("text"))
    counts = dict(frequencies.collect())

    def score(a: set, b: set) -> float:
        overlap, weight_a, weight_b = (
            sum(1 / (counts.get(word, 0) + 1) for word in words)
            for words in (a & b, a, b)
        )
        return (
            overlap / math.sqrt(weight_a * weight_b)
            if weighted
            else len(a & b) / len(a | b)
        )

    measure = cosine(0.6, 1 / sqrt(col("frequency") + 1)) if weighted else jaccard(0.7)
    dfs = (
        create_text_df(spark, side).withColumn("words", distinct_words("text"))
        for side in (left, right)
    )
    vectors = (word_vectors(df, frequencies, measure) for df in dfs)
    scored = [
        (block, a, b, score(set(a.split()), set(b.split())))
        for block, a, b in list_pairs_within_blocks(left, right)
    ]
    joined = overlap_join(*map(materialise, vectors), measure)
    assert_same_rows(
        collect_sorted_rows(joined),
        [pair for pair in scored if pair[3] >= measure.threshold],
    )


def test_overlap_join_prunes_pairs_sharing_only_their_rarest_word(spark):
    rng = random.Random(0)
    common_words = [f"w{n}" for n in range(200)]
    texts = create_text_df(
        spark,
        {(0, " ".join(["leith", *rng.sample(common_words, 6)])) for _ in range(100)},
    )
    frequencies = spark.createDataFrame(
        [(word, 1_000) for word in common_words], "word string, frequency long"
    )
    vectors = materialise(
        word_vectors(
            texts.withColumn("words", distinct_words("text")), frequencies, jaccard(0.7)
        )
    )
    with patch(
        "shelfmark.operators.overlap_join.scored_pairs", side_effect=scored_pairs
    ) as score_spy:
        assert overlap_join(vectors, vectors, jaccard(0.7)).count() == 100
    assert sum(call.args[0].count() for call in score_spy.call_args_list) < 500


def generate_similar_titles(seed: int, size: int) -> list[str]:
    """Generate titles from a few templates and a shared pool of names, so that most are near-duplicates."""
    rng = random.Random(seed)
    templates = [
        "annual report of the {} society",
        "annual report of the {} harbour board",
        "{} tides",
    ]
    names = ["".join(letters) for letters in product("bcdfg", "aeiou", "lmpr")]
    name_counts = rng.choices([0, 1, 1, 1, 2], k=size)
    return [
        rng.choice(templates).format(" ".join(rng.sample(names, count)))
        for count in name_counts
    ]


@pytest.mark.parametrize(
    "query",
    [word_overlap_matches, weighted_title_search],
    ids=lambda query: query.__name__,
)
def test_templated_title_counts_and_ranks_match_reference_sql(
    spark, monkeypatch, tmp_path, query
):
    monkeypatch.setattr(blocking, "CROWD", 8)
    entries = [
        {
            "entry_id": i,
            "file_name": "a.csv",
            "register_year": str(1863 + i % 2),
            "book_title": title,
        }
        for i, title in enumerate(generate_similar_titles(0, 300))
    ]
    records = [
        {
            "record_id": i,
            "library": "AB"[i % 2],
            "date": str(1862 + i % 3),
            "title": title,
        }
        for i, title in enumerate(generate_similar_titles(1, 400))
    ]
    # Pad with unrelated records so that even template words are rare and carry enough weight to produce matches.
    records += [
        {"record_id": -i, "library": "A", "title": "other"} for i in range(1, 60_000)
    ]
    warehouse = write_warehouse(
        tmp_path, {"register_entries": entries, "library_records": records}
    )
    with patch.object(
        TitleIndex, "with_outlines", autospec=True, side_effect=TitleIndex.with_outlines
    ) as template_spy:
        assert_matches_sql(query(spark, warehouse), warehouse, get_reference_sql(query))
    template_spy.assert_called_once()


def test_template_join_avoids_enumerating_all_pairs(spark):
    texts = spark.range(20_000).select(
        lit(0).alias("block"), format_string("a b c d e x%d", "id").alias("text")
    )
    texts = texts.withColumn("words", distinct_words("text"))
    measure = jaccard(0.7)
    vectors = materialise(
        word_vectors(texts, word_frequencies(texts, col("words")), measure)
    )
    pairs = (
        template_join(vectors, vectors, measure)
        .pairs.groupBy("score", "outline_score")
        .count()
    )
    assert_same_rows(
        collect_sorted_rows(pairs), [(5 / 7, None, 1), (1.0, 5 / 7, 20_000)]
    )


def test_prefix_join_matches_whole_words_without_truncating_long_texts(spark):
    long_text = " ".join(f"w{n}" for n in range(3_000))
    left = {(0, "a b c"), (0, "a b"), (0, "a b c d e"), (1, "a b c d"), (0, long_text)}
    right = {
        (0, "a b c"),
        (0, "a b cd"),
        (0, "a b c d"),
        (0, long_text + " x"),
        (0, long_text + "x"),
    }
    expected = [
        ("a b c", "a b c d"),
        ("a b c d e", "a b c"),
        ("a b c d e", "a b c d"),
        (long_text, long_text + " x"),
    ]
    joined = word_prefix_join(
        create_text_df(spark, left), create_text_df(spark, right), 3
    )
    assert_same_rows(collect_sorted_rows(joined, "left_text", "right_text"), expected)


def reference_greedy_matches(warehouse: str) -> list[tuple]:
    matches, matched_keys = [], set()
    for entry_id, library, record_id, edits in fetch_sql_rows(
        warehouse, EDIT_DISTANCE_PAIRS
    ):
        if matched_keys.isdisjoint({record_id, (entry_id, library)}):
            matched_keys |= {record_id, (entry_id, library)}
            matches.append((entry_id, library, record_id, edits))
    return matches


@pytest.mark.parametrize("warehouse", ["awkward", "sample"])
def test_one_to_one_assignment_matches_greedy_reference(spark, request, warehouse):
    warehouse = request.getfixturevalue(warehouse)
    assert_same_rows(
        collect_sorted_rows(one_to_one_matches(spark, warehouse)),
        reference_greedy_matches(warehouse),
    )


def test_chunked_assignment_matches_greedy_reference(spark, awkward):
    entries, records = read_tables(
        spark, awkward, "register_entries", "library_records"
    )
    assigned = assign_one_to_one(
        clean_entries(entries), clean_records(records), leg_turns=20
    )
    assert_same_rows(collect_sorted_rows(assigned), reference_greedy_matches(awkward))


def test_candidate_graph_spreads_title_join_across_tasks(spark):
    titles = spark.range(2_000).select(
        "id", sha1(col("id").cast("string")).alias("clean_title")
    )
    entries = titles.selectExpr("id AS entry_id", "1863 AS entry_year", "clean_title")
    records = titles.selectExpr(
        "id AS record_id",
        "'A' AS library",
        "1863 min_date",
        "1863 max_date",
        "clean_title",
    )
    with patch.object(
        fuzzy, "edit_distance_join", side_effect=edit_distance_join
    ) as join_spy:
        _, _, edges = assignment._build_candidate_graph(
            TitleIndex.build(entries, records)
        )
    assert edges.count() == 2_000
    assert max(map(largest_task_share, join_spy.call_args.args[:2])) < 0.25


def write_skewed_warehouse(output_dir, size: int, dates: list[str]) -> str:
    """Write a warehouse with sparse entry IDs, where all entries and records share one title."""
    rng = random.Random(3)
    title = "the annual report"
    years = ["1837", "1863", "1864"]
    entries = [
        {"entry_id": i << 20, "register_year": rng.choice(years), "book_title": title}
        for i in range(size)
    ]
    records = [
        {"record_id": i, "library": "A", "date": rng.choice(dates), "title": title}
        for i in range(size)
    ]
    return write_warehouse(
        output_dir, {"register_entries": entries, "library_records": records}
    )


def test_hot_title_is_assigned_by_rank_without_sequential_matching(spark, tmp_path):
    warehouse = write_skewed_warehouse(tmp_path, 600, ["1837", "1863", "1864", "1864"])
    entries, records = read_tables(
        spark, warehouse, "register_entries", "library_records"
    )
    with patch.object(assignment, "play_contests") as sequential_mock:
        assigned = assign_one_to_one(
            clean_entries(entries), clean_records(records), leg_turns=5
        )
    sequential_mock.assert_not_called()
    assert_same_rows(collect_sorted_rows(assigned), reference_greedy_matches(warehouse))


def test_hot_title_with_conflicts_converges_in_far_fewer_iterations_than_chunks(
    spark, tmp_path
):
    warehouse = write_skewed_warehouse(
        tmp_path, 40_000, ["1837", "1862", "1863", "1865", "1830-1862", "1800-1900"]
    )
    entries, records = read_tables(
        spark, warehouse, "register_entries", "library_records"
    )
    entries = clean_entries(entries)
    records = clean_records(records)
    with patch.object(
        contests, "_corrected", side_effect=contests._corrected
    ) as correction_spy:
        assigned = assign_one_to_one(entries, records, leg_turns=2_000)
    assert correction_spy.call_count <= 5

    ranges = sorted(collect_sorted_rows(records, "record_id", "min_date", "max_date"))
    expected = {}
    eligible = {
        year: iter([i for i, low, high in ranges if low - 1 <= year <= high + 1])
        for year in (1837, 1863, 1864)
    }
    for entry_id, year in sorted(
        collect_sorted_rows(entries, "entry_id", "entry_year")
    ):
        expected[
            next((record for record in eligible[year] if record not in expected), None)
        ] = entry_id
    assert set(collect_sorted_rows(assigned, "record_id", "entry_id")) == {
        pair for pair in expected.items() if pair[0] is not None
    }


def test_chunk_receives_only_candidates_for_its_entry_groups(spark):
    entry_groups = [0, 0, 1, 1, 2, 2, 3, 3, 0, 4, 4, 5]
    entries = [
        (b"c", bytes([group]), i, i, "A") for i, group in enumerate(entry_groups)
    ]
    records = [(b"c", bytes([record % 7]), record // 7, record) for record in range(70)]
    edges = [
        (b"c", bytes([group]), bytes([group + offset]))
        for group in range(6)
        for offset in (0, 1)
    ]
    input_dfs = (
        spark.createDataFrame(
            entries,
            "contest binary, wish binary, place long, entry_id long, library string",
        ),
        spark.createDataFrame(
            records, "contest binary, shelf binary, place long, record_id long"
        ),
        spark.createDataFrame(edges, "contest binary, wish binary, shelf binary"),
    )
    with patch.object(
        contests, "_play_legs", side_effect=contests._play_legs
    ) as chunk_spy:
        assigned = contests.play_contests(
            *(df.coalesce(1).localCheckpoint() for df in input_dfs), leg_turns=4
        )
    expected = {}
    for i, group in enumerate(entry_groups):
        expected[
            min(
                record
                for record in range(70)
                if record % 7 - group in (0, 1) and record not in expected
            )
        ] = i
    assert set(collect_sorted_rows(assigned, "record_id", "entry_id")) == set(
        expected.items()
    )

    _, chunk_records, chunk_edges = chunk_spy.call_args.args
    assert set(collect_sorted_rows(chunk_edges, "leg", "wish")) == {
        (i // 4, bytes([group])) for i, group in enumerate(entry_groups)
    }
    candidates = [
        (i // 4, bytes([group + offset]))
        for i, group in enumerate(entry_groups)
        for offset in (0, 1)
    ]
    assert sorted(collect_sorted_rows(chunk_records, "leg", "shelf")) == sorted(
        candidates
    )


def test_assign_chunk_does_not_buffer_records_for_dense_candidate_graph():
    entry_groups = range(400)
    record_groups = range(250)
    events = {
        contests._TURN: ((group, "A", group, None) for group in entry_groups),
        contests._LINK: (
            (None, None, src, dst)
            for src, dst in product(entry_groups, record_groups)
            if src != dst
        ),
        contests._STOCK: (
            (record, None, None, record % len(record_groups))
            for record in range(100_000)
        ),
    }
    tracemalloc.start()
    try:
        assigned = list(
            contests._assign_chunk(
                (b"c", 0, kind, *event)
                for kind in sorted(events)
                for event in events[kind]
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = {}
    for group in entry_groups:
        expected[
            next(
                record
                for record in range(100_000)
                if record % len(record_groups) != group and record not in expected
            )
        ] = group
    assert sorted((record, entry) for *_, entry, _, record in assigned) == sorted(
        expected.items()
    )
    assert peak_bytes < 2_000_000
