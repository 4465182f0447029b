"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from shelfmark.llm.queries import EXACT_TOP_K_SQL, exact_top_k
from shelfmark.llm.vector_search import (
    build_approximation_file,
    distance_lower_bounds,
    nearest_in_bound_order,
    top_k_search,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns


def table(spark, rows: list[tuple], element_type: str):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def reference_top_k(
    queries: list[tuple], rows: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    def is_valid(vec_id, vector) -> bool:
        return (
            vec_id is not None
            and bool(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    results = []
    for query_id, query in (row for row in queries if is_valid(*row)):
        candidates = (
            row for row in rows if is_valid(*row) and len(row[1]) == len(query)
        )
        scored = [
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidates
            if not (exclude_self and vec_id == query_id)
        ]
        results += [
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "block_rows, pass_tiles", [(16_384, 1_024), (70, 1_024), (70, 10)]
)
def test_ranks_integer_vectors_exactly_and_breaks_ties_by_lowest_id(
    spark, block_rows, pass_tiles
):
    rng = np.random.default_rng(8)
    vectors = [
        *rng.integers(-2, 3, (150, 6)).tolist(),
        *rng.integers(-900, 900, (100, 6)).tolist(),
        *[[9] * 6] * 60,
    ]
    vectors += [
        [10**9, 1],
        [10**9 + 1, 0],
        [10**9, 2],
        [0] * 6,
        [5],
        None,
        [],
        [1, None, 1, 1, 1, 1],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[3], (None, [999] * 6)]
    vectors = table(spark, rows, "long")
    actual_df = top_k_search(
        vectors,
        build_approximation_file(vectors),
        5,
        True,
        block_rows,
        block_rows,
        pass_tiles,
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        reference_top_k(rows, rows, 5, exclude_self=True),
    )


def test_searches_float_vectors_of_mixed_magnitude_with_separate_queries(spark):
    rng = np.random.default_rng(9)
    rows = list(
        enumerate(
            (
                rng.normal(size=(300, 8)) * 10.0 ** rng.integers(-30, 30, (300, 1))
            ).tolist()
        )
    )
    rows += [(300, [math.nan] * 8), (301, [math.inf] * 8), (302, [-math.inf] * 8)]
    queries = list(enumerate(rng.normal(size=(20, 8)).tolist()))
    actual_df = top_k_search(
        table(spark, queries, "double"),
        build_approximation_file(table(spark, rows, "double")),
        3,
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        reference_top_k(queries, rows, 3, exclude_self=False),
    )


def test_lower_bounds_hold_and_prune_most_exact_reads(spark):
    vectors = np.random.default_rng(1).integers(-5_000, 5_000, (4_000, 32))
    index_df = build_approximation_file(
        table(spark, list(enumerate(vectors.tolist())), "long")
    ).orderBy("vec_id")
    origin, step, cells = map(
        np.array, zip(*index_df.select("origin", "step", "cells").collect())
    )
    bounds = distance_lower_bounds(
        vectors[:20].astype(float), origin, step, cells.astype(np.float32)
    )
    assert (bounds <= -(vectors[:20] @ vectors.T)).all()
    assert (
        max(
            nearest_in_bound_order(query, query_bounds, vectors, 5)[2]
            for query, query_bounds in zip(vectors, bounds)
        )
        <= 40
    )


def test_empty_queries_or_vectors_return_no_results(spark):
    non_empty_df = table(spark, [(1, [1])], "int")
    empty_df = table(spark, [], "int")
    for queries_df, vectors_df in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        assert (
            collect_sorted_rows(
                top_k_search(queries_df, build_approximation_file(vectors_df), 5)
            )
            == []
        )


def test_sample_search_matches_reference_sql(spark, sample):
    assert_same_rows(
        collect_sorted_rows(exact_top_k(spark, sample)),
        run_corpus_sql(sample, EXACT_TOP_K_SQL),
    )
