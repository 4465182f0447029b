"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.embedding_dedup import PivotIndex, embedding_groups
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import find_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Generate unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("block_rows", [2_048, 64])
def test_links_and_groups_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(10)
    originals = normalise_vectors(rng.normal(size=(150, 32)))
    dense_cluster = make_vectors_at_cosine(rng, originals[[0] * 150], 0.99)
    near_duplicates = make_vectors_at_cosine(rng, originals[1:40], 0.97)
    vectors = np.vstack(
        (
            originals,
            dense_cluster,
            near_duplicates,
            make_vectors_at_cosine(rng, originals[40:80], 0.929),
            originals[[2] * 30] * 1e200,
        )
    )
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = normalise_vectors(
        vectors / np.abs(vectors).max(axis=1, keepdims=True)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = find_connected_components(
        range(len(ids)), np.argwhere(adjacency).tolist()
    )
    min_ids = [
        min(ids[other] for other in components if components[other] == components[row])
        for row in components
    ]
    expected = [
        (vec_id, int(degree) - 1, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    ]

    df = spark.createDataFrame(
        zip(ids, vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    assert_same_rows(
        collect_sorted_rows(
            embedding_groups(df, 0.93, "label", PivotIndex(block_rows=block_rows))
        ),
        expected,
    )


def test_lower_copies_per_pass_adds_passes_without_changing_result(spark):
    rng = np.random.default_rng(12)
    originals = normalise_vectors(rng.normal(size=(600, 32)))
    vectors = np.vstack((originals, make_vectors_at_cosine(rng, originals, 0.94)))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def run_and_count_passes(copies_per_pass: float) -> tuple[list[tuple], int]:
        existing_paths = set(checkpoint_dir.glob("*/vector-links-*"))
        result = collect_sorted_rows(
            embedding_groups(
                df, index=PivotIndex(block_rows=128, copies_per_pass=copies_per_pass)
            )
        )
        return result, len(
            set(checkpoint_dir.glob("*/vector-links-*")) - existing_paths
        )

    (single_pass_rows, single_pass_count), (multi_pass_rows, multi_pass_count) = (
        run_and_count_passes(100),
        run_and_count_passes(2),
    )
    assert (
        single_pass_count == 1
        and multi_pass_count >= 3
        and multi_pass_rows == single_pass_rows
    )


def test_recall_is_high_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(11)
    originals = normalise_vectors(rng.normal(size=(10_000, 64)))
    vectors = np.vstack((originals, make_vectors_at_cosine(rng, originals, 0.9301)))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    recall = embedding_groups(df).filter("n_links = 1").count() / len(vectors)
    assert recall >= 0.98


def test_recall_is_high_for_anisotropic_embeddings_with_many_pivots(spark):
    rng = np.random.default_rng(13)
    originals = make_vectors_at_cosine(
        rng, normalise_vectors(np.ones((3_000, 64))), math.sqrt(0.7)
    )
    vectors = np.vstack((originals, make_vectors_at_cosine(rng, originals, 0.9301)))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    groups = embedding_groups(df, index=PivotIndex(pivots_per_root=16))
    assert groups.filter("n_links = 1").count() / len(vectors) >= 0.98


def test_invalid_rows_are_singletons_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [2.0, 4.1], 1),
        (31, [1.0, 2.0, 0.0], 1),
    ]
    expected += [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (None, 2, 30, False),
        (31, 0, 31, True),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert_same_rows(
        collect_sorted_rows(embedding_groups(df, within="label")), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(embedding_groups(spark.createDataFrame([], VECTORS_SCHEMA)))
        == []
    )
