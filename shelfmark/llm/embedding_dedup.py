"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is represented by its nearest pivots, in order, and added to the posting list of each (Amato and Savino,
"Approximate similarity search in metric spaces using inverted files", 2008). Vectors in the same list that share
enough pivots are candidate pairs, and their cosine similarity is computed in double precision. Each pair is verified
in one list only: that of the first shared pivot in the permutation of its first vector.

Similar vectors share fewer nearest pivots as the pivot count grows and the embeddings become more anisotropic. The
permutation length is therefore calibrated on synthetic pairs whose similarity is exactly the threshold.

Identical vectors are indexed once. Large posting lists are split into tiles, and each tile returns per-vector link
counts and a spanning forest rather than all its pairs. A vector is replicated to every tile of its lists, so tiles
are processed in passes that each shuffle a bounded multiple of the table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.errors import ConfigError
from shelfmark.llm.arrays import columns, group_indices_by_key, to_list_array, to_matrix
from shelfmark.llm.sharding import TILE, Sharding
from shelfmark.llm.staging import stage, stage_in_passes
from shelfmark.llm.vectors import is_finite
from shelfmark.operators.graph import UnionFind, connected_components
from shelfmark.operators.joins import lookup_join

# Minimum angle between pivots, as a multiple of the maximum angle between linked vectors. With near-duplicate pivots,
# noise would determine the pivot order of nearby vectors.
PIVOT_SPACING = 1.5

_ROWS_PER_BATCH = 256
# Fewer blocks than this do not justify the overhead of a separate pass.
_MIN_BLOCKS_PER_PASS = 32
# Enough to measure a recall of 0.99 with a standard error of about 0.002.
_CALIBRATION_PAIRS = 2048


@dataclass(frozen=True)
class PivotIndex:
    """Index configuration. The defaults give a recall of about 98% or more at a cosine similarity of 0.93.

    Pivots are fitted on a pseudorandom sample of `pivots_per_root` times the square root of the distinct vector
    count, capped at `max_pivots`. Every vector is indexed under `permutation_length` pivots, or more if needed to
    reach the target `recall` on the calibration pairs. Each pass over the tiles shuffles at most roughly
    `copies_per_pass` copies of the table, which bounds disk usage without affecting the result.
    """

    permutation_length: int = 8
    min_shared: int = 2
    pivots_per_root: float = 4.0
    max_pivots: int = 16_384
    block_rows: int = 2048
    copies_per_pass: float = 2.0
    seed: int = 0
    recall: float = 0.99


class _Pivots(NamedTuple):
    """The pivots and permutation length for one embedding dimension."""

    directions: np.ndarray
    length: int


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Cluster near-duplicate `vectors` (`vec_id`, `embedding`) into connected components.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for every input row. Two rows are linked if the index
    retrieves the pair, their cosine similarity is at least `threshold`, and they match on the `within` column, if
    given. `n_links` counts a row's direct links, `component_id` is the smallest id in its component, and the row with
    that id is `kept`.

    A row has no links if its `within` value is null, or its vector is null, empty, zero or has a null or non-finite
    element. Only vectors of the same dimension are compared. Duplicate rows link to each other and are all returned.
    A row with a null id can link but is never kept. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 1 <= index.min_shared <= index.permutation_length:
        raise ConfigError(
            "the threshold must be above 0 and at most 1, and the shared pivots fit the permutation"
        )
    if not 0 < index.recall <= 1:
        raise ConfigError(
            f"the recall must be above 0 and at most 1, not {index.recall}"
        )
    group_key = col(within) if within else lit(0)
    vector = col("embedding")
    is_valid = (
        group_key.isNotNull()
        & is_finite(vector)
        & ((array_max(vector) != 0) | (array_min(vector) != 0))
    )
    digest = struct(
        xxhash64(group_key, vector).alias("high"),
        xxhash64(lit(1), vector, group_key).alias("low"),
    )
    blocking_key = xxhash64(group_key, size(vector)).alias("space")
    hashed_df = vectors.select(
        col("vec_id").cast("long"),
        vector,
        blocking_key,
        when(is_valid, digest).alias("digest"),
    )

    distinct_df = _index_distinct_vectors(
        hashed_df.filter(col("digest").isNotNull()), threshold, index
    )
    links_df = _link_within_posting_lists(distinct_df, threshold, index)

    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = connected_components(
        links_df.select(col("node").alias("a"), col("root").alias("b"))
    )
    nodes_df = (
        distinct_df.join(degrees_df, "node", "left")
        .join(components_df, "node", "left")
        .select(
            "digest",
            "first_id",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    nodes_df = stage(nodes_df, "vector-groups")
    labelled_df = lookup_join(
        nodes_df,
        nodes_df.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    assignments_df = lookup_join(
        hashed_df.select("vec_id", "digest"), labelled_df, ["digest"], "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return assignments_df.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors in double precision. Max-abs scaling first avoids overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _group_by_dimension(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    """Group rows by embedding dimension and yield each group with its unit vectors."""
    for indices in group_indices_by_key(
        pc.list_value_length(table["embedding"]).to_numpy()
    ):
        group = table.take(indices)
        yield group, _unit_vectors(to_matrix(group["embedding"]))


def _fit_pivots(
    df: DataFrame, threshold: float, index: PivotIndex
) -> dict[int, _Pivots]:
    """Fit pivots per dimension on a bounded sample of distinct vectors, calibrating on held-out vectors if any."""
    num_distinct = df.agg(approx_count_distinct("digest.high")).first()[0]
    sample_size = min(
        index.max_pivots, math.ceil(index.pivots_per_root * math.sqrt(num_distinct))
    )
    sample_key = pmod(
        xxhash64(lit(index.seed), "digest.high"), lit(max(num_distinct, 1))
    )
    sampled_df = df.filter(
        sample_key < 2 * (sample_size + _CALIBRATION_PAIRS)
    ).dropDuplicates(["digest"])
    sample = (
        sampled_df.orderBy(sample_key, "digest")
        .limit(sample_size + _CALIBRATION_PAIRS)
        .select("embedding")
        .toArrow()
    )
    held_out = {
        unit_vectors.shape[1]: unit_vectors
        for _, unit_vectors in _group_by_dimension(sample[sample_size:])
    }
    pivots_by_dimension = {}
    for _, unit_vectors in _group_by_dimension(sample[:sample_size]):
        dimension = unit_vectors.shape[1]
        pivots = _filter_by_spacing(unit_vectors, threshold)
        length = _calibrate_permutation_length(
            held_out.get(dimension, unit_vectors), pivots, threshold, index
        )
        pivots_by_dimension[dimension] = _Pivots(pivots, length)
    return pivots_by_dimension


def _filter_by_spacing(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop unit vectors that are within the minimum pivot spacing of an earlier one."""
    max_similarity = math.cos(PIVOT_SPACING * math.acos(threshold))
    selected = unit_vectors[:0]
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        batch = unit_vectors[start : start + _ROWS_PER_BATCH]
        batch = batch[~(batch @ selected.T >= max_similarity).any(axis=1)]
        selected = np.concatenate(
            (
                selected,
                batch[~np.tril(batch @ batch.T >= max_similarity, -1).any(axis=1)],
            )
        )
    return selected.astype(np.float32)


def _calibrate_permutation_length(
    unit_vectors: np.ndarray, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> int:
    """Return the permutation length that reaches the target recall on synthetic pairs at the threshold.

    Each vector is paired with a copy rotated in a random direction, and with one rotated along the difference of two
    pivots: if the data spans few dimensions, a random rotation barely changes the pivot order. The larger of the two
    required lengths is used.
    """
    if len(pivots) <= index.permutation_length or pivots.shape[1] == 1:
        return len(pivots)
    rng = np.random.default_rng(abs(index.seed))
    originals = np.resize(unit_vectors, (_CALIBRATION_PAIRS, unit_vectors.shape[1]))
    noise = _unit_vectors(rng.normal(size=originals.shape))
    pivot_pairs = pivots[rng.integers(len(pivots), size=(2, _CALIBRATION_PAIRS))]
    length = index.permutation_length
    # Add a little noise so that a zero difference can still be normalised.
    for perturbation in (noise, pivot_pairs[0] - pivot_pairs[1] + 1e-6 * noise):
        perturbation = _unit_vectors(
            perturbation
            - (perturbation * originals).sum(axis=1, keepdims=True) * originals
        )
        rotated = threshold * originals + math.sqrt(1 - threshold**2) * perturbation
        min_lengths = _min_overlap_lengths(originals, rotated, pivots, index.min_shared)
        length = max(
            length, int(np.quantile(min_lengths, index.recall, method="higher"))
        )
    return length


def _min_overlap_lengths(
    left: np.ndarray, right: np.ndarray, pivots: np.ndarray, min_shared: int
) -> np.ndarray:
    """Return the shortest permutation length at which each pair of unit vectors shares `min_shared` pivots."""
    min_lengths, length = np.zeros(len(left), np.int64), 16 * min_shared
    while len(unresolved := np.flatnonzero(min_lengths == 0)):
        for i, left_perm, right_perm in zip(
            unresolved,
            *(
                _pivot_permutations(side[unresolved], pivots, length)
                for side in (left, right)
            ),
        ):
            shared, left_ranks, right_ranks = np.intersect1d(
                left_perm, right_perm, assume_unique=True, return_indices=True
            )
            if len(shared) >= min_shared:
                min_lengths[i] = (
                    np.sort(np.maximum(left_ranks, right_ranks))[min_shared - 1] + 1
                )
        length *= 2
    return min_lengths


def _pivot_permutations(
    unit_vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of up to `length` nearest pivots for each unit vector, nearest first."""
    length, chunks = min(length, len(pivots)), []
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        distances = -(
            unit_vectors[start : start + _ROWS_PER_BATCH].astype(np.float32) @ pivots.T
        )
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        chunks.append(
            np.take_along_axis(
                nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
            )
        )
    return np.concatenate(chunks).astype(np.int32)


def _index_distinct_vectors(
    df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Deduplicate the vectors and stage them with `node`, `copies`, `first_id` and `permutation` columns."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(
        _fit_pivots(df, threshold, index)
    )

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, unit_vectors in _group_by_dimension(batch):
                # Vectors whose dimension is missing from the sample fall back to a single posting list.
                pivots = broadcast_pivots.value.get(
                    unit_vectors.shape[1], _Pivots(unit_vectors[:1], 1)
                )
                permutations = _pivot_permutations(
                    unit_vectors, pivots.directions, pivots.length
                )
                lengths = np.full(len(group), permutations.shape[1])
                yield group.append_column(
                    "permutation", to_list_array(permutations.ravel(), lengths)
                )

    distinct_df = df.groupBy("digest", "space").agg(
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    indexed_df = distinct_df.mapInArrow(
        add_permutations, f"{distinct_df.schema.toDDL()}, permutation array<int>"
    )
    return stage(
        indexed_df.withColumn("node", monotonically_increasing_id()),
        "described-vectors",
    )


def _link_within_posting_lists(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return each linked vector's `node`, linked row count (`links`) and union-find `root`, per list and tile."""

    def link_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, list_ids = columns(tile, "node", "copies", "list")
        link_counts = np.zeros(len(tile), np.int64)
        union_find = UnionFind(len(tile))
        for indices in (
            indices for indices in group_indices_by_key(list_ids) if len(indices) > 1
        ):
            for left, right in _find_similar_pairs(
                tile.take(indices), key[1] != key[2], threshold, index.min_shared
            ):
                left, right = indices[left], indices[right]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                union_find.link(left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[union_find.roots]}
        ).filter(link_counts > 0)

    num_vectors, num_postings = distinct_df.agg(
        count("*"), zeroifnull(F.sum(size("permutation")))
    ).first()
    postings_df = distinct_df.withColumn("pivot", explode("permutation")).select(
        "node",
        "copies",
        "embedding",
        "permutation",
        "pivot",
        xxhash64("space", "pivot").alias("list"),
    )
    sharding = Sharding(postings_df, col("list"), num_postings, index.block_rows)
    rows_per_pass = max(
        index.copies_per_pass * num_vectors, _MIN_BLOCKS_PER_PASS * index.block_rows
    )
    num_passes = max(1, math.ceil(sharding.most_tile_rows() / rows_per_pass))
    tiles_df = sharding.in_tiles(postings_df, ["node"])
    assigned_pass = pmod(xxhash64(*TILE), lit(num_passes))

    def compute_pass_links(pass_id: int) -> DataFrame:
        return (
            tiles_df.filter(assigned_pass == pass_id)
            .groupBy(*TILE)
            .applyInArrow(link_tile, "node long, links long, root long")
        )

    return stage_in_passes(map(compute_pass_links, range(num_passes)), "vector-links")


def _find_similar_pairs(
    postings: pa.Table, across_blocks: bool, threshold: float, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the similar pairs assigned to this posting list. Rows must be sorted by `node`."""
    blocks, pivot = columns(postings, "block", "pivot")
    permutations = to_matrix(postings["permutation"])
    unit_vectors = _unit_vectors(to_matrix(postings["embedding"]))
    num_rows, length = permutations.shape
    is_earlier_pivot = (
        np.arange(length) < np.argmax(permutations == pivot[0], axis=1)[:, None]
    )
    # Build a local inverted index: a boolean membership matrix with one row per pivot present.
    unique_pivots, pivot_indices = np.unique(permutations, return_inverse=True)
    membership = np.zeros((len(unique_pivots), num_rows), bool)
    membership[pivot_indices, np.arange(num_rows)[:, None]] = True
    # Use smaller batches for long permutations to limit the size of the overlap array.
    batch_size = min(_ROWS_PER_BATCH, math.ceil(32 * _ROWS_PER_BATCH / length))
    for rows in group_indices_by_key(blocks):
        target_rows = (
            np.flatnonzero(blocks != blocks[rows[0]]) if across_blocks else rows
        )
        target_membership = membership.take(target_rows, axis=1)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            target_slice = slice(np.searchsorted(target_rows, batch_rows[0]), None)
            overlap = target_membership[pivot_indices[batch_rows], target_slice]
            candidates = overlap.sum(axis=1, dtype=np.uint16) >= min(min_shared, length)
            candidates &= ~(overlap & is_earlier_pivot[batch_rows, :, None]).any(
                axis=1
            ) & (batch_rows[:, None] < target_rows[target_slice])
            left_mask = candidates.any(axis=1)
            right_mask = candidates.any(axis=0)
            left = batch_rows[left_mask]
            right = target_rows[target_slice][right_mask]
            is_similar = candidates[left_mask].compress(right_mask, axis=1) & (
                unit_vectors[left] @ unit_vectors[right].T >= threshold
            )
            left_indices, right_indices = np.nonzero(is_similar)
            yield left[left_indices], right[right_indices]
