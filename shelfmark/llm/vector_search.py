"""Exact top-k inner product search over a vector-approximation file (VA-file).

Based on Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search
methods in high-dimensional spaces" (1998). The VA-file stores each vector with its grid cell, quantized to one
byte per component. A search scans the cells for lower bounds on the distance (the negated inner product). It then
reads exact vectors in lower-bound order, until the next bound exceeds the kth smallest distance found.

Query blocks are cogrouped with VA-file blocks, so each task uses bounded memory and returns only k rows per query.
The VA-file is replicated for each query block, so query blocks run in sequential passes: only one copy of a large
file is shuffled at a time.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shelfmark.errors import ConfigError
from shelfmark.llm.arrays import columns, to_list_array, to_matrix, offsets
from shelfmark.llm.staging import stage, stage_in_passes
from shelfmark.llm.vectors import is_finite

QUANTIZATION_LEVELS = 256

_QUERIES_PER_BATCH = 128


def build_approximation_file(vectors: DataFrame) -> DataFrame:
    """Stage every searchable row of `vectors` (`vec_id`, `embedding`) together with its quantized approximation.

    Each vector is quantized on its own grid, from its minimum component (`origin`) to its maximum in
    `QUANTIZATION_LEVELS` steps of size `step`, so that an outlier does not reduce the precision of other vectors.
    """
    searchable = _filter_searchable(vectors)

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes = pc.list_value_length(batch["embedding"]).to_numpy()
            values = batch["embedding"].flatten().to_numpy().astype(np.float64)
            starts = offsets(sizes)[:-1]
            origin = np.minimum.reduceat(values, starts)
            step = (np.maximum.reduceat(values, starts) - origin) / QUANTIZATION_LEVELS
            cells = (values - np.repeat(origin, sizes)) / np.repeat(
                np.where(step > 0, step, 1), sizes
            )
            cells = (
                np.minimum(cells, QUANTIZATION_LEVELS - 1).astype(np.int16)
                - QUANTIZATION_LEVELS // 2
            ).astype(np.int8)
            quantization_cols = {
                "origin": origin,
                "step": step,
                "cells": to_list_array(cells, sizes),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names} | quantization_cols
            )

    schema = (
        f"{searchable.schema.toDDL()}, origin double, step double, cells array<tinyint>"
    )
    return stage(searchable.mapInArrow(quantize, schema), "approximation-file")


def top_k_search(
    queries: DataFrame,
    approximation_file: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 16_384,
    query_block_rows: int = 8192,
    pass_tiles: int = 1024,
) -> DataFrame:
    """Return the top `k` inner products for each query (`vec_id`, `embedding`): `query_id`, `rank`, `vec_id`, `score`.

    Ranks start at 1, ties go to the smaller id, and a query with fewer than `k` candidates returns them all. Scores
    are exact longs if both inputs have integer vectors. `exclude_self` excludes rows with the query's own id.
    Each pass processes as many query blocks as fit in `pass_tiles` tiles (query block x file block), but at least one.

    Rows of either input are skipped if their id is null, or their vector is null, empty, has a null or non-finite
    component, or has a squared norm too large for the score type. Only vectors of the same dimension are compared.
    Duplicate rows are separate candidates and separate queries. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ConfigError(f"k must be positive, not {k}")
    valid_queries = stage(_filter_searchable(queries), "queries")
    use_integer_scores = _is_integral(valid_queries) and _is_integral(
        approximation_file
    )
    num_query_blocks = max(1, math.ceil(valid_queries.count() / query_block_rows))
    num_file_blocks = max(1, math.ceil(approximation_file.count() / block_rows))

    def search_tile(query_block: pa.Table, file_block: pa.Table) -> pa.Table:
        return _search_block(
            query_block,
            file_block,
            k,
            exclude_self,
            np.int64 if use_integer_scores else np.float64,
        )

    blocked_queries = _assign_blocks(valid_queries, "query_block", num_query_blocks)
    blocked_file = _assign_blocks(approximation_file, "file_block", num_file_blocks)
    schema = f"row_no long, query_id long, vec_id long, score {'long' if use_integer_scores else 'double'}"
    rank = row_number().over(
        Window.partitionBy("row_no").orderBy(desc("score"), "vec_id")
    )

    def run_pass(block_ids: Sequence[int]) -> DataFrame:
        pass_queries = blocked_queries.filter(
            col("query_block").between(block_ids[0], block_ids[-1])
        )
        tiles = _group_by_tile(
            pass_queries, "file_block", range(num_file_blocks)
        ).cogroup(_group_by_tile(blocked_file, "query_block", block_ids))
        candidates = tiles.applyInArrow(search_tile, schema)
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    query_block_batches = batched(
        range(num_query_blocks), max(1, pass_tiles // num_file_blocks)
    )
    return stage_in_passes(map(run_pass, query_block_batches), "nearest-vectors")


def distance_lower_bounds(
    queries: np.ndarray, origin: np.ndarray, step: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Compute a lower bound on the exact distance for each pair of query and quantized vector.

    The bound is the distance to the cell center, minus half a step in every dimension. Cells are multiplied in single
    precision, so the bound is loosened by more than the worst-case rounding error.
    """
    l1_norms = np.abs(queries).sum(axis=1, keepdims=True)
    weights = queries / np.where(l1_norms > 0, l1_norms, 1)
    rounding_margin = (
        QUANTIZATION_LEVELS * (cells.shape[1] + 2) * np.finfo(np.float32).eps
    )
    quantized_bounds = weights.astype(np.float32) @ cells.T + np.float32(
        0.5 + rounding_margin
    )
    center = origin + step * (QUANTIZATION_LEVELS / 2 + 0.5)
    return -l1_norms * (
        quantized_bounds * step
        + weights.sum(axis=1, keepdims=True) * center
        + 1e-9 * np.abs(center)
    )


def nearest_in_bound_order(
    query: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top-k row indices (lowest index on ties), their scores, and the number of exact vectors read.

    Rows with an infinite bound are never read.
    """
    rows = np.zeros(0, np.int64)
    scores = np.zeros(0, query.dtype)
    candidates = np.flatnonzero(bounds < np.inf)
    num_read = 0
    while len(candidates):
        batch_size = min(max(2 * k, num_read), len(candidates))
        by_bound = candidates[np.argpartition(bounds[candidates], batch_size - 1)]
        batch = by_bound[:batch_size]
        candidates = by_bound[batch_size:]
        num_read = num_read + batch_size
        rows = np.concatenate((rows, batch))
        scores = np.concatenate((scores, vectors[batch] @ query))
        top_k = np.lexsort((rows, -scores))[:k]
        rows, scores = rows[top_k], scores[top_k]
        candidates = candidates[bounds[candidates] <= -scores[-1]]
    return rows, scores, num_read


def _assign_blocks(vectors: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
    block_id = pmod(xxhash64("row_no"), lit(num_blocks)).cast("int")
    return vectors.withColumns({block_col: block_id, "dimension": size("embedding")})


def _group_by_tile(
    blocked_df: DataFrame, other_block_col: str, other_block_ids: Sequence[int]
) -> GroupedData:
    """Replicate rows to each of the other input's `other_block_ids`, which must be consecutive, and group by tile."""
    replicated = blocked_df.withColumn(
        other_block_col,
        explode(sequence(lit(other_block_ids[0]), lit(other_block_ids[-1]))),
    )
    return replicated.groupBy("dimension", "query_block", "file_block")


def _search_block(
    queries: pa.Table, block: pa.Table, k: int, exclude_self: bool, score_type: type
) -> pa.Table:
    empty = np.zeros(0, np.int64)
    results = [(empty, empty, empty.astype(score_type))]
    if len(queries) and len(block):
        block = block.sort_by("vec_id")
        ids, origin, step = columns(block, "vec_id", "origin", "step")
        vectors = to_matrix(block["embedding"])
        cells = to_matrix(block["cells"]).astype(np.float32)
        (query_ids,), query_vectors = columns(queries, "vec_id"), to_matrix(
            queries["embedding"]
        ).astype(score_type)
        self_match_start, self_match_end = (
            np.searchsorted(ids, query_ids, side) for side in ("left", "right")
        )
        for batch_start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
            query_batch = query_vectors[
                batch_start : batch_start + _QUERIES_PER_BATCH
            ].astype(np.float64)
            for query_index, bounds in enumerate(
                distance_lower_bounds(query_batch, origin, step, cells), batch_start
            ):
                if exclude_self:
                    bounds[
                        self_match_start[query_index] : self_match_end[query_index]
                    ] = np.inf
                rows, scores, _ = nearest_in_bound_order(
                    query_vectors[query_index], bounds, vectors, k
                )
                results.append((np.full(len(rows), query_index), ids[rows], scores))
    query_indices, vec_ids, scores = map(np.concatenate, zip(*results))
    row_nos, query_ids = columns(queries, "row_no", "vec_id")
    return pa.table(
        {
            "row_no": row_nos[query_indices],
            "query_id": query_ids[query_indices],
            "vec_id": vec_ids,
            "score": scores,
        }
    )


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _filter_searchable(vectors: DataFrame) -> DataFrame:
    """Keep the searchable rows and add a unique `row_no`, which is only stable once the rows are materialized."""

    def add_square(acc: Column, component: Column) -> Column:
        return acc + component.cast("double") * component

    fits_score_type = aggregate("embedding", lit(0.0), add_square) < (
        9.2e18 if _is_integral(vectors) else 1e300
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite(col("embedding")) & fits_score_type
    )
    return valid_vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        monotonically_increasing_id().alias("row_no"),
    )
