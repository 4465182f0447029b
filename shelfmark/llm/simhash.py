"""SimHash near-duplicate detection, using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions.
The index has a posting list for each (position, byte). A pair's match count is the number of lists that contain both
fingerprints; the Hamming distance is only computed for pairs whose match count is at least 8 - d.

A full posting list holds 1/256 of the corpus, too much for pairwise comparison. But a near-duplicate pair differs in
at most d // 2 bytes of one half of the fingerprint, so the index is partitioned by the other bytes of that half
(three, for d = 3). Those bytes count as matches up front, and tasks count the remaining matches from the posting
lists of their partition. No pair within distance d is missed.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from shelfmark.errors import ConfigError
from shelfmark.llm.arrays import columns, group_indices_by_key, concat_ranges
from shelfmark.llm.rows import ROW_KEY, with_row_keys, to_utf8_bytes
from shelfmark.llm.sharding import Sharding
from shelfmark.llm.staging import sized, stage
from shelfmark.operators.graph import UnionFind, connected_components
from shelfmark.operators.joins import lookup_join

FINGERPRINT_BYTES = 8
HASH_SEED = 42

# Limits on the shingles and posting collisions that a task holds in memory at a time.
_SHINGLES_PER_BATCH = 2**16 - 1
_COLLISIONS_PER_BATCH = 2**19


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle, and a blank text returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // FINGERPRINT_BYTES
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for every row of `docs` (`doc_id`, `text`).

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Texts are never truncated. Null and blank texts have fingerprint zero and are linked as usual.
    Duplicate rows are preserved. Rows with a null id are linked too; a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input gives an empty result.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, block_rows)
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprint_hex = lower(lpad(F.hex("node"), 16, "0"))
    return lookup_join(clustered, component_ids, ["component"]).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 4096,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group, the one with the smallest id, with all its columns.

    Null ids sort last, and ties on id are broken by row hash.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, block_rows)
    canonical_keys = (
        clustered.groupBy("component")
        .agg(F.min(struct(*ROW_KEY)).alias("first"))
        .select("first.*")
    )
    return (
        with_row_keys(docs)
        .dropDuplicates(ROW_KEY)
        .join(canonical_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    Fingerprints are read from the long column `node` and deduplicated before indexing. Each task holds at most about
    two blocks, and returns a spanning forest instead of all matching pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ConfigError(
            f"a byte index finds distances from 0 to {FINGERPRINT_BYTES - 1}, not {max_distance}"
        )
    distinct_fingerprints = stage(
        fingerprints.select("node").distinct(), "different-fingerprints"
    )
    masks = _partition_masks(max_distance)
    postings = distinct_fingerprints.withColumn(
        "mask", explode(array(*(lit(mask).cast("long") for mask in masks)))
    )
    partition_hash = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    sharding = Sharding(
        postings, partition_hash, distinct_fingerprints.count() * len(masks), block_rows
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes, tile_masks = columns(tile, "node", "mask")
        forest = UnionFind(len(nodes))
        for left, right, match_counts in _count_shared_bytes(nodes, tile_masks):
            is_candidate = match_counts >= FINGERPRINT_BYTES - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_near_duplicate = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            forest.link(left[is_near_duplicate], right[is_near_duplicate])
        is_non_root = nodes != nodes[forest.roots]
        return pa.table(
            {"a": nodes[is_non_root], "b": nodes[forest.roots[is_non_root]]}
        )

    tiles = sharding.in_tiles(postings, ["node"]).drop("block")
    return tiles.groupBy("shard", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _partition_masks(max_distance: int) -> list[int]:
    """Return byte masks such that every pair within `max_distance` is equal under at least one mask."""
    half = FINGERPRINT_BYTES // 2
    position_sets = (
        positions
        for start in (0, half)
        for positions in combinations(
            range(start, start + half), half - max_distance // 2
        )
    )
    return [
        int.from_bytes(
            bytes(255 * (i in positions) for i in range(FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        for positions in position_sets
    ]


def _count_shared_bytes(
    nodes: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that share a posting list in their partition, with their number of matching bytes."""
    num_rows = len(nodes)
    partition_ids = (
        np.unique(masks, return_inverse=True)[1] * num_rows
        + np.unique(nodes & masks, return_inverse=True)[1]
    )
    is_indexed = masks.view(np.uint8).reshape(num_rows, FINGERPRINT_BYTES) == 0
    if is_indexed[0].sum() == FINGERPRINT_BYTES - 1:
        # A single-byte partition is itself a posting list, and may be the only one that a near-duplicate pair shares.
        is_indexed[:] = True
    posting_rows, positions = np.nonzero(is_indexed)
    list_keys = (
        partition_ids[posting_rows] * FINGERPRINT_BYTES + positions
    ) * 256 + nodes.view(np.uint8).reshape(num_rows, FINGERPRINT_BYTES)[is_indexed]
    order = np.argsort(list_keys, kind="stable")
    sorted_rows = posting_rows[order]
    # For each row and byte position, find the range of later entries in the same posting list.
    starts = np.argsort(order).reshape(num_rows, -1) + 1
    counts = (
        np.searchsorted(list_keys[order], list_keys, side="right").reshape(num_rows, -1)
        - starts
    )
    collision_counts = counts.sum(axis=1)
    for rows in group_indices_by_key(
        np.cumsum(collision_counts) // _COLLISIONS_PER_BATCH
    ):
        candidates = sorted_rows[
            concat_ranges(starts[rows].ravel(), counts[rows].ravel())
        ]
        pairs, match_counts = np.unique(
            np.repeat(rows, collision_counts[rows]) * num_rows + candidates,
            return_counts=True,
        )
        yield *np.divmod(
            pairs, num_rows
        ), match_counts + FINGERPRINT_BYTES - starts.shape[1]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each row's id, row key, fingerprint (`node`), and the fingerprint that identifies its `component`."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = with_row_keys(docs).select(
        "row.doc_id",
        *ROW_KEY,
        compute_fingerprints(to_utf8_bytes("row.text")).alias("node"),
    )
    fingerprints = stage(fingerprints, "fingerprints")
    components = connected_components(
        fingerprint_links(fingerprints, max_distance, block_rows)
    )
    return lookup_join(fingerprints, sized(components), ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
