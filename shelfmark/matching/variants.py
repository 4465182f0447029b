"""Detect near-duplicate clean titles across all libraries and years.

MinHash LSH generates candidate pairs. Buckets hold only a title's id and a 128-bit sketch, in which each trigram
flips one bit. The Hamming distance between two sketches is at most the number of differing trigrams, so comparing
sketches prunes most pairs in a bucket without false negatives. The remaining pairs are verified on their trigrams.

Titles that share a boilerplate phrase can skew a bucket without being near-duplicates, so oversized buckets are
split by prefix filtering: any two similar titles share at least one of their rarest trigrams.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.operators.joins import broadcast_if_small, lookup_join
from shelfmark.operators.overlap_join import jaccard, word_frequencies, word_vectors
from shelfmark.sources.scratch import stage_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SIMILARITY = 0.8

# A pair of similarity s shares a band with probability 1 - (1 - s^8)^24: 98.8% at 0.8, but 0.2% at 0.3.
BANDS, HASHES_PER_BAND = 24, 8

# Buckets of up to this many titles are filtered together. Larger buckets are filtered one at a time.
MAX_BUCKET = 64

# Buckets with more titles than this are treated as skewed and split across tasks.
MAX_CROWD = 8192

_TASK_MEMBERS = 2_000_000
_SCREENED_AT_ONCE = 1 << 16
_TRIGRAMS = 27**3
_MEMBER = ["title_no", "size", "low_bits", "high_bits"]

# Tolerance added to bounds so that floating-point error cannot drop a pair at the threshold.
_SLACK = 1e-7


def _compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each title's distinct integer-encoded trigrams, its sketch and one hash per LSH band.

    Titles must contain only the letters a to z and spaces.
    """
    rng = np.random.default_rng(0)
    hash_tables = rng.integers(
        1 << 16, size=(BANDS * HASHES_PER_BAND, _TRIGRAMS), dtype=np.uint16
    )
    band_coeffs = rng.integers(1 << 44, size=(BANDS, HASHES_PER_BAND, 1))
    bit_masks = np.packbits(np.eye(128, dtype=bool), axis=1).view(np.int64)[
        rng.integers(128, size=_TRIGRAMS)
    ]
    for batch in filter(len, batches):
        row_indices = np.arange(len(batch))
        title_idx = np.repeat(row_indices, pc.binary_length(batch["text"]))
        char_codes = (
            np.frombuffer("".join(batch["text"].to_pylist()).encode(), np.uint8).astype(
                np.int64
            )
            % 32
        )
        gram_keys = (
            title_idx[2:] * _TRIGRAMS
            + (char_codes[:-2] * 27 + char_codes[1:-1]) * 27
            + char_codes[2:]
        )
        gram_keys = np.sort(gram_keys[title_idx[2:] == title_idx[:-2]])
        title_idx, grams = np.divmod(
            gram_keys[np.diff(gram_keys, prepend=-1) > 0], _TRIGRAMS
        )
        starts = np.searchsorted(title_idx, row_indices)
        min_hashes = np.array(
            [
                np.minimum.reduceat(hash_table[grams], starts)
                for hash_table in hash_tables
            ]
        )
        bands = (min_hashes.reshape(BANDS, HASHES_PER_BAND, -1) * band_coeffs).sum(
            axis=1
        )
        yield pa.record_batch(
            {
                "text": batch["text"],
                "grams": pa.ListArray.from_arrays(
                    np.append(starts, len(grams)), grams.astype(np.int16)
                ),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * BANDS, bands.T.ravel()
                ),
                "size": np.diff(starts, append=len(grams)),
                "low_bits": np.bitwise_xor.reduceat(bit_masks[grams, 0], starts),
                "high_bits": np.bitwise_xor.reduceat(bit_masks[grams, 1], starts),
            }
        )


def _filter_bucket_pairs(members: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield pairs that pass the sketch filter. `members` holds complete, sorted buckets, one column per title."""
    block, title_no, size, low, high = members
    low, high = low.view(np.uint64), high.view(np.uint64)
    tolerance = size * ((1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) + _SLACK)

    def filter_by_hamming_distance(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        mask = (
            np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(high[a] ^ high[b])
            <= tolerance[a] + tolerance[b]
        )
        a, b = title_no[a[mask]], title_no[b[mask]]
        return pa.record_batch(
            {"left_no": np.minimum(a, b), "right_no": np.maximum(a, b)}
        )

    _, starts, counts = np.unique(block, return_index=True, return_counts=True)
    ends = np.repeat(starts + counts, counts)
    is_large = counts > MAX_BUCKET
    indices = np.flatnonzero(np.repeat(~is_large, counts))
    offset = 1
    while len(indices := indices[indices + offset < ends[indices]]):
        yield filter_by_hamming_distance(indices, indices + offset)
        offset += 1
    for start, count in zip(starts[is_large], counts[is_large]):
        end = start + count
        step = max(1, _SCREENED_AT_ONCE // count)
        # Prefiltering on the low 64 bits, with the tolerance of the largest possible match, prunes most pairs.
        limits = np.minimum(tolerance[start:end] * (1 + 1 / MIN_SIMILARITY), 64).astype(
            np.uint8
        )
        for chunk_start in range(start, end, step):
            distances = np.bitwise_count(
                low[chunk_start:end][:step, None] ^ low[chunk_start:end]
            )
            a, b = np.divmod(
                np.flatnonzero(distances <= limits[chunk_start - start :][:step, None]),
                end - chunk_start,
            )
            yield filter_by_hamming_distance(
                chunk_start + a[a < b], chunk_start + b[a < b]
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by `block` into arrays so that no bucket spans two arrays."""
    buffer = np.empty((1 + len(_MEMBER), 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack((buffer, [column.to_numpy() for column in batch.columns]))
        complete_buckets, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_buckets
    yield buffer


def _filter_pairs_by_sketch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for members in _rebatch_by_bucket(batches):
        for pairs in filter(len, _filter_bucket_pairs(members)):
            buffer.append(pairs)
            if (row_count := row_count + len(pairs)) >= 10_000:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _split_skewed_buckets(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed buckets, and those of skewed buckets with their bucket's `count` (or None)."""
    skewed = stage_table(
        members.groupBy("block").count().filter(col("count") > MAX_CROWD), "crowded"
    )
    if not (skewed_count := skewed.count()):
        return members, None
    with_counts = lookup_join(
        members, broadcast_if_small(skewed, skewed_count), ["block"], "left"
    )
    return with_counts.filter(col("count").isNull()).drop("count"), with_counts.dropna(
        subset="count"
    )


def _rebucket_by_rare_trigrams(skewed: DataFrame, signed: DataFrame) -> DataFrame:
    """Assign each row to sub-buckets by its rarest trigrams, using one more than a similar title could lack."""
    titles = signed.join(
        skewed.select("title_no").distinct().hint("merge"), "title_no", "left_semi"
    )
    titles = stage_table(
        titles.select("title_no", col("grams").alias("words")), "crowd"
    )
    frequencies = broadcast(word_frequencies(titles, col("words")))
    max_missing = floor(F.size("words") * (1 - MIN_SIMILARITY + _SLACK)).cast("int")
    vectors = word_vectors(titles, frequencies, jaccard(MIN_SIMILARITY))
    prefixes = stage_table(
        vectors.select(
            "title_no", F.slice("words", 1, max_missing + 1).alias("rarest")
        ),
        "rarest",
    )
    exploded = skewed.join(prefixes.hint("merge"), "title_no").withColumn(
        "gram", explode("rarest")
    )
    return exploded.select(xxhash64("block", "gram").alias("block"), *_MEMBER)


def _tile_skewed_buckets(skewed: DataFrame) -> DataFrame:
    """Salt each skewed bucket and create a sub-bucket for every pair of distinct salt values."""
    num_salts = ceil(2 * col("count") / MAX_CROWD)
    salt = pmod(xxhash64("title_no"), num_salts)
    other_salt = col("other")
    replicated = skewed.withColumn(
        "other", explode(sequence(lit(0), num_salts - 1))
    ).filter(salt != other_salt)
    return replicated.select(
        xxhash64("block", least(salt, other_salt), greatest(salt, other_salt)).alias(
            "block"
        ),
        *_MEMBER,
    )


def _find_candidate_pairs(signed: DataFrame) -> DataFrame:
    """Return the distinct (`left_no`, `right_no`) title pairs that share a band and pass the sketch filter."""
    members, skewed = _split_skewed_buckets(
        signed.select(explode("bands").alias("block"), *_MEMBER)
    )
    if skewed is not None:
        rebucketed, still_skewed = _split_skewed_buckets(
            _rebucket_by_rare_trigrams(skewed, signed)
        )
        members = members.unionByName(
            rebucketed
            if still_skewed is None
            else rebucketed.unionByName(_tile_skewed_buckets(still_skewed))
        )
    shuffle_partitions = int(
        signed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, math.ceil(signed.count() * BANDS / _TASK_MEMBERS)
    )
    sorted_members = (
        members.select("block", *_MEMBER)
        .repartition(num_partitions, "block")
        .sortWithinPartitions("block")
    )
    return sorted_members.mapInArrow(
        _filter_pairs_by_sketch, "left_no bigint, right_no bigint"
    ).distinct()


def title_variants(records: DataFrame) -> DataFrame:
    """Return pairs of distinct clean titles whose character trigram Jaccard similarity is at least `MIN_SIMILARITY`.

    Every returned pair is verified and has its exact similarity. About 1% of pairs at the threshold are missed.
    """
    titles = (
        records.select(col("clean_title").alias("text"))
        .filter(length("text") >= 3)
        .distinct()
    )
    schema = "text string, grams array<smallint>, bands array<bigint>, size bigint, low_bits bigint, high_bits bigint"
    with_ids = titles.mapInArrow(_compute_signatures, schema).withColumn(
        "title_no", monotonically_increasing_id()
    )
    signatures = stage_table(with_ids, "signed")

    pairs = _find_candidate_pairs(signatures)
    for side in ("left", "right"):
        title_lookup = signatures.select("title_no", "text", "grams").toDF(
            f"{side}_no", f"{side}_text", f"{side}_grams"
        )
        # Size estimates ignore the pair count and array widths, so force a sort-merge join to prevent a broadcast.
        pairs = pairs.join(title_lookup.hint("merge"), f"{side}_no")
    overlap = F.size(array_intersect("left_grams", "right_grams"))
    scored = with_columns_no_inline(
        pairs,
        {
            "similarity": overlap
            / (F.size("left_grams") + F.size("right_grams") - overlap)
        },
    )
    text_cols = "left_text", "right_text"
    matches = scored.filter(col("similarity") >= MIN_SIMILARITY)
    return matches.select(
        least(*text_cols).alias("title_a"),
        greatest(*text_cols).alias("title_b"),
        "similarity",
    )
