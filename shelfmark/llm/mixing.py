"""Mix sources to target weights by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its slots each
source fills. A source's slots are numbered across all shards and mapped to its blocks by a per-epoch pseudorandom
permutation; the resulting block index is the join key. Only positions are shuffled until the text is requested.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.errors import ConfigError
from shelfmark.llm.arrays import concat_ranges, splitmix64
from shelfmark.llm.rows import ROW_KEY, WORD_PATTERN, with_row_keys, with_text
from shelfmark.llm.staging import stage

# Weights by source, or a function from all source names (sorted by code point, null last) to their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Sources and their weights are job parameters, so a source column with higher cardinality is rejected.
MAX_SOURCES = 100_000

_FEISTEL_ROUNDS = 6
_POSITION_COLUMNS = ["source_no", "first_word"]


@dataclass(frozen=True)
class Mix:
    """A sampled data mixture, readable as usage statistics, documents or blocks.

    `sources` lists each `source` with its `source_size` and `target` in words. `spans` has one row per document span
    in an output block: the block's `shard` and `slot`, the `epoch` it was sampled in, the span's `offset` within the
    block, and its `doc_id`, `start` and `length` in words.
    """

    sources: DataFrame
    spans: DataFrame
    _layout: DataFrame
    _rows: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.

        `taken` is the number of words sampled, including repeats.
        """
        sampled_counts = self.spans.groupBy(*ROW_KEY, *_POSITION_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        rows = self._layout.join(
            sampled_counts, [*ROW_KEY, *_POSITION_COLUMNS], "left"
        ).fillna({"taken": 0})
        enriched = rows.join(broadcast(self.sources), "source_no")
        return enriched.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input columns, with one row for each epoch in which a document is sampled.

        A fully sampled document keeps its original text. Otherwise its text is the sampled words, joined by spaces.
        """
        doc_spans = self.spans.groupBy(
            *ROW_KEY, *_POSITION_COLUMNS, "size", "epoch"
        ).agg(
            F.sum("length").alias("taken"),
            sort_array(collect_list(struct("start", "length"))).alias("spans"),
        )
        is_complete = col("taken") == col("size")
        # Explode to materialize the words as a column, so the text is not split again for every span.
        words = explode(
            array(
                when(~is_complete, regexp_extract_all("row.text", lit(WORD_PATTERN), 0))
            )
        )
        rows = (
            self._rows.dropDuplicates(ROW_KEY)
            .join(doc_spans, ROW_KEY)
            .withColumn("words", words)
        )
        parts = transform(
            "spans", lambda span: F.slice("words", span["start"] + 1, span["length"])
        )
        return with_text(
            rows,
            when(is_complete, col("row.text")).otherwise(
                array_join(flatten(parts), " ")
            ),
        )

    def blocks(self) -> DataFrame:
        """Return one row per block: `shard` and `slot` (the training order), `source`, `doc_ids` and `text`."""
        span_struct = struct("shard", "slot", "offset", "start", "length")
        doc_spans = self.spans.groupBy(*ROW_KEY, *_POSITION_COLUMNS).agg(
            collect_list(span_struct).alias("spans")
        )
        words = explode(array(regexp_extract_all("row.text", lit(WORD_PATTERN), 0)))
        rows = (
            self._rows.dropDuplicates(ROW_KEY)
            .join(doc_spans, ROW_KEY)
            .withColumn("words", words)
        )

        def add_span_text(span):
            return span.withField(
                "text",
                array_join(F.slice("words", span["start"] + 1, span["length"]), " "),
            )

        parts = rows.select(
            "row.doc_id", "row.source", inline(transform("spans", add_span_text))
        )
        sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "text")))
        return (
            parts.groupBy("shard", "slot", "source")
            .agg(sorted_parts.alias("parts"))
            .withColumns(
                {"doc_ids": col("parts.doc_id"), "text": array_join("parts.text", " ")}
            )
            .drop("parts")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample `total_share` times the word count of `docs` (`doc_id`, `text`, `source`), split across sources by weight.

    No word is sampled more than `max_epochs` times; a source's shortfall is redistributed to the others by weight.
    Each source meets its target to the nearest word: only its last block and its last sample may be partial. The
    result is deterministic for the given rows and seed, regardless of row order or partitioning.

    A null source is treated as a separate source, and a source with no weight is not sampled. Null and blank texts
    have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and rows with a null ID are
    treated as ordinary documents. Other columns pass through `Mix.documents`, and empty input yields an empty mix.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or total_share < 0:
        raise ConfigError(
            "epochs, block size and shard size must be positive, and the total share not negative"
        )
    spark = docs.sparkSession
    rows = with_row_keys(docs)
    size = zeroifnull(regexp_count("row.text", lit(WORD_PATTERN))).cast("long")
    source = col("row.source").cast("string")
    doc_sizes = stage(
        rows.select("row.doc_id", *ROW_KEY, source.alias("source"), size.alias("size")),
        "document-sizes",
    )

    names, source_sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(
        source_weights,
        [max_epochs * n for n in source_sizes],
        total_share * sum(source_sizes),
    )
    source_data = {
        "source_no": range(len(names)),
        "source": names,
        "source_size": source_sizes,
        "target": targets,
    }
    schema = pa.schema(
        zip(source_data, (pa.int64(), pa.string(), pa.int64(), pa.float64()))
    )
    sources = spark.createDataFrame(pa.table(source_data, schema=schema))

    source_lookup = broadcast(sources.select("source_no", col("source").alias("name")))
    indexed_docs = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    ).drop("source", "name")
    layout = stage(
        _assign_word_offsets(indexed_docs, math.isqrt(doc_sizes.count()) + 1, seed),
        "source-layout",
    )
    samples = _sample_blocks(
        spark, source_sizes, targets, block_words, shard_blocks, seed
    )
    return Mix(
        sources, _build_sampled_spans(layout, samples, block_words), layout, rows
    )


def capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> list[float]:
    """Allocate `total` by weight, redistributing any excess over a cap until every target is within its cap."""
    if len(weights) != len(caps) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ConfigError("every source needs one finite weight that is not negative")
    targets = [0.0] * len(caps)
    remaining_weight = math.fsum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        allocation = total * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(caps[source], allocation))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def shard_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of slots each source fills in all preceding shards, and in `shard` itself.

    The shard range is bisected repeatedly, with a multinomial sample of the range's counts for its left half. Any
    task can therefore compute any shard in a few steps, and the counts over all shards sum exactly to the quotas.
    """
    preceding_counts = np.zeros_like(quotas)
    counts = quotas
    low = 0
    high = math.ceil(quotas.sum() / shard_blocks)
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = np.zeros_like(quotas)
        while unfilled := (mid - low) * shard_blocks - left_counts.sum():
            remaining = counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
        if shard < mid:
            counts, high = left_counts, mid
        else:
            preceding_counts = preceding_counts + left_counts
            counts = counts - left_counts
            low = mid
    return preceding_counts, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network with cycle walking. Out-of-range indices are returned unchanged.
    """
    result = indices.astype(np.uint64)
    half_bits = np.ceil(np.log2(np.maximum(sizes, 4)) / 2).astype(np.uint64)
    pending = np.flatnonzero(indices < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + np.uint64(round_idx)) ^ right)
                & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    rows = (
        doc_sizes.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ConfigError(f"a mix takes at most {MAX_SOURCES} sources")
    return [name for name, _ in rows], [word_count for _, word_count in rows]


def _assign_word_offsets(
    doc_sizes: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Add `first_word`, the document's word offset within its source, with documents in pseudorandom order.

    Running sums are computed within hash buckets and then over the bucket totals, never over a whole source.
    """
    keys = ["source_no", "stretch"]
    bucketed = doc_sizes.withColumn("draw", xxhash64(lit(seed), *ROW_KEY)).withColumn(
        "stretch", pmod("draw", num_buckets)
    )

    def sum_preceding_sizes(partition_cols: list[str], *order_cols: str):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    bucket_totals = bucketed.groupBy(*keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding_sizes(["source_no"], "stretch").alias("base")
    )
    doc_offsets = bucketed.withColumn(
        "within", sum_preceding_sizes(keys, "draw", *ROW_KEY)
    ).join(bucket_offsets, keys)
    return doc_offsets.select(
        *doc_sizes.columns, (col("base") + col("within")).alias("first_word")
    )


def _sample_blocks(
    spark: SparkSession,
    source_sizes: list[int],
    targets: list[float],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Sample a source `block` for every slot of every shard, with `take` as the maximum number of words to read."""
    sizes = np.array(source_sizes, np.int64)
    target_words = np.rint(targets).astype(np.int64)
    block_counts = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
    quotas = full_epochs * block_counts - (-remainder // block_words)

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            preceding_counts, counts = shard_counts(quotas, shard, shard_blocks, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            epoch, step = np.divmod(
                concat_ranges(preceding_counts, counts), block_counts[source]
            )
            keys = splitmix64(
                splitmix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(seed)
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": np.random.default_rng([seed, shard]).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "epoch": epoch,
                    # Only full blocks are permuted, so a source's partial block comes last in each epoch.
                    "block": permute(step, sizes[source] // block_words, keys),
                    "take": np.minimum(
                        block_words,
                        target_words[source]
                        - epoch * sizes[source]
                        - step * block_words,
                    ),
                }
            )

    shards = spark.range(math.ceil(quotas.sum() / shard_blocks))
    samples = shards.mapInArrow(
        sample_shards,
        "shard long, slot long, source_no long, epoch long, block long, take long",
    )
    # Materialize the samples; otherwise Spark estimates one row per shard and would broadcast them.
    return stage(samples, "block-draws")


def _build_sampled_spans(
    layout: DataFrame, samples: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("first_word")
    doc_end = col("first_word") + col("size")
    overlapping_blocks = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    blocks = layout.filter(col("size") > 0).withColumn(
        "block", explode(overlapping_blocks)
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_cols = {
        "offset": span_start - block_start,
        "start": span_start - doc_start,
        "length": least(doc_end, block_start + col("take")) - span_start,
    }
    return (
        blocks.join(samples, ["source_no", "block"])
        .withColumns(span_cols)
        .filter(col("length") > 0)
        .drop("take")
    )
