"""Deduplicate lines across a corpus using an exact set-similarity join.

1. Compute corpus-wide word frequencies to order each line's words from rarest to most common.
2. Reduce exact duplicates to their first occurrence, so even a very frequent line enters the join only once.
3. Index lines by their rarest words, and apply the length, positional and sketch filters to each posting list.
4. Verify only the best candidate for each line first, since one match is enough to mark it as a duplicate. This
   resolves large clusters of near-duplicates with one comparison per line.
5. Search exhaustively for unmatched lines whose candidate failed or whose posting list spans multiple blocks.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.errors import ConfigError
from shelfmark.llm.arrays import columns
from shelfmark.llm.line_index import (
    NUM_COUNTERS,
    PostingLists,
    bundle_postings,
    chunks,
    counter_indices,
    quantize_counts,
    hash_words,
    compute_line_signatures,
    unbundle_postings,
)
from shelfmark.llm.rows import has_words, with_row_keys, to_utf8_bytes, with_text
from shelfmark.llm.sharding import Sharding
from shelfmark.llm.staging import sized, stage
from shelfmark.operators.joins import lookup_join

# Lines are keyed by document and slot. A slot packs the line number (high 32 bits) and a partial row hash (low 32).
_LINE_KEY = ["doc", "slot"]
_EARLIER_LINE_KEY = ["earlier_doc", "earlier_slot"]
_POSTING_COLUMNS = ["token", "position", *_LINE_KEY, "size", "sketch"]
_POSTING_DDL = "token int, position int, doc long, slot long, size int, sketch binary"

# Number of postings a task searches at a time, and number of Arrow batches combined into each set of bundles.
BLOCK_ROWS = 2**18
_EXHAUSTIVE_BLOCK_ROWS = 2**15
_BATCHES_PER_BUNDLE = 4

_COUNTER_SLICES = 512


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines` and 0-based `removed_lines` for each row of `docs`.

    Text is split on line feeds. A line is removed if its ASCII-lowercased word set has a Jaccard similarity of at
    least `threshold` with any earlier line, retained or not, in the same document or one with a smaller id.

    Lines without words are always kept, and lines are never truncated for comparison. Null text stays null and has
    no lines. Rows with a null id sort last. Identical rows are treated as one document and each receives its result.
    Lines from distinct rows that share an id are ordered by line number, then by row hash. Other columns are
    ignored. Empty input produces an empty result.
    """
    flagged = _flag_duplicate_lines(docs, threshold, block_rows)
    return flagged.select(
        "row.doc_id", _remaining_text().alias("text"), "n_lines", "removed_lines"
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Deduplicate as in `dedup_lines`, preserving all columns and dropping documents that lose all their words."""
    flagged = _flag_duplicate_lines(docs, threshold, block_rows)
    had_words = coalesce(has_words(col("row.text")), lit(False))
    return with_text(
        flagged.filter(col("novel_lines").isNotNull() | ~had_words), _remaining_text()
    )


def _flag_duplicate_lines(
    docs: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    if not 0.01 <= threshold <= 1:
        raise ConfigError(
            f"the similarity threshold must lie between 0.01 and 1, not {threshold}"
        )
    rows = with_row_keys(docs).withColumn("variant", _low_32_bits("variant"))
    distinct_lines = stage(
        _first_occurrences(_explode_lines(rows), _word_frequencies(docs), threshold),
        "different-lines",
    )
    near_duplicates = sized(
        _find_near_duplicate_lines(rows, distinct_lines, threshold, block_rows)
    )
    retained = distinct_lines.select(*_LINE_KEY).join(
        near_duplicates, _LINE_KEY, "left_anti"
    )
    retained_by_row = retained.groupBy(
        "doc", _low_32_bits("slot").alias("variant")
    ).agg(collect_list(shiftright("slot", 32).cast("int")).alias("novel_lines"))
    duplicate_or_blank = array_except(_line_numbers(), coalesce("novel_lines", array()))
    return (
        rows.join(retained_by_row, ["doc", "variant"], "left")
        .withColumn("lines", coalesce(split("row.text", "\n"), array()))
        .withColumn("n_lines", size("lines"))
        .withColumn(
            "removed_lines",
            F.filter(duplicate_or_blank, lambda idx: has_words(get("lines", idx))),
        )
    )


def _line_numbers() -> Column:
    return sequence(lit(0), col("n_lines") - 1)


def _remaining_text() -> Column:
    retained_indices = array_except(_line_numbers(), "removed_lines")
    deduped_text = array_join(
        transform(retained_indices, lambda idx: get("lines", idx)), "\n"
    )
    return when(size("removed_lines") > 0, deduped_text).otherwise(col("row.text"))


def _low_32_bits(column: str) -> Column:
    return col(column).bitwiseAND(2**32 - 1)


def _explode_lines(rows: DataFrame) -> DataFrame:
    """Return the key and bytes of each line that contains at least one word."""
    lines = rows.select(
        "doc", "variant", posexplode(split("row.text", "\n")).alias("number", "line")
    )
    slot = shiftleft(col("number").cast("long"), 32) + col("variant")
    return lines.filter(has_words(col("line"))).select(
        "doc", slot.alias("slot"), col("line").cast("binary")
    )


def _word_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute corpus-wide word frequencies, quantized to one byte per hash bucket. The result is always 2 MB."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in batches:
            for chunk in chunks(batch):
                np.add.at(
                    counts, counter_indices(hash_words(chunk["line"].to_pylist())[0]), 1
                )
        if counts.any():
            slices = [part.tobytes() for part in np.split(counts, _COUNTER_SLICES)]
            yield pa.record_batch(
                {"slice": np.arange(_COUNTER_SLICES), "counts": slices}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    counts.as_buffer(), np.int64
                )
        if totals:
            levels = [quantize_counts(counts).tobytes() for counts in totals.values()]
            yield pa.record_batch({"slice": list(totals), "levels": levels})

    partial_counts = docs.select(to_utf8_bytes("text").alias("line")).mapInArrow(
        count_words, "slice long, counts binary"
    )
    frequencies = partial_counts.repartition("slice").mapInArrow(
        merge_counts, "slice long, levels binary"
    )
    slices = stage(frequencies, "word-frequencies").collect()
    return np.frombuffer(b"".join(levels for _, levels in sorted(slices)), np.uint8)


def _first_occurrences(
    lines: DataFrame, frequencies: np.ndarray, threshold: float
) -> DataFrame:
    """Return the key, `size`, `prefix` and `sketch` of the first occurrence of each distinct line."""
    frequencies_bc = lines.sparkSession.sparkContext.broadcast(frequencies)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                texts = chunk["line"].to_pylist()
                keys = {
                    "digest": list(map(xxhash.xxh3_128_digest, texts)),
                    "doc": chunk["doc"],
                    "slot": chunk["slot"],
                }
                yield pa.record_batch(
                    keys
                    | compute_line_signatures(texts, frequencies_bc.value, threshold)
                )

    signatures = lines.mapInArrow(
        compute_signatures,
        "digest binary, doc long, slot long, size int, prefix array<int>, sketch binary",
    )
    first = F.min(struct(*_LINE_KEY, "size", "prefix", "sketch"))
    return signatures.groupBy("digest").agg(first.alias("first")).select("first.*")


def _find_near_duplicate_lines(
    rows: DataFrame, lines: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the keys of the distinct `lines` that are near-duplicates of an earlier line."""
    postings = lines.select(
        "*", posexplode("prefix").alias("position", "token")
    ).select(*_POSTING_COLUMNS)
    num_postings = (
        lines.agg(F.sum(floor(col("size") * (1 - threshold)) + 1)).first()[0] or 0
    )
    sharding = Sharding(postings, col("token"), num_postings, block_rows)
    candidates = stage(
        _find_initial_candidates(lines, sharding, threshold), "line-leads"
    )
    best = (
        candidates.dropna()
        .groupBy(*_LINE_KEY)
        .agg(F.min(struct("distance", *_EARLIER_LINE_KEY)).alias("best"))
    )
    matched = _verify_candidates(
        rows,
        best.select(*_LINE_KEY, "best.earlier_doc", "best.earlier_slot"),
        threshold,
    )

    unresolved = stage(
        candidates.join(sized(matched), _LINE_KEY, "left_anti").select(
            *_POSTING_COLUMNS
        ),
        "doubtful-postings",
    )
    if unresolved.isEmpty():
        return matched
    posting_lists = stage(
        postings.join(sized(unresolved.select("token")), "token", "left_semi"),
        "doubtful-lists",
    )
    # These posting lists are scanned in full, so partition them into smaller blocks.
    all_candidates = _find_all_candidates(
        unresolved, posting_lists, threshold, min(block_rows, _EXHAUSTIVE_BLOCK_ROWS)
    )
    return matched.union(_verify_candidates(rows, all_candidates, threshold))


def _find_initial_candidates(
    lines: DataFrame, sharding: Sharding, threshold: float
) -> DataFrame:
    """Return postings that may match, each with one candidate, or null if a partial list search found none."""
    num_shards = sharding.count

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_BUNDLE):
            yield bundle_postings(pa.concat_batches(batch_group), num_shards)

    def search(block: pa.Table) -> pa.Table:
        index = PostingLists(unbundle_postings(block), threshold)
        all_indices = np.arange(len(index.postings))
        later, earlier, distance = index.earlier_candidates(
            all_indices, stop_at_first=True
        )
        match_idx = np.full(len(all_indices), -1)
        distances = np.zeros(len(all_indices), np.int32)
        match_idx[later], distances[later] = earlier, distance
        pending = all_indices if block["blocks"][0].as_py() > 1 else later
        match_keys = index.postings.select(_LINE_KEY).take(
            pa.array(match_idx[pending], mask=match_idx[pending] < 0)
        )
        values = [
            *index.postings.take(pending).columns,
            *match_keys.columns,
            distances[pending],
        ]
        return pa.table(
            values, names=[*_POSTING_COLUMNS, *_EARLIER_LINE_KEY, "distance"]
        )

    bundles = lines.mapInArrow(
        bundle_batches,
        "token int, doc long, slot long, postings binary, sketches binary",
    )
    schema = f"{_POSTING_DDL}, earlier_doc long, earlier_slot long, distance int"
    return (
        sharding.in_own_block(bundles, _LINE_KEY)
        .groupBy("shard", "block")
        .applyInArrow(search, schema)
    )


def _find_all_candidates(
    probes: DataFrame, postings: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Pair each probe with every earlier line in its posting list that passes the filters."""

    def search(block: pa.Table) -> pa.Table:
        index = PostingLists(block, threshold)
        (is_probe,) = columns(index.postings, "probing")
        later, earlier, _ = index.earlier_candidates(
            np.flatnonzero(is_probe), stop_at_first=False
        )
        keys = index.postings.select(_LINE_KEY)
        is_build_side = ~is_probe[earlier]
        values = [
            *keys.take(later[is_build_side]).columns,
            *keys.take(earlier[is_build_side]).columns,
        ]
        return pa.table(values, names=[*_LINE_KEY, *_EARLIER_LINE_KEY])

    sharding = Sharding(postings, col("token"), postings.count(), block_rows)
    # Salt each shard's probes into block-sized groups (`turn`), and pair each group with every block of the shard.
    probe_side = sharding.in_every_block(probes)
    salt_counts = (
        probe_side.filter(col("block") == 0)
        .groupBy("shard")
        .agg(ceil(count("*") / block_rows).alias("turns"))
    )
    salt_counts = sized(stage(salt_counts, "probe-turns"))
    probe_side = probe_side.join(salt_counts, "shard").withColumn(
        "turn", pmod(xxhash64(*_LINE_KEY), "turns")
    )
    build_side = sharding.in_own_block(postings, _LINE_KEY).join(salt_counts, "shard")
    build_side = build_side.withColumn(
        "turn", explode(sequence(lit(0).cast("long"), col("turns") - 1))
    )
    group_key = ["shard", "block", "turn"]
    combined = probe_side.withColumn("probing", lit(True)).unionByName(
        build_side.withColumn("probing", lit(False))
    )
    schema = "doc long, slot long, earlier_doc long, earlier_slot long"
    return (
        combined.select(*group_key, *_POSTING_COLUMNS, "probing")
        .groupBy(*group_key)
        .applyInArrow(search, schema)
        .distinct()
    )


def _verify_candidates(
    rows: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return the later line's key for each pair whose exact Jaccard similarity meets the threshold."""

    @arrow_udf("double")
    def jaccard_udf(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        word_sets = (
            (set(line.as_py().lower().split()) for line in side)
            for side in (lines, earlier_lines)
        )
        return pa.array(
            [len(left & right) / len(left | right) for left, right in zip(*word_sets)],
            pa.float64(),
        )

    pairs = stage(pairs, "line-pairs")
    line_keys = sized(pairs.select(*_LINE_KEY).union(pairs.select(*_EARLIER_LINE_KEY)))
    texts = _explode_lines(rows.join(line_keys, "doc", "left_semi")).join(
        line_keys, _LINE_KEY, "left_semi"
    )
    texts = stage(texts.distinct(), "candidate-lines")
    joined = lookup_join(
        lookup_join(pairs, texts, _LINE_KEY),
        texts.toDF(*_EARLIER_LINE_KEY, "earlier_line"),
        _EARLIER_LINE_KEY,
    )
    return stage(
        joined.filter(jaccard_udf("line", "earlier_line") >= threshold).select(
            *_LINE_KEY
        ),
        "matched-lines",
    )
