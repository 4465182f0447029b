"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

The packing plan is built from the length histogram alone (Krell et al., "Efficient sequence packing without
cross-contamination", 2021), so its size depends on the sequence length rather than the corpus size. Each piece is then
assigned a sequence and offset from its length and its rank among pieces of that length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    floor,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfmark.errors import ConfigError
from shelfmark.llm.staging import stage
from shelfmark.llm.tokenizing import TOKEN_ID_DTYPE
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.operators.ordering import number_rows
from shelfmark.schema import quoted

_PLACEMENT_COLUMNS = (
    "place_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences, each holding `used` tokens arranged as `runs` of (length, copies)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> "Pattern":
        """Return the pattern for `num_packs` of these packs after appending one piece of `length` to each."""
        last_length, copies = self.runs[-1]
        runs = (
            (*self.runs[:-1], (length, copies + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, num_packs)


def plan_patterns(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest packs they fit in, opening new packs when none has capacity."""
    patterns: list[Pattern] = []
    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            assigned = min(unassigned, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            unassigned -= assigned
        # Only a new pack has capacity, so fill it with this length before opening the next.
        full_packs, remainder = divmod(unassigned, max_length // length)
        for copies, num_packs in ((max_length // length, full_packs), (remainder, 1)):
            if copies and num_packs:
                heapq.heappush(
                    patterns, Pattern(length * copies, ((length, copies),), num_packs)
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `doc_id`, `start` and a `length` from 1 to `max_length`.

    Sequences are numbered from 0, and their pieces are contiguous. Pieces of equal length are assigned in hash order,
    so the result is deterministic. Duplicate rows and rows with a null ID are all packed. Existing `sequence_id` and
    `offset` columns are replaced; other columns are preserved. Empty input yields no rows, and an out-of-range length
    raises `ConfigError`.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ConfigError(
            f"{histogram[None]} pieces have no length between 1 and {max_length}"
        )
    placements = list(_iter_placements(plan_patterns(histogram, max_length)))

    # Split the n pieces of each length into sqrt(n) blocks to keep both the blocks and their summary small.
    counts = broadcast(
        spark.createDataFrame(
            _to_int64_table(list(histogram.items()), ("length", "pieces"))
        )
    )
    rows = pieces.select(
        struct("*").alias("row"), "length", xxhash64("doc_id", "start").alias("draw")
    )
    block = pmod("draw", ceil(sqrt("pieces")))
    ranked = number_rows(
        rows.join(counts, "length"),
        ["length"],
        ["draw", *_tie_breakers(pieces)],
        "rank",
        block,
    )

    plan = broadcast_if_small(
        spark.createDataFrame(_to_int64_table(placements, _PLACEMENT_COLUMNS)),
        len(placements),
    )
    run_rank = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("place_length"))
        & (run_rank >= 0)
        & (col("rank") < col("end_rank"))
    )
    return ranked.join(plan, join_condition).select(
        "row.*",
        (col("first_sequence") + floor(run_rank / col("copies"))).alias("sequence_id"),
        (col("first_offset") + run_rank % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces' `ids` into one row per sequence: `sequence_id`, `input_ids`, `doc_ids` and `lengths`.

    A sequence is padded to `max_length` unless its length is a power of two, which is already a valid batch shape.
    """

    @arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        def pad(parts: list[bytes]) -> np.ndarray:
            ids = np.frombuffer(b"".join(parts), TOKEN_ID_DTYPE).astype(np.int32)
            return (
                ids
                if len(ids).bit_count() == 1
                else np.pad(ids, (0, max_length - len(ids)), constant_values=pad_id)
            )

        return pa.array(
            [pad(parts.as_py()) for parts in sequences], pa.list_(pa.int32())
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            pad_sequences("pieces.ids").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _tie_breakers(pieces: DataFrame) -> list[str]:
    """Return the integer, string and binary columns that break ties between pieces with equal `doc_id` and `start`."""
    sortable_cols = (
        name
        for name, dtype in pieces.dtypes
        if dtype in ("bigint", "int", "string", "binary")
    )
    return [f"row.{quoted(name)}" for name in sortable_cols]


def _iter_placements(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a placement for each run of each pattern: its range of piece ranks and its first sequence and offset."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * pattern.packs
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += length * copies
        first_sequence += pattern.packs


def _to_int64_table(rows: list[tuple[int, ...]], names: tuple[str, ...]) -> pa.Table:
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=list(names)
    )
