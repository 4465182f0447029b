"""Distribute the posting lists of an inverted index across tasks in groups of bounded size.

Posting lists are hash-partitioned into shards, so that many short lists share one Python UDF call. A skewed shard,
where a very long list pushes it over one block of postings, is split into blocks by the hash of each posting's key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark.llm.staging import sized, stage

TILE = ["shard", "low", "high"]


class Sharding:
    """Shards `total` postings and detects skewed shards. A posting list's shard is its `list_hash` modulo `count`."""

    def __init__(
        self, postings: DataFrame, list_hash: Column, total: int, block_rows: int
    ):
        # Target half a block per shard, so that random variation alone does not cause a split.
        self.count = max(1, math.ceil(2 * total / block_rows))
        self._total, self._block_rows = total, block_rows
        self._shard = pmod(list_hash, lit(self.count))
        num_blocks = ceil(count("*") / block_rows).alias("blocks")
        shard_sizes = postings.groupBy(self._shard.alias("shard")).agg(num_blocks)
        self._crowded = sized(
            stage(shard_sizes.filter(col("blocks") > 1), "crowded-shards")
        )

    def in_own_block(self, postings: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add `shard`, its number of `blocks`, and the posting's `block`, assigned by hashing `key_cols`."""
        return self._with_shard(postings).withColumn(
            "block", pmod(xxhash64(*key_cols), col("blocks"))
        )

    def in_every_block(self, probes: DataFrame) -> DataFrame:
        """Add the same columns as `in_own_block`, but replicate each row to every block of its shard."""
        return self._with_shard(probes).withColumn("block", _explode_block_ids())

    def in_tiles(self, postings: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Replicate postings so that any two in a shard share a tile: `shard` plus their blocks, `low` and `high`."""
        replicated = self.in_own_block(postings, key_cols).withColumn(
            "other", _explode_block_ids()
        )
        tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
        return replicated.withColumns(tile_cols).drop("blocks", "other")

    def most_tile_rows(self) -> int:
        """Return an upper bound on the number of rows that `in_tiles` produces for all postings."""
        replicated_blocks = (
            self._crowded.agg(F.sum(col("blocks") * (col("blocks") - 1))).first()[0]
            or 0
        )
        return self._total + replicated_blocks * self._block_rows

    def _with_shard(self, postings: DataFrame) -> DataFrame:
        return (
            postings.withColumn("shard", self._shard)
            .join(self._crowded, "shard", "left")
            .fillna({"blocks": 1})
        )


def _explode_block_ids() -> Column:
    return explode(sequence(lit(0).cast("long"), col("blocks") - 1))
