"""Blocking joins that generate candidate pairs within buckets and handle bucket skew.

Both sides have `block`, `bucket`, and either `left_text` or `right_text`, and must share no other column
names. Left rows also have a `divisible` flag. Skew handling never drops a row or a matching pair.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark.operators.joins import broadcast_if_small
from shelfmark.sources.scratch import materialise, stage_table

JoinSides = tuple[DataFrame, DataFrame]
SplitFn = Callable[[DataFrame, DataFrame], JoinSides]
VerifyFn = Callable[[DataFrame], DataFrame]

BUCKET = ["block", "bucket"]

# A bucket is skewed if its row count exceeds this threshold on both sides.
CROWD = 128

# Target rows per side in each tile when a skewed bucket cannot be split and all its pairs must be compared.
TILE = 512


@dataclass(frozen=True)
class PartialJoinResult:
    """Verified `pairs` from non-skewed buckets, and any rows from unsplittable skewed buckets (`crowds`)."""

    pairs: DataFrame
    crowds: JoinSides | None


def find_skewed_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the skewed buckets, with `divide` set if most of a bucket's left rows are `divisible`."""
    members = left.select(*BUCKET, "divisible").unionByName(
        right.select(*BUCKET), allowMissingColumns=True
    )
    bucket_stats = members.groupBy(*BUCKET).agg(
        count("divisible").alias("left_rows"),
        count_if(col("divisible").isNull()).alias("right_rows"),
        (2 * count_if("divisible") > count("divisible")).alias("divide"),
    )
    return bucket_stats.filter(least("left_rows", "right_rows") > CROWD)


def join_within_buckets(
    left: DataFrame, right: DataFrame, *tile_cols: str
) -> DataFrame:
    """Join the two sides on the bucket key and any `tile_cols`. Skewed buckets must be tiled first."""
    # Size estimates ignore that each text was exploded into many buckets, so prevent a broadcast with a merge hint.
    return left.join(right.hint("merge"), [*BUCKET, *tile_cols])


def in_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt one side's rows and replicate them across the other side's tiles. Requires `left_rows` and `right_rows`."""
    salt = pmod(xxhash64(f"{side}_text"), ceil(col(f"{side}_rows") / TILE))
    other_salts = sequence(lit(0), ceil(col(f"{other_side}_rows") / TILE) - 1)
    tiled = df.withColumn(f"{side}_tile", salt).withColumn(
        f"{other_side}_tile", explode(other_salts)
    )
    return tiled.drop("left_rows", "right_rows")


def partial_blocking_join(
    left: DataFrame, right: DataFrame, split: SplitFn, verify: VerifyFn
) -> PartialJoinResult:
    """Join and `verify` non-skewed buckets, and repeatedly `split` skewed ones until no splittable ones remain.

    `split` must assign rows to finer buckets so that every true match still shares one. The result may
    contain duplicate pairs.
    """
    pair_dfs, remaining = [], []
    while True:
        skewed = materialise(find_skewed_buckets(left, right))
        skewed_count, splittable_count = skewed.agg(
            count("*"), count_if("divide")
        ).first()
        skewed = broadcast_if_small(skewed, skewed_count)
        non_skewed = (
            side.join(skewed, BUCKET, "left_anti") if skewed_count else side
            for side in (left, right)
        )
        pairs = verify(join_within_buckets(*non_skewed))
        if skewed_count > splittable_count:
            unsplittable = skewed.filter(~col("divide")).drop("divide")
            remaining.append(
                [side.join(unsplittable, BUCKET) for side in (left, right)]
            )
        if not splittable_count:
            skewed_sides = tuple(
                reduce(DataFrame.unionByName, side) for side in zip(*remaining)
            )
            return PartialJoinResult(
                reduce(DataFrame.union, pair_dfs, pairs), skewed_sides or None
            )
        pair_dfs.append(materialise(pairs))
        sides_to_split = (
            side.join(skewed.filter("divide"), BUCKET, "left_semi")
            for side in (left, right)
        )
        left, right = split(*(stage_table(side, "crowd") for side in sides_to_split))


def blocking_join(
    left: DataFrame, right: DataFrame, split: SplitFn, verify: VerifyFn
) -> DataFrame:
    """Return all distinct verified pairs. Buckets left by `partial_blocking_join` are tiled across the cluster."""
    partial_result = partial_blocking_join(left, right, split, verify)
    if not partial_result.crowds:
        return partial_result.pairs.distinct()
    left, right = partial_result.crowds
    tiled = join_within_buckets(
        in_tiles(left, "left", "right"),
        in_tiles(right, "right", "left"),
        "left_tile",
        "right_tile",
    )
    return partial_result.pairs.union(verify(tiled)).distinct()
