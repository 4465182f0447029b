"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

# Maximum row count for broadcasting a narrow table (a few short columns).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `row_count` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table with many rows per key to an aggregated lookup table with few rows per key.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle and nothing downstream relies on the join's partitioning. A plain
    join to an aggregate on the same keys meets neither condition. Adding the keys' hash as a join key,
    then dropping it, guarantees both. A small lookup table is still broadcast once Spark knows its size.
    """
    key_hash = {"_key_hash": xxhash64(*keys)}
    joined = df.withColumns(key_hash).join(
        lookup.withColumns(key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")
