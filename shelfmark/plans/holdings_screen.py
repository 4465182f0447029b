"""Build compact, shareable Bloom filters of each library's titles, and screen entries against them.

Each is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: a title's hash
selects one 64-bit block and sets a few bits in it. It stores no title text and uses two bytes per title.
It is built by an ordinary aggregation and probed by a join, so it never has to fit in one machine's memory.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    floor,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfmark.matching.exact import has_title
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.parquet import read_parquet, save_parquet
from shelfmark.sources.scratch import materialise
from shelfmark.sources.tables import cross_join_lookup

# With 4 titles per block and 6 bits per title, the false positive rate is about 0.4%.
TITLES_PER_BLOCK = 4
BITS_PER_TITLE = 6

_SIZES_SCHEMA = "library string, block_count bigint"
_BLOCKS_SCHEMA = "library string, block bigint, bits bigint"


def _block_index() -> Column:
    return pmod("title_hash", "block_count").alias("block")


def _bit_mask() -> Column:
    # Each bit position in the block comes from a different six-bit slice of a second hash.
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright(xxhash64(title_hash), {6 * index}) & 63))")
        for index in range(BITS_PER_TITLE)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)


def save_title_bloom_filters(records: DataFrame, folder: str) -> None:
    """Write one Bloom filter of cleaned titles per library to a new folder, each sized for its title count."""
    title_hash = when(has_title(), xxhash64("clean_title")).alias("title_hash")
    titles = materialise(records.select("library", title_hash).distinct())
    block_count = (floor(count("title_hash") / TITLES_PER_BLOCK) + 1).alias(
        "block_count"
    )
    sizes = save_parquet(titles.groupBy("library").agg(block_count), f"{folder}/sizes")
    titles_with_sizes = lookup_join(titles.dropna(), sizes, ["library"])
    blocks = titles_with_sizes.groupBy("library", _block_index()).agg(
        bit_or(_bit_mask()).alias("bits")
    )
    save_parquet(blocks, f"{folder}/blocks", ["library"])


def screen_entries(entries: DataFrame, folder: str) -> DataFrame:
    """Probe each library's filter for every entry with a title. `maybe_held` has no false negatives."""
    spark = entries.sparkSession
    sizes = read_parquet(spark, f"{folder}/sizes", StructType.fromDDL(_SIZES_SCHEMA))
    blocks = read_parquet(
        spark, f"{folder}/blocks", StructType.fromDDL(_BLOCKS_SCHEMA), ["library"]
    )
    hashed = entries.filter(has_title()).select(
        "entry_id", xxhash64("clean_title").alias("title_hash")
    )
    probes = cross_join_lookup(hashed, sizes).select(
        "entry_id", "library", _block_index(), _bit_mask().alias("wanted")
    )
    all_bits_set = zeroifnull("bits").bitwiseAND(col("wanted")) == col("wanted")
    joined = lookup_join(probes, blocks, ["library", "block"], "left")
    return joined.select("entry_id", "library", all_bits_set.alias("maybe_held"))
