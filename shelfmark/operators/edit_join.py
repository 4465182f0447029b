"""Exact similarity join on edit distance.

If two texts are within k edits and one is split into k + 1 segments, at least one segment appears unchanged
in the other, near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts are therefore
bucketed by segment and compared only within a bucket. With that segment removed, the remainders are also within
k edits, so a bucket skewed by a common phrase is split by segmenting the remainders in the same way.

A bucket is split only if that halves its pair count. Otherwise its texts are genuinely similar, and it is joined
in tiles. Two texts may share several buckets, but are emitted as a candidate pair only in the first one.
An edit removes at most one character and adds at most one, so a character sketch of each text prunes most
pairs in a bucket, with no false negatives, before the texts are compared.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.sketches import min_symmetric_difference, parity_sketch
from shelfmark.operators import blocking
from shelfmark.operators.blocking import (
    BUCKET,
    JoinSides,
    in_tiles,
    join_within_buckets,
)
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.sources.scratch import materialise, stage_table

_SIZE_COLUMNS = ["left_rows", "right_rows"]
_TILE_COLUMNS = ["left_tile", "right_tile"]
_EARLIER_BUCKET_COLUMNS = ["left_earlier", "right_earlier"]
_SKETCH_COLUMNS = ["left_sketch", "right_sketch"]


def edit_distance(left: Column | str, right: Column | str, max_edits: int) -> Column:
    """Return the Levenshtein distance between two texts, or -1 if it exceeds `max_edits`."""
    return levenshtein(left, right, max_edits)


def _extract_segment(
    remainder_col: str, length: Column, shift: Column, max_edits: int
) -> tuple[dict[str, Column], Column]:
    """Return the bucket and remainder after removing `segment` of a text of `length`, plus an in-bounds condition."""
    start, end = (
        floor((col("segment") + offset) * length / (max_edits + 1)).cast("int") + shift
        for offset in (0, 1)
    )
    columns = {
        "bucket": xxhash64(
            "bucket", length, "segment", substr(remainder_col, start + 1, end - start)
        ),
        remainder_col: concat(
            F.left(remainder_col, start), substr(remainder_col, end + 1)
        ),
    }
    return columns, (start >= 0) & (end <= F.length(remainder_col))


def _split_buckets(left: DataFrame, right: DataFrame, max_edits: int) -> JoinSides:
    segment = col("segment")
    shift = col("shift")
    length_diff = col("surplus")
    segments = explode(lit(list(range(max_edits + 1))))

    index_cols, _ = _extract_segment(
        "right_rest", F.length("right_rest"), lit(0), max_edits
    )
    right = (
        right.withColumn("segment", segments).withColumns(index_cols).drop("segment")
    )

    # It is sufficient to probe for segment i with at most i edits before it and the remaining edits after it.
    probe_cols, in_bounds = _extract_segment(
        "left_rest", F.length("left_rest") - length_diff, shift, max_edits
    )
    left = (
        left.withColumn("segment", segments)
        .withColumn("shift", explode(sequence(-segment, segment)))
        .filter((F.abs(length_diff - shift) <= max_edits - segment) & in_bounds)
        .withColumns(probe_cols)
        .drop("segment", "shift")
    )
    return left, right


def _bucket_sizes(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
    keys = [*BUCKET, *extra_keys]
    members = left.select(*keys, lit(True).alias("on_left")).union(
        right.select(*keys, lit(False))
    )
    sizes = count_if("on_left").alias("left_rows"), count_if(~col("on_left")).alias(
        "right_rows"
    )
    return members.groupBy(*keys).agg(*sizes)


def _assign_final_buckets(
    left: DataFrame, right: DataFrame, max_edits: int
) -> JoinSides:
    """Assign each side's rows to their final buckets, with the sizes of the buckets that need tiling."""
    final_sides = []
    pair_count = col("left_rows") * col("right_rows").cast("double")
    while True:
        sides = _split_buckets(left, right, max_edits)
        skewed = materialise(
            _bucket_sizes(*sides).filter(pair_count > blocking.TILE**2)
        )
        if not (skewed_count := skewed.count()):
            final_sides.append(
                [
                    side.withColumns(dict.fromkeys(_SIZE_COLUMNS, lit(1)))
                    for side in sides
                ]
            )
            break
        skewed_lookup = broadcast_if_small(skewed, skewed_count)
        skewed_sides = (
            side.join(skewed_lookup, BUCKET, "left_semi").withColumn(
                "parent", col("bucket")
            )
            for side in sides
        )
        split_counts = (
            _bucket_sizes(*_split_buckets(*skewed_sides, max_edits), "parent")
            .groupBy("block", "parent")
            .agg(F.sum(pair_count))
        )
        bucket_stats = skewed.join(
            split_counts.toDF(*BUCKET, "pairs_left"), BUCKET, "left"
        )
        split_decisions = materialise(
            bucket_stats.select(
                *skewed.columns,
                (2 * zeroifnull("pairs_left") < pair_count).alias("pays"),
            )
        )
        flagged_sides = [
            side.join(broadcast_if_small(split_decisions, skewed_count), BUCKET, "left")
            for side in sides
        ]
        final_sides.append(
            [
                side.filter("pays IS NOT TRUE").drop("pays").fillna(1, _SIZE_COLUMNS)
                for side in flagged_sides
            ]
        )
        if split_decisions.filter("pays").isEmpty():
            break
        left, right = (
            stage_table(side.filter("pays").drop("pays", *_SIZE_COLUMNS), "crowd")
            for side in flagged_sides
        )
    return tuple(reduce(DataFrame.unionByName, side) for side in zip(*final_sides))


def _with_earlier_buckets(df: DataFrame, side: str, *text_keys: str) -> DataFrame:
    """Return one row per text and bucket, with the text's lower bucket ids for deduplicating pairs."""
    buckets = sort_array(collect_set(struct("bucket", *_SIZE_COLUMNS))).alias("buckets")
    exploded = (
        df.groupBy("block", *text_keys)
        .agg(buckets)
        .select("*", posexplode("buckets").alias("place", "one"))
    )
    earlier_buckets = F.slice("buckets.bucket", 1, col("place")).alias(
        f"{side}_earlier"
    )
    return exploded.select("block", f"{side}_row.*", "one.*", earlier_buckets)


def edit_candidates(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Generate the candidate pairs for `edit_distance_join` to verify, each exactly once."""

    def prepare_side(texts: DataFrame, side: str) -> DataFrame:
        sketch = parity_sketch(split("text", ""), F.ascii).alias(f"{side}_sketch")
        row = struct(
            col("text").alias(f"{side}_text"),
            sketch,
            *texts.drop("block", "text").columns,
        )
        bucket = lit(0).cast("bigint").alias("bucket")
        return texts.select(
            "block", bucket, row.alias(f"{side}_row"), col("text").alias(f"{side}_rest")
        )

    probes = prepare_side(left, "left").withColumn(
        "surplus", explode(lit(list(range(-max_edits, max_edits + 1))))
    )
    probes = probes.filter(F.length("left_rest") >= col("surplus"))
    left, right = _assign_final_buckets(probes, prepare_side(right, "right"), max_edits)
    left = in_tiles(
        _with_earlier_buckets(left, "left", "left_row", "surplus"), "left", "right"
    )
    right = in_tiles(
        _with_earlier_buckets(right, "right", "right_row"), "right", "left"
    )
    # Tiles are small in bytes but expensive to compute, so Spark must not coalesce partitions by size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = join_within_buckets(
        *(
            side.repartition(num_partitions, *BUCKET, *_TILE_COLUMNS)
            for side in (left, right)
        ),
        *_TILE_COLUMNS,
    )
    may_match = min_symmetric_difference(*_SKETCH_COLUMNS) <= 2 * max_edits
    return candidates.filter(
        may_match & ~arrays_overlap(*_EARLIER_BUCKET_COLUMNS)
    ).drop("bucket", *_TILE_COLUMNS, *_EARLIER_BUCKET_COLUMNS, *_SKETCH_COLUMNS)


def _common_affix_length(
    affix_fn: Callable[[str, Column], Column], max_length: Column
) -> Column:
    """Return a lower bound on the common prefix or suffix length, for an `affix_fn` of `F.left` or `F.right`."""

    def extend(length: Column, step: Column) -> Column:
        new_length = length + step
        is_match = (new_length <= max_length) & (
            affix_fn("left_text", new_length) == affix_fn("right_text", new_length)
        )
        return when(is_match, new_length).otherwise(length)

    return aggregate(lit([256, 128, 64, 32, 16, 8, 4]), lit(0), extend)


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs within a block at most `max_edits` apart: `block`, `left_text`, `right_text`, `distance`.

    Each side must have distinct rows of `block` and `text`, and is read more than once. Other columns pass
    through, so callers can aggregate pairs in the task that produces them without shuffling the pairs.
    """
    # Strip the common prefix and suffix: they do not affect the distance, whose cost is quadratic in the length.
    min_length = least(F.length("left_text"), F.length("right_text"))
    pairs = edit_candidates(left, right, max_edits).withColumn(
        "head", _common_affix_length(F.left, min_length)
    )
    pairs = pairs.withColumn(
        "ends", col("head") + _common_affix_length(F.right, min_length - col("head"))
    )
    trimmed_texts = (
        substr(text_col, col("head") + 1, F.length(text_col) - col("ends"))
        for text_col in ("left_text", "right_text")
    )
    scored = with_columns_no_inline(
        pairs, {"distance": edit_distance(*trimmed_texts, max_edits)}
    )
    return scored.filter(col("distance") >= 0).drop("head", "ends")
