"""Exact similarity join on weighted word overlap.

Uses prefix filtering: with words in a global order, rarest first, two similar texts must share one of their first
few words (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). Texts are compared only
within the buckets of those words. A skewed bucket is split on the next word that its texts could share.
For unweighted measures, a sketch of each text's words prunes most pairs before their words are compared.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.sketches import min_symmetric_difference, parity_sketch
from shelfmark.operators.blocking import (
    JoinSides,
    PartialJoinResult,
    blocking_join,
    partial_blocking_join,
)
from shelfmark.operators.joins import lookup_join

# Tolerance applied to bounds so that floating-point error cannot drop a pair at the threshold.
_EPSILON = 1e-7

# Splitting replicates a text once per word that could be shared next. Beyond these limits, a skewed bucket
# contains genuinely similar texts, and splitting it further would only duplicate comparisons.
_MAX_SHARED_WORDS = 4
_MAX_BRANCHES = 12


@dataclass(frozen=True)
class SimilarityMeasure:
    """A similarity function of the shared weight and both texts' total weights, with a match threshold.

    To reach the threshold, the lower-weight text of a pair must share at least `lighter_share` of its weight,
    and the higher-weight text `heavier_share` of its own. `weight` is an expression over a word's `frequency`;
    if omitted, every word has weight 1.
    """

    score: Callable[[Column, Column, Column], Column]
    threshold: float
    lighter_share: float
    heavier_share: float
    weight: Column | None = None


def jaccard(threshold: float) -> SimilarityMeasure:
    """Build a Jaccard similarity measure: the number of shared words divided by the size of the union."""
    lighter_share = 2 * threshold / (1 + threshold)
    return SimilarityMeasure(
        lambda shared, a, b: shared / (a + b - shared),
        threshold,
        lighter_share,
        threshold,
    )


def cosine(threshold: float, term_weight: Column) -> SimilarityMeasure:
    """Build a cosine similarity measure over vectors of `term_weight`, an expression over each word's `frequency`."""
    return SimilarityMeasure(
        lambda shared, a, b: shared / sqrt(a * b),
        threshold,
        threshold,
        threshold**2,
        term_weight * term_weight,
    )


def word_frequencies(texts: DataFrame, words: Column) -> DataFrame:
    """Compute the document `frequency` of each `word`. `words` must hold each row's distinct words."""
    return (
        texts.select(explode(words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("frequency"))
    )


def word_vectors(
    texts: DataFrame, frequencies: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Sort each text's distinct `words` rarest first and add `before`, the weight prefix sums from 0 to the total.

    Rows must be distinct. Words missing from `frequencies` get a frequency of 0.
    """
    keys = texts.drop("words").columns
    exploded = texts.withColumn("word", explode("words"))
    enriched = lookup_join(exploded, frequencies, ["word"], "left").fillna(
        {"frequency": 0}
    )
    if measure.weight is None:
        term = struct("frequency", "word")
        prefix_sums = sequence(lit(0), size("terms"))
    else:
        term = struct("frequency", "word", measure.weight.alias("weight"))
        prefix_sums = aggregate(
            "terms.weight",
            lit([0.0]),
            lambda acc, weight: array_append(acc, element_at(acc, -1) + weight),
        )
    sorted_terms = enriched.groupBy(*keys).agg(
        sort_array(collect_list(term)).alias("terms")
    )
    return sorted_terms.select(
        *keys, col("terms.word").alias("words"), prefix_sums.alias("before")
    )


def _init_search_state(
    vectors: DataFrame, side: str, measure: SimilarityMeasure
) -> DataFrame:
    """Create two initial rows per text, one per role. Bucket 0 is for pairs whose left text has the lower weight.

    Each row tracks the shared weight `needed` for its role, the weight still `possible` after excluding
    skipped words, and the index of the `next` word that could be shared.
    """
    total_weight = element_at("before", -1)
    is_lighter = col("bucket") == (0 if side == "left" else 1)
    min_share = (
        when(is_lighter, measure.lighter_share).otherwise(measure.heavier_share)
        - _EPSILON
    )
    state = {
        "text": col("text"),
        "words": col("words"),
        "before": col("before"),
        "sketch": col("sketch"),
        "total": total_weight,
        "lighter": is_lighter,
        "needed": total_weight * min_share,
        "possible": total_weight,
        "next": lit(0),
    }
    replicated = vectors.withColumn("sketch", parity_sketch("words")).withColumn(
        "bucket", explode(lit([0, 1]))
    )
    return replicated.select(
        "block",
        "bucket",
        *(value.alias(f"{side}_{name}") for name, value in state.items()),
    )


def _max_shared_weight(side: str, position: Column) -> Column:
    """Return an upper bound on a text's shared weight if its words from `next` up to `position` are skipped."""
    prefix_sums_col = f"{side}_before"
    return col(f"{side}_possible") - (
        get(prefix_sums_col, position) - get(prefix_sums_col, f"{side}_next")
    )


def _expand_next_word(df: DataFrame, side: str) -> DataFrame:
    """Emit one row per word that could be shared next. The index past the last word means no further shared word."""
    position = col("place")
    next_state = {
        "bucket": xxhash64("bucket", get(f"{side}_words", position)),
        f"{side}_possible": _max_shared_weight(side, position),
        f"{side}_next": position + 1,
    }
    return (
        df.withColumn("place", explode(sequence(f"{side}_next", size(f"{side}_words"))))
        .filter(_max_shared_weight(side, position) >= col(f"{side}_needed"))
        .withColumns(next_state)
        .drop("place")
    )


def _split_buckets(left: DataFrame, right: DataFrame) -> JoinSides:
    left = _expand_next_word(left, "left").withColumn("depth", col("depth") + 1)
    exceeds_max_branches = _max_shared_weight(
        "left", col("left_next") + _MAX_BRANCHES
    ) >= col("left_needed")
    can_split = (
        (col("depth") < _MAX_SHARED_WORDS)
        & (col("left_next") <= size("left_words"))
        & ~coalesce(exceeds_max_branches, lit(False))
    )
    return left.withColumn("divisible", can_split), _expand_next_word(right, "right")


def _shared_weight(measure: SimilarityMeasure) -> Column:
    shared_words = array_intersect("left_words", "right_words")
    if measure.weight is None:
        return size(shared_words)

    def add_word_weight(acc: Column, word: Column) -> Column:
        position = array_position("left_words", word).cast("int")
        return acc + (get("left_before", position) - get("left_before", position - 1))

    return aggregate(shared_words, lit(0.0), add_word_weight)


def scored_pairs(met: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Score candidate pairs from each side's `words`, `before` and `total`, keeping those that reach the threshold."""
    score = measure.score(
        _shared_weight(measure), col("left_total"), col("right_total")
    )
    matches = with_columns_no_inline(met, {"score": score}).filter(
        col("score") >= measure.threshold - _EPSILON
    )
    return matches.select("block", "left_text", "right_text", "score")


def _verify_pairs(met: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    totals = col("left_total"), col("right_total")
    max_overlap = least("left_possible", "right_possible")
    if measure.weight is None:
        max_overlap = least(
            max_overlap,
            (
                totals[0]
                + totals[1]
                - min_symmetric_difference("left_sketch", "right_sketch")
            )
            / 2,
        )
    max_score = measure.score(max_overlap, *totals)
    roles_match_weights = col("left_lighter") == (totals[0] <= totals[1])
    return scored_pairs(
        met.filter(roles_match_weights & (max_score >= measure.threshold - _EPSILON)),
        measure,
    )


def _initial_buckets(
    left: DataFrame, right: DataFrame, measure: SimilarityMeasure
) -> JoinSides:
    return _split_buckets(
        _init_search_state(left, "left", measure).withColumn("depth", lit(0)),
        _init_search_state(right, "right", measure),
    )


def overlap_join(
    left: DataFrame, right: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return all pairs within a block that reach the threshold: `block`, `left_text`, `right_text`, `score`.

    Each side needs `block`, `text` and the `word_vectors` columns built from the same frequencies, and is read
    more than once. Pairs within `_EPSILON` below the threshold are included; the caller decides whether to keep them.
    """
    return blocking_join(
        *_initial_buckets(left, right, measure),
        _split_buckets,
        partial(_verify_pairs, measure=measure),
    )


def partial_overlap_join(
    left: DataFrame, right: DataFrame, measure: SimilarityMeasure
) -> PartialJoinResult:
    """Run `overlap_join` without its final step, returning skewed buckets of similar texts unjoined."""
    return partial_blocking_join(
        *_initial_buckets(left, right, measure),
        _split_buckets,
        partial(_verify_pairs, measure=measure),
    )
