"""Overlap join for callers that need match counts and best matches rather than every pair.

Thousands of distinct titles of the form `annual report of the ... society` all match each other, and
enumerating those pairs would take quadratic time. In such a skewed bucket, each text is reduced to a template
(the `outline` column): its frequent words and its total weight. Texts are matched in bulk by template. Only the
few pairs that also share a word that is rare in the bucket outscore their templates, so only those are enumerated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmark.operators.blocking import (
    BUCKET,
    JoinSides,
    find_skewed_buckets,
    join_within_buckets,
)
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.overlap_join import (
    SimilarityMeasure,
    overlap_join,
    scored_pairs,
    partial_overlap_join,
)
from shelfmark.sources.scratch import materialise

_SIDES = ("left", "right")


@dataclass(frozen=True)
class TemplateJoinResult:
    """An `overlap_join` result in which a template pair may represent all pairs of its texts.

    A text pair that is also covered by a template pair has that pair's score in `outline_score`. For each side,
    `outlines` holds the `block`, text and `outline` of the texts in skewed buckets; it is None if there are none.
    """

    pairs: DataFrame
    outlines: JoinSides | None


def _distinct_members(crowd: DataFrame, side: str) -> DataFrame:
    vector_cols = (f"{side}_{name}" for name in ("text", "words", "before", "total"))
    return materialise(crowd.select("block", *vector_cols).distinct())


def _explode_words(members: DataFrame, side: str) -> DataFrame:
    exploded = members.withColumn(f"{side}_word", explode(f"{side}_words"))
    return exploded.withColumn("bucket", xxhash64(f"{side}_word"))


def _with_templates(
    members: DataFrame, frequent_words: DataFrame, side: str
) -> DataFrame:
    """Return each member's template (`outline`) and its `words`, with infrequent words masked so they never match."""
    text_keys = ["block", f"{side}_text"]
    template_words = (
        lookup_join(_explode_words(members, side), frequent_words, BUCKET)
        .groupBy(*text_keys)
        .agg(sort_array(collect_list(f"{side}_word")).alias("stock"))
    )
    masked_words = transform(
        f"{side}_words",
        lambda word: when(array_contains("stock", word), word).otherwise(
            f"({side} only)"
        ),
    )
    # No text starts with a space, so the leading space prevents collisions between templates and texts.
    template = concat_ws(" ", lit(""), col(f"{side}_total").cast("string"), "stock")
    return members.join(template_words, text_keys, "left").select(
        *text_keys,
        template.alias("outline"),
        masked_words.alias("words"),
        col(f"{side}_before").alias("before"),
    )


def _deduplicate_templates(templated: DataFrame) -> DataFrame:
    vector = F.min(struct("words", "before")).alias("vector")
    return (
        templated.groupBy("block", col("outline").alias("text"))
        .agg(vector)
        .select("block", "text", "vector.*")
    )


def template_join(
    left: DataFrame, right: DataFrame, measure: SimilarityMeasure
) -> TemplateJoinResult:
    """Join like `overlap_join`, but match similar texts in skewed buckets by template."""
    partial_result = partial_overlap_join(left, right, measure)
    if not partial_result.crowds:
        return TemplateJoinResult(
            partial_result.pairs.distinct().withColumn(
                "outline_score", lit(None).cast("double")
            ),
            None,
        )

    members = list(map(_distinct_members, partial_result.crowds, _SIDES))
    left_words, right_words = map(_explode_words, members, _SIDES)
    frequent_words = materialise(
        find_skewed_buckets(
            left_words.withColumn("divisible", lit(False)), right_words
        ).select(*BUCKET)
    )
    rare_word_candidates = join_within_buckets(
        *(
            lookup_join(words, frequent_words, BUCKET, "left_anti")
            for words in (left_words, right_words)
        )
    )
    text_pairs = partial_result.pairs.union(
        scored_pairs(rare_word_candidates, measure)
    ).distinct()

    templated = [
        materialise(_with_templates(side_members, frequent_words, side))
        for side_members, side in zip(members, _SIDES)
    ]
    template_pairs = materialise(
        overlap_join(
            *(materialise(_deduplicate_templates(side)) for side in templated), measure
        )
    )
    template_lookups = tuple(side.drop("words", "before") for side in templated)
    for lookup, side in zip(template_lookups, _SIDES):
        text_keys = ["block", f"{side}_text"]
        text_pairs = lookup_join(
            text_pairs, lookup.toDF(*text_keys, f"{side}_outline"), text_keys, "left"
        )
    template_keys = ["block", "left_outline", "right_outline"]
    text_pairs = lookup_join(
        text_pairs,
        template_pairs.toDF(*template_keys, "outline_score"),
        template_keys,
        "left",
    ).drop(*template_keys[1:])
    return TemplateJoinResult(
        text_pairs.unionByName(template_pairs, allowMissingColumns=True),
        template_lookups,
    )
