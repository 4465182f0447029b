"""Exact join of texts where one is a whole-word prefix of the other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfmark.functions.ids import content_digest
from shelfmark.functions.text import words
from shelfmark.operators.joins import lookup_join


def has_word_prefix(text: Column, prefix: Column, min_words: int) -> Column:
    """Return whether `prefix` is a proper whole-word prefix of `text` with at least `min_words` words."""
    return text.startswith(concat(prefix, lit(" "))) & (
        size(words(prefix)) >= min_words
    )


def word_prefix_join(left: DataFrame, right: DataFrame, min_words: int) -> DataFrame:
    """Return all pairs within a block where `has_word_prefix` holds either way: `block`, `left_text`, `right_text`.

    Each side must have distinct rows of `block` and single-spaced `text`, and is read more than once. Every
    prefix of a text is looked up by hash among the other side's full texts. Only hashes are shuffled
    for each prefix, so shuffle size is linear rather than quadratic in the number of words.
    """
    texts = left.withColumn("on_left", lit(True)).unionByName(
        right.withColumn("on_left", lit(False))
    )
    word_count = size(words("text"))
    longer_texts = texts.filter(word_count > min_words).withColumn(
        "digest", content_digest("text")
    )
    prefixes = longer_texts.withColumn(
        "kept", explode(sequence(lit(min_words), word_count - 1))
    ).select(
        "block",
        "on_left",
        "digest",
        xxhash64(expr("substring_index(text, ' ', kept)")).alias("beginning"),
    )
    text_lookup = texts.select(
        "block",
        (~col("on_left")).alias("on_left"),
        xxhash64("text").alias("beginning"),
        col("text").alias("shorter"),
    )
    candidates = lookup_join(
        prefixes, text_lookup, ["block", "on_left", "beginning"]
    ).join(longer_texts, ["block", "on_left", "digest"])
    long_text = col("text")
    short_text = col("shorter")
    on_left = col("on_left")
    return candidates.filter(has_word_prefix(long_text, short_text, min_words)).select(
        "block",
        when(on_left, long_text).otherwise(short_text).alias("left_text"),
        when(on_left, short_text).otherwise(long_text).alias("right_text"),
    )
