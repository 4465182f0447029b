"""Topic modelling of registered book titles, with library holding rates per topic.

Topics are fitted by soft spherical k-means over all title words. The model is a table with one row per
word and one column per topic. Each iteration joins it to the title words, soft-assigns titles to topics by
similarity, and aggregates the assignments by word. The vocabulary is not pruned: common and very rare
words are down-weighted instead.

Titles are hash-partitioned into blocks. A word's row is shuffled once to each block that uses it, and the
block emits one row of partial sums for it, regardless of how many of its titles contain the word.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.functions.text import distinct_words
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.scratch import stage_table

# Pickle executor-side functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPICS = 16
PASSES = 8
WORDS_SHOWN = 8

# Approximate maximum number of word occurrences across the titles of one block.
BLOCK_WORDS = 1_000_000

# IDF exponent. With standard logarithmic IDF, stock phrases would outweigh the subject in short titles.
_RARITY_POWER = 3
# Document frequency at which a word gets half weight, since rarer words are mostly names or transcription errors.
_HALF_TRUSTED_TITLES = 10
# Soft assignments are proportional to the title-topic cosine similarity raised to this power.
_SHARPNESS = 1.5


@dataclass(frozen=True)
class _BlockedCorpus:
    """A corpus partitioned by `block`: `titles` with `words` and `weights`, and a deduplicated `vocabulary`."""

    titles: DataFrame
    vocabulary: DataFrame


def _compute_term_weights(titles: DataFrame) -> DataFrame:
    """Compute an IDF-based `weight` for each `title_no` and `word`, L2-normalised per title."""
    exploded_df = titles.select(
        "title_no", explode(distinct_words("clean_title")).alias("word")
    )
    doc_freq = col("count")
    adjusted_idf = (
        F.pow(log1p(titles.count() / doc_freq), _RARITY_POWER)
        * doc_freq
        / (doc_freq + _HALF_TRUSTED_TITLES)
    )
    weighted_df = lookup_join(
        exploded_df, exploded_df.groupBy("word").count(), ["word"]
    ).withColumn("rarity", adjusted_idf)
    norm = sqrt(F.sum(col("rarity") ** 2).over(Window.partitionBy("title_no")))
    return stage_table(
        weighted_df.select(
            "title_no", "word", (col("rarity") / norm).alias("weight"), "rarity"
        ),
        "words",
    )


def _init_topic_profiles(
    words: DataFrame, topic_cols: list[str], seed: int
) -> DataFrame:
    """Seed each topic with one of the most informative words, giving all other words small random weights."""
    totals_df = words.groupBy("word").agg(
        F.sum("weight").alias("mass"), F.sum(col("rarity") ** 2).alias("telling")
    )
    seed_words = dict(
        zip(
            topic_cols,
            (
                row.word
                for row in totals_df.orderBy(desc("telling"), "word").take(
                    len(topic_cols)
                )
            ),
        )
    )

    def init_weights(topic_col: str):
        noise = (
            col("mass")
            * (1 + pmod(xxhash64(lit(seed), lit(topic_col), "word"), 1000))
            * 1e-7
        )
        return (
            when(col("word") == seed_words.get(topic_col), col("mass"))
            .otherwise(noise)
            .alias(topic_col)
        )

    return stage_table(
        totals_df.select("word", *map(init_weights, topic_cols)), "profiles"
    )


def _partition_into_blocks(words: DataFrame) -> _BlockedCorpus:
    num_blocks = max(
        words.sparkSession.sparkContext.defaultParallelism,
        math.ceil(words.count() / BLOCK_WORDS),
    )
    block = pmod(xxhash64("title_no"), lit(num_blocks)).alias("block")
    title_terms_df = words.groupBy("title_no").agg(
        collect_list(struct("word", "weight")).alias("terms")
    )
    term_cols = array_join("terms.word", " ").alias("words"), col("terms.weight").alias(
        "weights"
    )
    return _BlockedCorpus(
        stage_table(title_terms_df.select(block, "title_no", *term_cols), "blocks"),
        stage_table(words.select(block, "word").distinct(), "vocabulary"),
    )


def _sparse_term_entries(
    titles: pa.Table, profiles: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document-term matrix in COO format: title indices, word indices and weights."""
    title_indices = np.repeat(
        np.arange(len(titles)), pc.list_value_length(titles["weights"]).to_numpy()
    )
    word_indices = pc.index_in(
        pc.list_flatten(pc.split_pattern(titles["words"], " ")), profiles["word"]
    )
    return (
        title_indices,
        word_indices.to_numpy().astype(np.intp),
        pc.list_flatten(titles["weights"]).to_numpy(),
    )


def _map_block_similarities(
    blocks: _BlockedCorpus,
    profiles: DataFrame,
    topic_cols: list[str],
    block_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply `block_fn` to each block's titles, words, `_sparse_term_entries` and cosines (one row per topic)."""
    norms = (
        profiles.agg(
            *(sqrt(F.sum(col(topic) ** 2)).alias(topic) for topic in topic_cols)
        )
        .first()
        .asDict()
    )

    def process_block(titles: pa.Table, words: pa.Table) -> pa.Table:
        title_indices, word_indices, weights = terms = _sparse_term_entries(
            titles, words
        )
        dot_products = (
            np.bincount(title_indices, weights * words[topic].to_numpy()[word_indices])
            for topic in topic_cols
        )
        cosines = np.array(
            [
                dot_product / (norms[topic] or 1)
                for dot_product, topic in zip(dot_products, topic_cols)
            ]
        )
        return block_fn(titles, words, terms, cosines)

    # Force a sort-merge join: the vocabulary is far larger in memory than on disk, so broadcasting is unsafe.
    block_profiles_df = blocks.vocabulary.join(profiles.hint("merge"), "word")
    return (
        blocks.titles.groupBy("block")
        .cogroup(block_profiles_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _update_topic_profiles(
    blocks: _BlockedCorpus, profiles: DataFrame, topic_cols: list[str]
) -> DataFrame:
    def compute_partial_sums(
        titles: pa.Table, words: pa.Table, terms: tuple, cosines: np.ndarray
    ) -> pa.Table:
        (title_indices, word_indices, weights), affinities = terms, cosines**_SHARPNESS
        sums = (
            np.bincount(word_indices, weights * memberships[title_indices])
            for memberships in affinities / affinities.sum(axis=0)
        )
        return pa.table({"word": words["word"], **dict(zip(topic_cols, sums))})

    schema = ", ".join(["word string", *(f"{topic} double" for topic in topic_cols)])
    partial_sums_df = _map_block_similarities(
        blocks, profiles, topic_cols, compute_partial_sums, schema
    )
    return stage_table(
        partial_sums_df.groupBy("word").agg(
            *(F.sum(topic).alias(topic) for topic in topic_cols)
        ),
        "profiles",
    )


def _assign_topics(
    blocks: _BlockedCorpus, profiles: DataFrame, topic_cols: list[str]
) -> DataFrame:
    """Assign each `title_no` to its most similar `topic`. Ties go to the lowest topic index."""

    def select_best_topic(
        titles: pa.Table, words: pa.Table, terms: tuple, cosines: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "title_no": titles["title_no"],
                "topic": cosines.argmax(axis=0).astype(np.int32),
            }
        )

    return _map_block_similarities(
        blocks, profiles, topic_cols, select_best_topic, "title_no bigint, topic int"
    )


def _top_words(profiles: DataFrame, topic_cols: list[str]) -> DataFrame:
    loadings_df = profiles.select(
        "word", posexplode(array(*topic_cols)).alias("topic", "loading")
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("loading"), "word")
    )
    top_words_df = loadings_df.withColumn("rank", rank).filter(
        col("rank") <= WORDS_SHOWN
    )
    return top_words_df.groupBy("topic").agg(
        sort_array(collect_list(struct("rank", "word")))["word"].alias("top_words")
    )


def compare_topics(
    entries: DataFrame, topics: int = TOPICS, passes: int = PASSES, seed: int = 0
) -> DataFrame:
    """Fit topics to usable entries with a `held` status, and return top words and holding statistics per topic.

    Each entry counts towards the single topic most similar to its title. `unheld_lift` is the topic's unheld
    rate divided by the overall unheld rate, so values above 1 indicate topics under-represented in the libraries.
    """
    titles = entries.groupBy("clean_title").agg(
        count_if("held").alias("held_count"),
        count_if(~col("held")).alias("unheld_count"),
    )
    titles = stage_table(
        titles.withColumn("title_no", monotonically_increasing_id()), "titles"
    )
    words = _compute_term_weights(titles)
    topic_cols = [f"theme_{i}" for i in range(topics)]
    blocks = _partition_into_blocks(words)
    profiles = _init_topic_profiles(words, topic_cols, seed)
    for _ in range(passes):
        profiles = _update_topic_profiles(blocks, profiles, topic_cols)

    held = F.sum("held_count")
    unheld = F.sum("unheld_count")
    overall_unheld_rate = titles.agg(unheld / (held + unheld)).first()[0]
    holding_stats_df = (
        titles.join(_assign_topics(blocks, profiles, topic_cols), "title_no")
        .groupBy("topic")
        .agg(
            (held + unheld).alias("entry_count"),
            held.alias("held_count"),
            unheld.alias("unheld_count"),
            (held / (held + unheld)).alias("held_share"),
            try_divide(unheld / (held + unheld), lit(overall_unheld_rate)).alias(
                "unheld_lift"
            ),
        )
    )
    return _top_words(profiles, topic_cols).join(holding_stats_df, "topic")
