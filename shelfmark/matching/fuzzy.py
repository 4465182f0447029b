"""Fuzzy matching for truncated, reworded or mistranscribed titles. Each rule finds every qualifying candidate.

Both sides are deduplicated by title and register year before the similarity join, and only each title's
best result is joined back to the entries. Inputs are cleaned entries and records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    col,
    collect_list,
    count,
    desc,
    inline,
    least,
    length,
    lit,
    ln,
    row_number,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfmark.functions.text import distinct_words, words
from shelfmark.matching.exact import covered_years, has_title
from shelfmark.operators import blocking
from shelfmark.operators.blocking import JoinSides
from shelfmark.operators.edit_join import edit_distance, edit_distance_join
from shelfmark.operators.entries import is_matchable
from shelfmark.operators.joins import broadcast_if_small, lookup_join
from shelfmark.operators.outline_join import template_join
from shelfmark.operators.overlap_join import (
    SimilarityMeasure,
    cosine,
    jaccard,
    word_frequencies,
    word_vectors,
)
from shelfmark.operators.prefix_join import has_word_prefix, word_prefix_join
from shelfmark.operators.selection import join_registers
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.scratch import materialise, stage_table

SHORT_TITLE_MIN_WORDS = 3
MIN_WORD_OVERLAP = 0.7
MAX_EDITS = 2
EDIT_MIN_LENGTH = 10
MIN_COSINE = 0.6
COSINE_DECIMALS = 9
SEARCH_RESULTS = 3

ENTRY_TITLE = ["block", "left_text"]
RECORD_TITLE = ["block", "right_text"]


def word_overlap(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two clean titles' word sets, or null if both are empty."""
    words_a = distinct_words(a)
    words_b = distinct_words(b)
    return try_divide(
        array_size(array_intersect(words_a, words_b)),
        array_size(array_union(words_a, words_b)),
    )


def title_rules(a: Column, b: Column) -> dict[str, Column]:
    """Return the match predicates for a pair of clean titles, keyed by rule name."""
    return {
        "exact": (a == b) & (a != ""),
        "short_title": has_word_prefix(a, b, SHORT_TITLE_MIN_WORDS)
        | has_word_prefix(b, a, SHORT_TITLE_MIN_WORDS),
        "word_overlap": word_overlap(a, b) >= MIN_WORD_OVERLAP,
        "edit_distance": (least(length(a), length(b)) >= EDIT_MIN_LENGTH)
        & (edit_distance(a, b, MAX_EDITS) >= 0),
    }


@dataclass(frozen=True)
class TitleIndex:
    """Matchable entries and records, keyed by title and register year (the blocking key, `block`).

    `entries` has `entry_id` and `left_text`; `records` has `record_id`, `library` and `right_text`, with one
    row per matching year. If `outlined` is true, some rows on both sides are also indexed by title template.
    """

    entries: DataFrame
    records: DataFrame
    outlined: bool = False

    @classmethod
    def build(cls, entries: DataFrame, records: DataFrame) -> "TitleIndex":
        """Materialise both sides so that cleaning runs once. Records that match no register year are dropped."""
        matchable_entries = materialise(
            entries.filter(is_matchable()).select(
                "entry_id", "entry_year", "clean_title"
            )
        )
        records_by_year = join_registers(
            records.filter(has_title()), covered_years(matchable_entries)
        )
        indexed_records = materialise(
            records_by_year.select("record_id", "library", "year", "clean_title")
        )
        return cls(
            matchable_entries.toDF("entry_id", *ENTRY_TITLE),
            indexed_records.toDF("record_id", "library", *RECORD_TITLE),
        )

    @property
    def titles(self) -> DataFrame:
        """Distinct titles from both sides, with columns `block`, `text` and `is_entry`."""
        entries = self.entries.select(*ENTRY_TITLE, lit(True))
        records = self.records.select(*RECORD_TITLE, lit(False))
        return entries.union(records).toDF("block", "text", "is_entry").distinct()

    def with_outlines(self, templates: JoinSides) -> "TitleIndex":
        """Return an index that also keys each entry and record by its title template (`outline`), if any."""

        def add_template_rows(
            df: DataFrame, mapping: DataFrame, key: list[str]
        ) -> DataFrame:
            return df.unionByName(
                lookup_join(df, mapping, key)
                .drop(key[1])
                .withColumnRenamed("outline", key[1])
            )

        sides = map(
            add_template_rows,
            (self.entries, self.records),
            templates,
            (ENTRY_TITLE, RECORD_TITLE),
        )
        return TitleIndex(*sides, outlined=True)

    @property
    def shelves(self) -> DataFrame:
        """Records grouped by title and library, with their count (`copies`) and minimum id (`best_record_id`)."""
        return self.records.groupBy(*RECORD_TITLE, "library").agg(
            count("*").alias("copies"), F.min("record_id").alias("best_record_id")
        )

    def best_per_library(
        self, candidates: DataFrame, cost: Column, measure: Column, name: str
    ) -> DataFrame:
        """Return the candidate count and the lowest-`cost` record for each entry and library.

        `candidates` holds title pairs joined to `shelves`. Ties are broken by the smallest record id. The best
        match's `measure` is returned in the column `name`.
        """
        candidate_cols = {
            "candidate_count": col("copies"),
            "best": struct(cost.alias("cost"), "best_record_id", measure.alias(name)),
        }
        aggs = F.sum("candidate_count").alias("candidate_count"), F.min("best").alias(
            "best"
        )
        by_title = (
            candidates.withColumns(candidate_cols)
            .groupBy(*ENTRY_TITLE, "library")
            .agg(*aggs)
        )
        matches = lookup_join(self.entries, by_title, ENTRY_TITLE)
        if self.outlined:
            matches = matches.groupBy("entry_id", "library").agg(*aggs)
        return matches.select(
            "entry_id",
            "library",
            "candidate_count",
            "best.best_record_id",
            f"best.{name}",
        )

    def best_overall(self, pairs: DataFrame, top_k: int) -> DataFrame:
        """Return each entry's `top_k` records across libraries, ranked by descending `score`, then record id."""

        def take_top_k(
            df: DataFrame, partition_cols: list[str], *order_cols: Column | str
        ) -> DataFrame:
            rank = row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*order_cols, "record_id")
            )
            return df.withColumn("match_rank", rank).filter(col("match_rank") <= top_k)

        # Records with the same title tie on score, so only the first `top_k` per title can reach the result.
        candidates = lookup_join(
            pairs, take_top_k(self.records, RECORD_TITLE), RECORD_TITLE
        )
        matches = lookup_join(
            self.entries,
            take_top_k(candidates, ENTRY_TITLE, desc("score")),
            ENTRY_TITLE,
        )
        if self.outlined:
            deduplicated = matches.groupBy("entry_id", "record_id").agg(
                F.max("score").alias("score")
            )
            matches = take_top_k(deduplicated, ["entry_id"], desc("score"))
        return matches.select("entry_id", "match_rank", "record_id", "score")


def _split_sides(titles: DataFrame) -> JoinSides:
    materialised = materialise(titles)
    return materialised.filter("is_entry").drop("is_entry"), materialised.filter(
        ~col("is_entry")
    ).drop("is_entry")


def _find_similar_pairs(
    index: TitleIndex, frequencies: DataFrame, measure: SimilarityMeasure
) -> tuple[TitleIndex, DataFrame]:
    """Return the index, extended with any templates, and the pairs of similar titles or templates."""
    vectors = word_vectors(
        index.titles.withColumn("words", distinct_words("text")), frequencies, measure
    )
    joined = template_join(*_split_sides(vectors), measure)
    return (
        index.with_outlines(joined.outlines) if joined.outlines else index
    ), joined.pairs


def edit_distance_candidates(index: TitleIndex, record_groups: DataFrame) -> DataFrame:
    """Join entry titles to same-year `record_groups` within `MAX_EDITS`, skipping titles below `EDIT_MIN_LENGTH`.

    `record_groups` has a few rows per record title, which are carried through the join as a payload.
    """
    payload = collect_list(struct(*record_groups.drop(*RECORD_TITLE).columns)).alias(
        "facts"
    )
    record_titles = record_groups.groupBy("block", col("right_text").alias("text")).agg(
        payload, lit(False).alias("is_entry")
    )
    entry_titles = index.entries.select(
        "block", col("left_text").alias("text"), lit(True).alias("is_entry")
    ).distinct()
    titles = record_titles.unionByName(entry_titles, allowMissingColumns=True)
    # Titles are small but explode into many buckets, so Spark must not coalesce partitions by size.
    num_partitions = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = _split_sides(
        titles.filter(length("text") >= EDIT_MIN_LENGTH).repartition(
            num_partitions, "block", "text"
        )
    )
    return (
        edit_distance_join(left.drop("facts"), right, MAX_EDITS)
        .select("*", inline("facts"))
        .drop("facts")
    )


def shortened_title_pairs(index: TitleIndex) -> DataFrame:
    """Return same-year pairs of entry and record titles where one is a proper whole-word prefix of the other."""
    return word_prefix_join(*_split_sides(index.titles), SHORT_TITLE_MIN_WORDS)


def overlapping_title_pairs(index: TitleIndex) -> tuple[TitleIndex, DataFrame]:
    """Return the index, extended with any templates, and the title or template pairs reaching `MIN_WORD_OVERLAP`.

    To avoid double counting, `counted` is false for title pairs that a template pair also covers.
    """
    frequencies = word_frequencies(index.records, distinct_words("right_text"))
    # Frequencies only determine word order here, and any fixed order works for words too rare to skew a bucket.
    common_words = stage_table(
        frequencies.filter(col("frequency") > blocking.CROWD), "common_words"
    )
    index, pairs = _find_similar_pairs(
        index,
        broadcast_if_small(common_words, common_words.count()),
        jaccard(MIN_WORD_OVERLAP),
    )
    is_counted = zeroifnull("outline_score") < MIN_WORD_OVERLAP
    return index, pairs.filter(col("score") >= MIN_WORD_OVERLAP).withColumn(
        "counted", is_counted
    )


def match_short_titles(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Match titles where one is a prefix of the other. The best match differs by the fewest words."""
    index = TitleIndex.build(entries, records)
    candidates = lookup_join(shortened_title_pairs(index), index.shelves, RECORD_TITLE)
    extra_words = size(words("right_text")) - size(words("left_text"))
    return index.best_per_library(
        candidates, F.abs(extra_words), extra_words, "extra_words"
    )


def match_by_word_overlap(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Match titles whose `word_overlap` is at least `MIN_WORD_OVERLAP`. The best match is the most similar."""
    index, pairs = overlapping_title_pairs(TitleIndex.build(entries, records))
    candidates = lookup_join(pairs, index.shelves, RECORD_TITLE).withColumn(
        "copies", when(col("counted"), col("copies"))
    )
    return index.best_per_library(candidates, -col("score"), col("score"), "similarity")


def match_by_edit_distance(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Match titles using `edit_distance_candidates`. The best match has the smallest edit distance."""
    index = TitleIndex.build(entries, records)
    # A hash aggregate reduces the pairs as they are produced. Selecting the best directly would sort them first.
    candidates = (
        edit_distance_candidates(index, index.shelves)
        .groupBy(*ENTRY_TITLE, "library", "distance")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("best_record_id").alias("best_record_id"),
        )
    )
    return index.best_per_library(
        candidates, col("distance"), col("distance"), "distance"
    )


def search_weighted(
    entries: DataFrame, records: DataFrame, top_k: int = SEARCH_RESULTS
) -> DataFrame:
    """Return each entry's `top_k` records across libraries by cosine similarity of IDF-weighted title words.

    A word's weight is 1 + ln((N + 1) / (df + 1)), where df of the N titled records, dated or not, contain it.
    """
    titled_records = materialise(
        records.filter(has_title()).select(
            "record_id", "library", "clean_title", *YEAR_RANGE
        )
    )
    index = TitleIndex.build(entries, titled_records)
    frequencies = word_frequencies(titled_records, distinct_words("clean_title"))
    idf = 1 + ln((titled_records.count() + 1) / (col("frequency") + 1))
    index, pairs = _find_similar_pairs(index, frequencies, cosine(MIN_COSINE, idf))
    scored = pairs.withColumn("score", F.round("score", COSINE_DECIMALS))
    return index.best_overall(scored.filter(col("score") >= MIN_COSINE), top_k)
