"""Reports on library coverage of registered books. Inputs are entries with their holding status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    size,
    when,
    zeroifnull,
)

from shelfmark.functions.text import distinct_words
from shelfmark.operators.entries import is_matchable
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.scratch import materialise
from shelfmark.sources.tables import cross_join_lookup


def _count_entries_by_holders(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(is_matchable())
        .groupBy("entry_year", "holders")
        .agg(count("*").alias("entry_count"))
    )


def compute_coverage_by_library(entries: DataFrame, libraries: DataFrame) -> DataFrame:
    """Compute the share of matchable entries held by each library in `libraries`, per register year."""
    held_count = when(
        array_contains("holders", col("library")), col("entry_count")
    ).otherwise(0)
    return (
        cross_join_lookup(_count_entries_by_holders(entries), libraries)
        .groupBy("entry_year", "library", "library_name")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.sum(held_count).alias("held_count"),
        )
        .withColumn("held_share", col("held_count") / col("entry_count"))
    )


def count_holder_combinations(entries: DataFrame) -> DataFrame:
    """Count matchable entries by register year and exact combination of holding libraries."""
    return _count_entries_by_holders(entries).select(
        "entry_year",
        array_join("holders", "+").alias("holders"),
        size("holders").alias("holder_count"),
        "entry_count",
        (
            col("entry_count")
            / F.sum("entry_count").over(Window.partitionBy("entry_year"))
        ).alias("year_share"),
    )


def compute_holding_rates_by_publisher(entries: DataFrame) -> DataFrame:
    """Rank publishers by entry count per year, with the share held by any library. Requires `publisher_key`."""
    publishers = materialise(
        entries.filter(is_matchable())
        .dropna(subset="publisher_key")
        .groupBy("entry_year", "publisher_key")
        .agg(
            count("*").alias("entry_count"),
            count_distinct("clean_title").alias("title_count"),
            count_if("held").alias("held_count"),
            (count_if("held") / count("*")).alias("held_share"),
        )
    )
    # Rank distinct entry counts rather than publishers, so a skewed year does not overload a single task.
    rank_window = Window.partitionBy("entry_year").orderBy(desc("entry_count"))
    ranks = (
        publishers.groupBy("entry_year", "entry_count")
        .count()
        .select(
            "entry_year",
            "entry_count",
            (F.sum("count").over(rank_window) - col("count") + 1).alias("size_rank"),
        )
    )
    return lookup_join(publishers, ranks, ["entry_year", "entry_count"]).select(
        *publishers.columns, "size_rank"
    )


def compute_unheld_word_odds_ratios(entries: DataFrame) -> DataFrame:
    """Compute each title word's smoothed odds ratio of occurring in unheld versus held books."""
    titles = materialise(
        entries.filter(is_matchable())
        .groupBy("clean_title")
        .agg(
            count_if(~col("held")).alias("unheld_count"),
            count_if("held").alias("held_count"),
        )
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("unheld_count", "held_count")
    ]
    totals = titles.agg(*sum_exprs).first()
    unheld_odds, held_odds = (
        (col(name) + 0.5) / (totals[name] - col(name) + 0.5) for name in totals.asDict()
    )
    word_counts = (
        titles.withColumn("word", explode(distinct_words("clean_title")))
        .groupBy("word")
        .agg(*sum_exprs)
    )
    return word_counts.withColumn("odds_ratio", unheld_odds / held_odds)
