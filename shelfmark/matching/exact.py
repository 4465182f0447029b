"""Exact matching on cleaned title, with a tolerance on year.

Titles such as `annual report` can be heavily skewed on both sides, so entries are never joined directly
to records. Each side is first reduced to its distinct titles and years, those are matched, and the
results are joined back to the entries. Inputs are cleaned entries and cleaned records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfmark.functions.years import (
    DEFAULT_TOLERANCE,
    is_undated,
    year_gap,
    overlaps_year,
)
from shelfmark.operators.entries import is_matchable
from shelfmark.operators.joins import lookup_join
from shelfmark.schema import YEAR_RANGE

ENTRY_KEY = ["clean_title", "entry_year"]


def has_title() -> Column:
    """Return whether the cleaned title is non-empty."""
    return col("clean_title") != ""


def matches_entry_year() -> Column:
    """Return whether the record's year range overlaps the entry's year, within the tolerance."""
    return overlaps_year(col("entry_year"))


def aggregate_title_spans(records: DataFrame) -> DataFrame:
    """Aggregate records by title, library and year range into `record_count` and `first_record_id`."""
    return (
        records.filter(has_title())
        .groupBy("clean_title", "library", *YEAR_RANGE)
        .agg(
            count("*").alias("record_count"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def join_on_title(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each distinct entry title and year to all spans with that title.

    Years have four digits, so the join fan-out per title is bounded regardless of the number of copies.
    """
    return lookup_join(spans, entries.select(*ENTRY_KEY).distinct(), ["clean_title"])


def _conditional_record_aggs(condition: Column, count_alias: str) -> list[Column]:
    return [
        F.sum(when(condition, col("record_count"))).alias(count_alias),
        F.min(when(condition, col("first_record_id"))).alias("first_record_id"),
    ]


def _collect_holders() -> Column:
    return sort_array(collect_set(when(matches_entry_year(), col("library")))).alias(
        "holders"
    )


def exact_matches(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Return `match_count` and `first_record_id` for each entry and library with a match."""
    matches = join_on_title(entries, aggregate_title_spans(records)).filter(
        matches_entry_year()
    )
    summary = matches.groupBy(*ENTRY_KEY, "library").agg(
        *_conditional_record_aggs(lit(True), "match_count")
    )
    return lookup_join(entries, summary, ENTRY_KEY).select(
        "entry_id", "library", "match_count", "first_record_id"
    )


def undated_fallback_candidates(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Summarise any undated records with the same title for each entry and library that has no dated match."""
    candidates = (
        join_on_title(entries, aggregate_title_spans(records))
        .groupBy(*ENTRY_KEY, "library")
        .agg(
            count_if(matches_entry_year()).alias("matches"),
            *_conditional_record_aggs(is_undated(), "candidate_count"),
        )
        .filter((col("matches") == 0) & col("candidate_count").isNotNull())
    )
    # Wrap the year in a struct to make the join key null-safe.
    null_safe_year = {"entry_year": struct("entry_year")}
    return lookup_join(
        entries.withColumns(null_safe_year),
        candidates.withColumns(null_safe_year),
        ENTRY_KEY,
    ).select("entry_id", "library", "candidate_count", "first_record_id")


def with_match_summary(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `match_count`, sorted `holders` and `first_record_id` to each entry, aggregated across all libraries."""
    matches = join_on_title(entries, spans).filter(matches_entry_year())
    summary = matches.groupBy(*ENTRY_KEY).agg(
        _collect_holders(), *_conditional_record_aggs(lit(True), "match_count")
    )
    return lookup_join(entries, summary, ENTRY_KEY, "left").withColumns(
        {
            "match_count": zeroifnull("match_count"),
            "holders": coalesce("holders", array()),
        }
    )


def with_holding_status(entries: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add sorted `holders` and a `held` flag to each entry, plus a `reason` for entries that are not held.

    The `reason` is `no_title`, `no_year`, `undated_copy`, `other_years` or `absent`, whichever applies
    first. For `other_years`, `nearest_gap` is the distance in years to the closest copy.
    """
    spans = (
        holdings.filter(has_title())
        .select("clean_title", "library", *YEAR_RANGE)
        .distinct()
    )
    summary = (
        join_on_title(entries.filter(is_matchable()), spans)
        .groupBy(*ENTRY_KEY)
        .agg(
            _collect_holders(),
            bool_or(is_undated()).alias("_undated"),
            F.min(year_gap("entry_year")).alias("_gap"),
        )
    )
    holders = coalesce("holders", array())
    reason = (
        when(size(holders) > 0, None)
        .when(~coalesce(has_title(), lit(False)), "no_title")
        .when(col("entry_year").isNull(), "no_year")
        .when(col("_undated"), "undated_copy")
        .when(col("_gap").isNotNull(), "other_years")
        .otherwise("absent")
    )
    return lookup_join(entries, summary, ENTRY_KEY, "left").select(
        *entries.columns,
        holders.alias("holders"),
        (size(holders) > 0).alias("held"),
        reason.alias("reason"),
        when(reason == "other_years", col("_gap")).alias("nearest_gap"),
    )


def covered_years(entries: DataFrame) -> DataFrame:
    """Return the distinct entry years as `year`. Years have four digits, so at most 10,000 rows are broadcast."""
    return broadcast(
        entries.select(col("entry_year").alias("year")).dropna().distinct()
    )


def records_without_entry(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return titled, single-year records that match no entry, limited to years covered by the registers."""
    single_year = records.filter((col("min_date") == col("max_date")) & has_title())
    covered = single_year.join(
        covered_years(entries), col("min_date") == col("year"), "left_semi"
    )
    year = col("entry_year")
    entry_keys = entries.filter(is_matchable()).select(
        "clean_title",
        explode(sequence(year - DEFAULT_TOLERANCE, year + DEFAULT_TOLERANCE)).alias(
            "min_date"
        ),
    )
    return lookup_join(
        covered, entry_keys.distinct(), ["clean_title", "min_date"], "left_anti"
    ).select(
        "record_id", "library", col("min_date").alias("publication_year"), "clean_title"
    )
