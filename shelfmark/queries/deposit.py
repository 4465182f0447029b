"""Queries on library holdings of registered books, covering both the dump and the columnar deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.queries import shared_sql as sql
from shelfmark.queries.inputs import entries_with_status
from shelfmark.reports import deposit
from shelfmark.sources.tables import read_table

_STATUS = f"""(
    SELECT entry_id, entry_year, e.clean_title, publisher_key,
           coalesce(list_sort(list(DISTINCT library) FILTER ({sql.YEAR_IN_RANGE})), []) AS holders,
           count(library) FILTER (r.min_date IS NULL) AS undated_copies, min({sql.YEAR_GAP}) AS gap
    FROM {sql.ENTRIES} e LEFT JOIN {sql.ALL_RECORDS} r ON {sql.SAME_TITLE}
    GROUP BY entry_id, entry_year, e.clean_title, publisher_key
)"""
USABLE_ENTRIES = f"""(
    SELECT *, len(holders) > 0 AS held FROM {_STATUS} WHERE entry_year IS NOT NULL AND clean_title <> ''
)"""


def deposit_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the share of registered books held by each library, per register year."""
    return deposit.compute_coverage_by_library(
        entries_with_status(spark, warehouse), read_table(spark, warehouse, "libraries")
    )


DEPOSIT_COVERAGE_SQL = f"""
SELECT entry_year, library, library_name, count(*) AS entry_count,
       count(*) FILTER (list_contains(holders, library)) AS held_count, held_count / entry_count AS held_share
FROM {USABLE_ENTRIES}, libraries GROUP BY entry_year, library, library_name
"""


def unheld_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the registered books with no matching library holding, and the reason for each."""
    unheld = entries_with_status(spark, warehouse).filter(~col("held"))
    return unheld.select(
        "entry_id", "entry_year", "clean_title", "reason", "nearest_gap"
    )


UNHELD_ENTRIES_SQL = f"""
SELECT entry_id, entry_year, clean_title,
       CASE WHEN coalesce(clean_title, '') = '' THEN 'no_title' WHEN entry_year IS NULL THEN 'no_year'
            WHEN undated_copies > 0 THEN 'undated_copy' WHEN gap IS NOT NULL THEN 'other_years'
            ELSE 'absent' END AS reason,
       if(reason = 'other_years', gap, NULL) AS nearest_gap
FROM {_STATUS} WHERE len(holders) = 0
"""


def holding_patterns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count registered books by year and exact combination of holding libraries."""
    return deposit.count_holder_combinations(entries_with_status(spark, warehouse))


HOLDING_PATTERNS_SQL = f"""
SELECT entry_year, coalesce(array_to_string(e.holders, '+'), '') AS holders, len(e.holders)::INT AS holder_count,
       count(*) AS entry_count, count(*) / sum(count(*)) OVER (PARTITION BY entry_year) AS year_share
FROM {USABLE_ENTRIES} e GROUP BY entry_year, e.holders
"""


def publisher_deposit_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank publishers by registered book count per year, with the share held by at least one library."""
    return deposit.compute_holding_rates_by_publisher(
        entries_with_status(spark, warehouse, with_publishers=True)
    )


PUBLISHER_DEPOSIT_RATES_SQL = f"""
SELECT entry_year, publisher_key, count(*) AS entry_count, count(DISTINCT clean_title) AS title_count,
       count(*) FILTER (held) AS held_count, held_count / entry_count AS held_share,
       rank() OVER (PARTITION BY entry_year ORDER BY count(*) DESC) AS size_rank
FROM {USABLE_ENTRIES} WHERE publisher_key IS NOT NULL GROUP BY entry_year, publisher_key
"""


def unheld_title_words(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the odds ratio of each title word appearing in unheld versus held books."""
    return deposit.compute_unheld_word_odds_ratios(
        entries_with_status(spark, warehouse)
    )


UNHELD_TITLE_WORDS_SQL = f"""
SELECT word, count(*) FILTER (NOT held) AS unheld_count, count(*) FILTER (held) AS held_count,
       ((unheld_count::DOUBLE + 0.5) / (all_unheld - unheld_count + 0.5))
       / ((held_count::DOUBLE + 0.5) / (all_held - held_count + 0.5)) AS odds_ratio
FROM (
    SELECT *, unnest({sql.word_set_sql("clean_title")}) AS word
    FROM (
        SELECT *, count(*) FILTER (NOT held) OVER () AS all_unheld, count(*) FILTER (held) OVER () AS all_held
        FROM {USABLE_ENTRIES}
    )
)
GROUP BY word, all_unheld, all_held
"""
