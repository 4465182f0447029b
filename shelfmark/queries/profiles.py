"""Queries that profile library holdings and record quality."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.cleaning import (
    clean_records,
    with_clean_title,
    with_year_range,
)
from shelfmark.operators.dump import dump_fields
from shelfmark.operators.union import all_holdings
from shelfmark.queries import shared_sql as sql
from shelfmark.reports import holdings, record_quality
from shelfmark.sources.tables import read_table, read_tables


def field_completeness(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile field completeness per library to show which fields are usable for matching."""
    return record_quality.profile_fields(
        read_table(spark, warehouse, "library_records")
    )


FIELD_COMPLETENESS_SQL = f"""
SELECT library, field_name, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(*) FILTER (trim(cell, ' ') <> '') AS filled_count,
       count(DISTINCT nullif(trim(cell, ' '), '')) AS distinct_values,
       coalesce(max(length(trim(cell, ' '))), 0)::INT AS max_length
FROM library_records UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({sql.FIELD_LIST}))
GROUP BY library, field_name
"""


def date_pattern_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile raw date formats and flag those that yield no year, to help improve the parsing rules."""
    return record_quality.profile_date_patterns(
        read_table(spark, warehouse, "library_records")
    )


DATE_PATTERN_PROFILE_SQL = f"""
SELECT regexp_replace(coalesce(trim(date, ' '), ''), '[0-9]', '9', 'g') AS date_pattern,
       count(*) AS record_count, count(DISTINCT library) AS library_count, count(min_date) > 0 AS dated,
       min(coalesce(trim(date, ' '), '')) AS example
FROM {sql.RECORDS} GROUP BY date_pattern
"""


def suspect_year_ranges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find records whose exported year range would be inconsistent with their raw date."""
    return record_quality.find_year_mismatches(
        read_table(spark, warehouse, "library_records")
    )


SUSPECT_YEAR_RANGES_SQL = f"""
SELECT record_id, date, min_date, max_date, min_date < 1678 AS min_raised,
       max_date NOT BETWEEN 1678 AND 2262 AS year_lost,
       len(list_filter({sql.year_mentions_sql("date", 1)} || {sql.year_mentions_sql("date", 2)},
                       lambda written: written NOT BETWEEN min_date AND max_date)) > 0 AS mention_ignored
FROM {sql.RECORDS} WHERE min_raised OR year_lost OR mention_ignored
"""


def title_cleaning_loss(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the titles that lose letters or become empty in ASCII-only cleaning, per library and language."""
    return record_quality.measure_cleaning_loss(
        read_table(spark, warehouse, "library_records")
    )


TITLE_CLEANING_LOSS_SQL = rf"""
SELECT library, coalesce(lower(trim(language, ' ')), '') AS language_code, count(*) AS record_count,
       count(*) FILTER (coalesce(trim(title, ' '), '') = '') AS blank_titles,
       count(*) FILTER (trim(title, ' ') <> '' AND clean_title = '') AS emptied_titles,
       count(*) FILTER (
           clean_title <> '' AND regexp_matches(regexp_replace(title, '[[:ascii:]]', '', 'g'), '\pL|\pM')
       ) AS damaged_titles
FROM {sql.RECORDS} GROUP BY library, language_code
"""


def clean_title_collisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find clean titles shared by multiple creators, which are too ambiguous to be the only join key."""
    return record_quality.find_ambiguous_titles(
        read_table(spark, warehouse, "library_records")
    )


CLEAN_TITLE_COLLISIONS_SQL = f"""
SELECT clean_title, count(*) AS record_count, count(DISTINCT title) AS spelling_count,
       count(DISTINCT {sql.SURNAME}) AS surname_count, count(DISTINCT library) AS library_count,
       min(min_date) AS first_year, max(max_date) AS last_year
FROM {sql.RECORDS} WHERE clean_title <> '' GROUP BY clean_title HAVING surname_count >= 2
"""


def library_overlap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the clean title overlap for every pair of libraries within each register's candidates."""
    lines, records = read_tables(spark, warehouse, "catalogue_lines", "library_records")
    registers, libraries = read_tables(spark, warehouse, "register_years", "libraries")
    return holdings.count_shared_titles(
        all_holdings(lines, records), registers, libraries
    )


LIBRARY_OVERLAP_SQL = f"""
WITH shelves AS (
    SELECT register, library, coalesce(list(DISTINCT clean_title) FILTER (clean_title <> ''), []) AS titles
    FROM (FROM register_years, libraries) LEFT JOIN {sql.taken(sql.ALL_RECORDS)} USING (register, library)
    GROUP BY register, library
)
SELECT register, a.library AS library_a, b.library AS library_b, len(a.titles) AS titles_a,
       len(b.titles) AS titles_b, len(list_intersect(a.titles, b.titles)) AS shared_titles,
       shared_titles / nullif(titles_a + titles_b - shared_titles, 0) AS overlap
FROM shelves a JOIN shelves b USING (register) WHERE a.library < b.library
"""


def records_per_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count holdings per library and publication year, distributing each record evenly across its year range."""
    return holdings.count_holdings_by_year(
        with_year_range(read_table(spark, warehouse, "library_records"))
    )


RECORDS_PER_YEAR_SQL = f"""
SELECT library, publication_year::INT AS publication_year, count(*) AS possible_records,
       count(*) FILTER (min_date = max_date) AS certain_records,
       sum(1 / (max_date - min_date + 1)) AS expected_records
FROM {sql.RECORDS} JOIN range(1678, 2263) years(publication_year) ON publication_year BETWEEN min_date AND max_date
GROUP BY library, publication_year
"""


def approx_distinct_titles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct title counts per register and library, with a `*` rollup across all libraries."""
    records = clean_records(read_table(spark, warehouse, "library_records"))
    return holdings.estimate_distinct_titles(
        records, read_table(spark, warehouse, "register_years")
    )


def approx_year_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate three publication year percentiles per library and material type."""
    return holdings.estimate_year_quantiles(
        with_year_range(read_table(spark, warehouse, "library_records"))
    )


def frequent_title_words(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the most frequent words in the dump's clean titles, as candidates for additional stop words."""
    records = with_clean_title(
        dump_fields(read_table(spark, warehouse, "catalogue_lines"), "title")
    )
    return holdings.find_frequent_words(records).withColumnRenamed(
        "count", "approx_count"
    )


FREQUENT_TITLE_WORDS_SQL = f"""
SELECT word, count(*) AS approx_count
FROM (SELECT unnest(string_split(clean_title, ' ')) AS word FROM {sql.CLEAN_DUMP} WHERE clean_title <> '')
GROUP BY word QUALIFY count(*) >= 0.0015::DOUBLE * sum(count(*)) OVER ()
"""
