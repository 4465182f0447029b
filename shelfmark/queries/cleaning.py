"""Queries that normalise titles, year ranges and names in library records for comparison."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.titles import normalise_text, strip_metadata
from shelfmark.functions.years import year_range
from shelfmark.operators.cleaning import (
    explode_year_mentions,
    recover_years,
    with_clean_title,
    with_year_summary,
)
from shelfmark.operators.creators import explode_creators
from shelfmark.queries import shared_sql as sql
from shelfmark.sources.tables import read_table


def strip_title_metadata(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lowercase each title and strip format tags, volume and edition words, and numbers."""
    records = read_table(spark, warehouse, "library_records")
    return records.select("record_id", strip_metadata("title").alias("stripped_title"))


STRIP_TITLE_METADATA_SQL = (
    f"SELECT record_id, {sql.stripped('title')} AS stripped_title FROM library_records"
)


def normalise_title_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """Convert titles and publishers to plain lowercase words, normalising ampersands and punctuation."""
    return read_table(spark, warehouse, "library_records").select(
        "record_id",
        normalise_text("title").alias("normal_title"),
        normalise_text("publisher").alias("normal_publisher"),
    )


NORMALISE_TITLE_TEXT_SQL = f"""
SELECT record_id, {sql.normalised("title")} AS normal_title, {sql.normalised("publisher")} AS normal_publisher
FROM library_records
"""


def clean_titles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each raw title with the clean title used as the join key between collections."""
    return with_clean_title(
        read_table(spark, warehouse, "library_records").select("record_id", "title")
    )


CLEAN_TITLES_SQL = f"SELECT record_id, title, clean_title FROM {sql.RECORDS}"


def year_mentions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract every year from each record's date and classify it as circa, questioned or unqualified."""
    return explode_year_mentions(
        read_table(spark, warehouse, "library_records"), "record_id"
    )


YEAR_MENTIONS_SQL = f"""
SELECT record_id, unnest(range(len({sql.year_mentions_sql("date", 1)})))::INT AS match_no,
       unnest({sql.year_mentions_sql("date", 1)}) AS circa_date,
       unnest({sql.year_mentions_sql("date", 2)}) AS question_date,
       unnest({sql.year_mentions_sql("date", 3)}) AS unqualified_date
FROM library_records
"""


def year_ranges(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the four summary years and the overall year range for each record's date."""
    dates = read_table(spark, warehouse, "library_records").select("record_id", "date")
    return with_year_summary(dates).withColumns(year_range("date")).drop("date")


YEAR_RANGES_SQL = f"""
FROM (SELECT record_id, {", ".join(sql.summary_years_sql("date"))}, {sql.year_columns_sql("date")} FROM library_records)
     AS years(record_id, question_date, circa_date, min_uq_date, max_uq_date, min_date, max_date)
"""


def recover_undated_years(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return undated records, inferring a year range from the publisher field or a partial date where possible."""
    return recover_years(read_table(spark, warehouse, "library_records"))


RECOVER_UNDATED_YEARS_SQL = f"""
SELECT record_id,
       CASE WHEN min_date IS NOT NULL THEN 'publisher' WHEN decade IS NOT NULL THEN 'decade'
            WHEN century IS NOT NULL THEN 'century' ELSE 'none' END AS basis,
       coalesce(min_date, decade, century) AS min_date, coalesce(max_date, decade + 9, century + 99) AS max_date
FROM (
    SELECT record_id, {sql.year_columns_sql("publisher")},
           try_cast(regexp_extract(date, '([0-9][0-9][0-9])-', 1) AS INT) * 10 AS decade,
           try_cast(regexp_extract(date, '([0-9][0-9])--', 1) AS INT) * 100 AS century
    FROM (SELECT record_id, publisher, date FROM {sql.RECORDS} WHERE min_date IS NULL)
)
"""


def split_creator_names(spark: SparkSession, warehouse: str) -> DataFrame:
    """Explode the creator field into one row per person or organisation, with name parts, life years and roles."""
    return explode_creators(read_table(spark, warehouse, "library_records"))
