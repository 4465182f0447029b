"""Data quality reports on how well library records and cleaning rules support matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    sha2,
    translate,
    trim,
    when,
    zeroifnull,
)

from shelfmark.functions.names import surname_key
from shelfmark.functions.text import normalise_code, has_text, trim_or_empty
from shelfmark.functions.years import EXPORT_YEARS, extract_years
from shelfmark.matching.exact import has_title
from shelfmark.operators.cleaning import (
    clean_records,
    with_clean_title,
    with_year_range,
)
from shelfmark.schema import FIELDS, YEAR_RANGE

_DIGEST_LENGTH = 64
_NON_ASCII_LETTER = r"[[\p{L}\p{M}]&&[^\x00-\x7f]]"


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, blank, populated and distinct value counts and the maximum length per library and field."""
    cells = records.unpivot("library", list(FIELDS), "field_name", "value").withColumn(
        "value", trim("value")
    )
    length = col("length")
    row_count = col("count")
    # Group long values by digest to avoid shuffling full descriptions.
    value_key = when(length < _DIGEST_LENGTH, col("value")).otherwise(
        sha2("value", 256)
    )
    counts = (
        cells.withColumn("length", F.length("value"))
        .groupBy("library", "field_name", "length", value_key)
        .count()
    )
    return counts.groupBy("library", "field_name").agg(
        F.sum(when(length.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(when(length == 0, row_count).otherwise(0)).alias("blank_count"),
        F.sum(when(length > 0, row_count).otherwise(0)).alias("filled_count"),
        count_if(length > 0).alias("distinct_values"),
        zeroifnull(F.max(length)).alias("max_length"),
    )


def profile_date_patterns(records: DataFrame) -> DataFrame:
    """Count records by date pattern (digits masked as 9) and flag whether each pattern contains a year."""
    pattern = translate(trim_or_empty("date"), "012345678", "999999999")
    return (
        records.withColumn("date_pattern", pattern)
        .groupBy("date_pattern")
        .agg(
            count("*").alias("record_count"),
            count_distinct("library").alias("library_count"),
            col("date_pattern").contains("9999").alias("dated"),
            F.min(trim_or_empty("date")).alias("example"),
        )
    )


def find_year_mismatches(records: DataFrame) -> DataFrame:
    """Return records whose export would clamp `min_date` upwards, lose `max_date`, or ignore a year in `date`."""
    min_year = col("min_date")
    max_year = col("max_date")
    years = extract_years("date")
    flagged = with_year_range(records).select(
        "record_id",
        "date",
        *YEAR_RANGE,
        (min_year < EXPORT_YEARS[0]).alias("min_raised"),
        (~max_year.between(*EXPORT_YEARS)).alias("year_lost"),
        ((array_min(years) < min_year) | (array_max(years) > max_year)).alias(
            "mention_ignored"
        ),
    )
    return flagged.filter(col("min_raised") | col("year_lost") | col("mention_ignored"))


def measure_cleaning_loss(records: DataFrame) -> DataFrame:
    """Count titles that are blank, emptied by cleaning, or lose non-ASCII letters, per library and language."""
    has_raw_title = has_text("title")
    return (
        with_clean_title(records)
        .groupBy("library", normalise_code("language").alias("language_code"))
        .agg(
            count("*").alias("record_count"),
            count_if(~has_raw_title).alias("blank_titles"),
            count_if(has_raw_title & ~has_title()).alias("emptied_titles"),
            count_if(has_title() & col("title").rlike(_NON_ASCII_LETTER)).alias(
                "damaged_titles"
            ),
        )
    )


def find_ambiguous_titles(records: DataFrame) -> DataFrame:
    """Return clean titles that have two or more creator surnames and so cannot uniquely identify a work."""
    titled_records = (
        clean_records(records)
        .filter(has_title())
        .withColumn("surname", surname_key("creator"))
    )
    title_stats = titled_records.groupBy("clean_title").agg(
        count("*").alias("record_count"),
        count_distinct("title").alias("spelling_count"),
        count_distinct("surname").alias("surname_count"),
        count_distinct("library").alias("library_count"),
        F.min("min_date").alias("first_year"),
        F.max("max_date").alias("last_year"),
    )
    return title_stats.filter(col("surname_count") >= 2)
