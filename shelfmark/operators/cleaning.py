"""Normalise titles and extract year ranges for catalogue records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode, regexp_extract_all, when

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.text import extract_number
from shelfmark.functions.titles import clean_title
from shelfmark.functions.years import (
    YEAR_PATTERN_GROUPS,
    YEAR_PATTERN,
    is_undated,
    year_range,
    year_summary,
)
from shelfmark.schema import YEAR_RANGE

# Regex pattern and span in years for dates that give only their leading digits.
PARTIAL_DATES = {"decade": ("([0-9]{3})-", 10), "century": ("([0-9]{2})--", 100)}


def with_clean_title(df: DataFrame, title_col: str = "title") -> DataFrame:
    """Add `clean_title` and keep the original title column."""
    return with_columns_no_inline(df, {"clean_title": clean_title(title_col)})


def with_year_range(records: DataFrame) -> DataFrame:
    """Add `min_date` and `max_date`, the bounds of the year range parsed from `date`."""
    return with_columns_no_inline(records, year_range("date"))


def clean_records(records: DataFrame) -> DataFrame:
    """Add the year range and the clean title. Rows removed by a downstream year filter skip title cleaning."""
    return with_clean_title(with_year_range(records))


def with_year_summary(records: DataFrame) -> DataFrame:
    """Add the four year columns from which the range is derived. Records without a year are kept."""
    return records.withColumns(year_summary("date"))


def explode_year_mentions(records: DataFrame, key_col: str) -> DataFrame:
    """Return one row per year in `date`, numbered from 0, with the year in the column for its kind."""
    mentions = regexp_extract_all("date", lit(YEAR_PATTERN), 0)
    year_cols = [
        extract_number("mention", YEAR_PATTERN, group).alias(kind)
        for kind, group in YEAR_PATTERN_GROUPS.items()
    ]
    return records.select(
        key_col, posexplode(mentions).alias("match_no", "mention")
    ).select(key_col, "match_no", *year_cols)


def recover_years(records: DataFrame) -> DataFrame:
    """Infer each undated record's year range from its publisher or a partial date, with the source in `basis`."""
    undated = with_year_range(records).filter(is_undated())
    recovered = undated.withColumns(year_range("publisher")).withColumn(
        "basis", when(~is_undated(), "publisher")
    )
    for basis, (pattern, span) in PARTIAL_DATES.items():
        start = extract_number("date", pattern) * span
        fallbacks = {
            "basis": when(start.isNotNull(), basis),
            "min_date": start,
            "max_date": start + span - 1,
        }
        recovered = recovered.withColumns(
            {name: coalesce(name, value) for name, value in fallbacks.items()}
        )
    return recovered.select("record_id", "basis", *YEAR_RANGE).fillna({"basis": "none"})
