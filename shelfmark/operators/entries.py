"""Clean register entries loaded as raw cells. `entry_id` orders the rows within a file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.ids import qualified_id
from shelfmark.functions.text import empty_as_null, normalise_code, has_text
from shelfmark.functions.titles import normalise_text
from shelfmark.functions.years import extract_label_year
from shelfmark.operators.cleaning import with_clean_title
from shelfmark.operators.ordering import forward_fill, number_rows

# Values that clerks used to mean "the same publisher as above".
DITTO_MARKS = ("do", "do.", "ditto", '"')


def parse_number(col_name: str) -> Column:
    """Parse a page or line number as an integer; null unless it is one to nine digits, optionally space-padded."""
    return when(col(col_name).rlike(r"\A *[0-9]{1,9} *\z"), col(col_name)).cast("int")


def with_entry_year(entries: DataFrame, label_col: str = "register_year") -> DataFrame:
    """Add `entry_year`, extracted from the register's label."""
    return with_columns_no_inline(
        entries, {"entry_year": extract_label_year(label_col)}
    )


def clean_entries(entries: DataFrame) -> DataFrame:
    """Add the match keys `entry_year` and `clean_title`."""
    return with_clean_title(with_entry_year(entries), "book_title")


def is_matchable() -> Column:
    """Return whether a cleaned entry has both a year and a title to match on."""
    return col("entry_year").isNotNull() & (col("clean_title") != "")


def with_entry_ids(entries: DataFrame) -> DataFrame:
    """Add `id`, built from the raw label and the entry's 0-based position in its file, counted across all labels."""
    numbered = number_rows(entries, ["file_name"], ["entry_id"], "_row_no")
    return numbered.withColumn("id", qualified_id("register_year", "_row_no")).drop(
        "_row_no"
    )


def _is_ditto() -> Column:
    return normalise_code("publisher").isin(*DITTO_MARKS)


def explicit_publisher() -> Column:
    """Return the entry's own normalised publisher, or null for a ditto mark or a blank."""
    return when(~_is_ditto(), empty_as_null(normalise_text("publisher")))


def fill_dittos(entries: DataFrame) -> DataFrame:
    """Resolve each entry's publisher, adding `source_entry_id`, `filled_publisher` and `publisher_key`.

    Ditto marks are forward-filled from the last explicit publisher in the file, with no lookback limit.
    Blank cells, and ditto marks with no preceding publisher, resolve to null.
    """
    is_ditto = _is_ditto()
    explicit_source = when(
        has_text("publisher") & ~is_ditto, struct("entry_id", "publisher")
    )
    filled = forward_fill(
        entries, ["file_name"], ["entry_id"], explicit_source, "_source"
    )
    resolved = filled.withColumn(
        "_source", when(is_ditto, col("_source")).otherwise(explicit_source)
    ).select(
        *entries.columns,
        col("_source.entry_id").alias("source_entry_id"),
        col("_source.publisher").alias("filled_publisher"),
    )
    keyed = with_columns_no_inline(
        resolved, {"publisher_key": normalise_text("filled_publisher")}
    )
    return keyed.withColumn("publisher_key", empty_as_null("publisher_key"))
