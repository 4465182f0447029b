"""Audits of transcribed registers: page gap checks, proofreading samples and serial detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract_all,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.functions.text import empty_as_null
from shelfmark.operators.entries import (
    clean_entries,
    fill_dittos,
    is_matchable,
    parse_number,
)
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import forward_fill, number_rows
from shelfmark.sources.scratch import materialise

ENTRIES_PER_SAMPLED_ROW = 50

# Each file's entries are ranked in 2^10 buckets, taken from the top bits of the hash.
_HASH_BUCKET_SHIFT = 64 - 10


def audit_pages(entries: DataFrame) -> DataFrame:
    """Count missing, duplicate and unparseable lines per file and parseable page, plus pages skipped before it."""
    positions = entries.select(
        "file_name",
        parse_number("page_in_pdf").alias("page"),
        parse_number("line_number").alias("line"),
    )
    line, row_count = col("line"), col("count")
    pages = (
        positions.dropna(subset="page")
        .groupBy("file_name", "page", "line")
        .count()
        .groupBy("file_name", "page")
        .agg(
            F.sum(row_count).alias("entry_count"),
            F.sum(when(line.isNull(), row_count).otherwise(0)).alias(
                "unreadable_lines"
            ),
            F.max(line).alias("last_line"),
            (zeroifnull(F.max(line)) - count_if(line > 0)).alias("missing_lines"),
            F.sum(when(line.isNotNull(), row_count - 1).otherwise(0)).alias(
                "repeated_lines"
            ),
        )
    )
    with_previous_page = forward_fill(
        materialise(pages), ["file_name"], ["page"], col("page"), "previous_page"
    )
    pages_skipped = zeroifnull(col("page") - col("previous_page") - 1)
    return with_previous_page.select(
        *pages.columns, pages_skipped.alias("pages_skipped")
    )


def sample_for_proofreading(
    entries: DataFrame, seed: int = 0, one_in_n: int = ENTRIES_PER_SAMPLED_ROW
) -> DataFrame:
    """Randomly sample `1 / one_in_n` of each file's entries, rounded up, and add their sampling `weight`.

    Entries are ranked by a hash of the seed and entry id, so the sample is independent of partitioning.
    """
    hashed = entries.select(
        "entry_id",
        "file_name",
        "book_title",
        xxhash64(lit(seed), "entry_id").alias("draw"),
    )
    ranked = number_rows(
        hashed, ["file_name"], ["draw"], "place", shiftright("draw", _HASH_BUCKET_SHIFT)
    )
    sample_size = ceil(col("count") / one_in_n)
    sample = lookup_join(
        ranked, entries.groupBy("file_name").count(), ["file_name"]
    ).filter(col("place") < sample_size)
    return sample.select(
        "entry_id",
        "file_name",
        "book_title",
        (col("count") / sample_size).alias("weight"),
    )


def find_serials(entries: DataFrame) -> DataFrame:
    """Return titles registered with two or more distinct issue numbers by the same publisher in the same year."""
    issue_key = empty_as_null(
        array_join(regexp_extract_all("book_title", lit("[0-9]+"), 0), " ")
    )
    issues = (
        clean_entries(fill_dittos(entries))
        .filter(is_matchable())
        .dropna(subset="publisher_key")
    )
    title_stats = issues.groupBy("entry_year", "publisher_key", "clean_title").agg(
        count("*").alias("entry_count"),
        count_distinct(issue_key).alias("issue_count"),
        count_distinct("file_name").alias("file_count"),
        F.min("entry_id").alias("first_entry_id"),
    )
    return title_stats.filter(col("issue_count") >= 2)
