"""Preprocessed warehouse inputs shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.matching.exact import with_holding_status
from shelfmark.operators.entries import clean_entries, fill_dittos
from shelfmark.operators.union import all_holdings
from shelfmark.sources.tables import read_tables


def entries_with_status(
    spark: SparkSession, warehouse: str, with_publishers: bool = False
) -> DataFrame:
    """Return cleaned entries with their holding status across all libraries and, optionally, `publisher_key`."""
    entries, lines, records = read_tables(
        spark, warehouse, "register_entries", "catalogue_lines", "library_records"
    )
    cleaned_entries = clean_entries(
        fill_dittos(entries) if with_publishers else entries
    )
    return with_holding_status(cleaned_entries, all_holdings(lines, records))
