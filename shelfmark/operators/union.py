"""Union the dump and the columnar sources into a single catalogue of all libraries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfmark.functions.ids import qualified_id
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.dump import (
    dump_fields,
    parse_fields,
    filter_record_lines,
    with_record_ids,
    with_row_numbers,
)
from shelfmark.schema import DUMP_LIBRARY, YEAR_RANGE

UNION_FIELDS = ("title", "creator", "publisher", "date")


def combine_catalogues(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Union and clean the records of all libraries, adding provenance. Records are not deduplicated."""
    dump_records = with_record_ids(
        with_row_numbers(parse_fields(filter_record_lines(lines)), lines)
    )
    combined = records.select("library", "local_id", *UNION_FIELDS).unionByName(
        dump_records.select(
            lit(DUMP_LIBRARY).alias("library"),
            col("id").alias("local_id"),
            *UNION_FIELDS,
        )
    )
    return clean_records(combined).select(
        col("library").alias("source_library"),
        qualified_id("library", "local_id").alias("id"),
        "clean_title",
        *UNION_FIELDS,
        *YEAR_RANGE,
    )


def all_holdings(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return every record's `library`, `clean_title` and year range, the columns needed to match holdings."""
    dump_records = dump_fields(lines, "title", "date").select(
        lit(DUMP_LIBRARY).alias("library"), "title", "date"
    )
    combined = records.select("library", "title", "date").unionByName(dump_records)
    return clean_records(combined).select("library", "clean_title", *YEAR_RANGE)
