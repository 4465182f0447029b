"""Match raw register files against raw dump files to list which registered books are in the catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from shelfmark.functions.ids import qualified_id
from shelfmark.matching.exact import aggregate_title_spans, with_match_summary
from shelfmark.operators.cleaning import clean_records
from shelfmark.operators.dump import with_fields, with_record_ids
from shelfmark.operators.entries import with_entry_year
from shelfmark.operators.register_files import register_export_rows
from shelfmark.plans.register_export import validate_register_files
from shelfmark.schema import DUMP_LIBRARY, YEAR_RANGE
from shelfmark.sources.delimited import write_delimited
from shelfmark.sources.dump_folder import (
    SCAN_POSITION_COLUMNS,
    assign_row_numbers,
    scan_dump,
)
from shelfmark.sources.scratch import materialise, stage_table


def write_match_list(
    spark: SparkSession,
    dump_folder: str,
    register_files: Sequence[str],
    output_folder: str,
    library: str = DUMP_LIBRARY,
    strict: bool = True,
) -> DataFrame:
    """Write `<output_folder>/matches.tsv`, one row per register row whether matched or not, and return it.

    `first_match_id` is the export id of the first match in dump order. For `strict`, see
    `validate_register_files`.
    """
    scanned_lines = scan_dump(spark, dump_folder)
    register_rows = register_export_rows(
        validate_register_files(spark, register_files, output_folder, strict)
    )
    entry_columns = ["file_name", "row_no", "id", "clean_title"]
    entries = materialise(
        with_entry_year(register_rows, "register").select(*entry_columns, "entry_year")
    )

    match_keys = clean_records(with_fields(scanned_lines, "title", "date")).select(
        *SCAN_POSITION_COLUMNS, "clean_title", *YEAR_RANGE
    )
    records = with_record_ids(
        assign_row_numbers(stage_table(match_keys, "match_keys")).rows
    ).withColumns(
        {"library": lit(library), "record_id": struct("file_name", "row_no", "id")}
    )
    first_match_id = qualified_id(lit(library), "first_record_id.id").alias(
        "first_match_id"
    )
    matches = materialise(
        with_match_summary(entries, aggregate_title_spans(records)).select(
            *entry_columns, "match_count", first_match_id
        )
    )
    write_delimited(matches, f"{output_folder}/matches.tsv")
    return matches
