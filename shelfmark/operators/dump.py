"""Parse catalogue dump lines into records with named fields and stable ids.

Input lines have a `file_name`, a `line_no` that orders them within the file, and a `line_text`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, size, transform, when

from shelfmark.functions.cells import after_key, cell_at, split_cells
from shelfmark.functions.ids import id_prefix, is_dump_file, qualified_id
from shelfmark.functions.text import empty_as_null
from shelfmark.operators.ordering import balanced_blocks, number_rows
from shelfmark.schema import DUMP_LIBRARY, FIELDS


def is_blank_line() -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return ~col("line_text").rlike(r"[^ \t]")


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Keep only record lines, i.e. the non-blank lines of `.txt` files."""
    return lines.filter(is_dump_file(col("file_name")) & ~is_blank_line())


def with_raw_cells(lines: DataFrame) -> DataFrame:
    """Add `written`, an array of the line's tab-separated cells, without truncation or padding."""
    return lines.withColumn("written", split_cells(col("line_text"), "\t"))


def with_cells(lines: DataFrame) -> DataFrame:
    """Add `cells`, truncated or padded to one per field with empty cells as null, and the original `cell_count`."""
    cells = array(
        *(empty_as_null(get("written", position)) for position in range(len(FIELDS)))
    )
    return with_raw_cells(lines).select(
        *lines.columns, cells.alias("cells"), size("written").alias("cell_count")
    )


def parse_fields(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the record's fields. Cells are mapped by position; their keys are not validated."""
    # Use a single transform: repeating the expression fifteen times generates a method too large for the JVM to compile.
    values = transform(split_cells(col("line_text"), "\t"), after_key)
    fields = {field: get("values", position) for position, field in enumerate(FIELDS)}
    return (
        lines.withColumn("values", values)
        .withColumns(fields)
        .drop("line_text", "values")
    )


def with_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """Add only the requested fields. Much cheaper than `parse_fields` when just one or two are needed."""
    cells = {
        field: cell_at(col("line_text"), "\t", FIELDS.index(field)) for field in fields
    }
    return lines.withColumns(cells).withColumns(
        {field: after_key(col(field)) for field in fields}
    )


def with_row_numbers(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `row_no`, the record's 0-based position within its file.

    Block boundaries are computed from the source `lines`, where `line_no` can be scanned without reading the text.
    """
    return number_rows(
        df, ["file_name"], ["line_no"], "row_no", balanced_blocks(lines, "line_no")
    )


def with_record_ids(numbered: DataFrame, skip_first_record: bool = False) -> DataFrame:
    """Add `id`, formatted as `<file prefix>:<row_no>`.

    Legacy exports treated each file's first record as a header. Set `skip_first_record` to reproduce
    their rows and ids.
    """
    if skip_first_record:
        numbered = numbered.filter(col("row_no") > 0).withColumn(
            "row_no", col("row_no") - 1
        )
    return numbered.withColumn(
        "id", qualified_id(id_prefix(col("file_name")), "row_no")
    )


def dump_records(lines: DataFrame, skip_first_record: bool = False) -> DataFrame:
    """Parse the records of all files into `file_name`, `line_no`, `row_no`, `id` and one column per field."""
    return parse_fields(
        with_record_ids(
            with_row_numbers(filter_record_lines(lines), lines), skip_first_record
        )
    )


def dump_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """Extract one or two fields from every record, omitting ids to avoid the row-numbering shuffle."""
    return with_fields(filter_record_lines(lines), *fields).drop("line_text")


def legacy_ids(lines: DataFrame, library: str = DUMP_LIBRARY) -> DataFrame:
    """Map each record's export `id` to its `legacy_id`, which is null if legacy exports skipped the record."""
    numbered = with_row_numbers(filter_record_lines(lines), lines)
    prefix = qualified_id(lit(library), id_prefix(col("file_name")))
    return numbered.select(
        "file_name",
        "line_no",
        qualified_id(prefix, "row_no").alias("id"),
        when(col("row_no") > 0, qualified_id(prefix, col("row_no") - 1)).alias(
            "legacy_id"
        ),
    )
