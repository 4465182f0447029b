"""Data quality checks to review before exporting a raw dump."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    count,
    count_if,
    get,
    ltrim,
    size,
    struct,
    when,
)

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.ids import content_digest, id_prefix, is_dump_file
from shelfmark.operators.dump import (
    is_blank_line,
    parse_fields,
    filter_record_lines,
    with_record_ids,
    with_row_numbers,
    with_raw_cells,
)
from shelfmark.operators.joins import lookup_join
from shelfmark.schema import FIELDS
from shelfmark.sources.scratch import materialise


def _is_misplaced(position: int) -> Column:
    return ~ltrim(get("written", position)).startswith(
        f"{FIELDS[position].capitalize()}:"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return record lines that positional parsing would misalign, truncate or leave incomplete, with diagnostics.

    A cell is misplaced unless it starts with the key expected at its position. Extra empty cells are allowed.
    """
    width = len(FIELDS)
    cell_count = size("written")
    extra_cells = F.slice("written", width + 1, cell_count)
    misplaced = array_remove(
        array(*(when(_is_misplaced(i), i + 1).otherwise(0) for i in range(width))), 0
    )
    diagnostics = {
        "cell_count": cell_count,
        "too_short": cell_count < width,
        "loses_text": array_join(extra_cells, "") != "",
        "misplaced_cells": size(misplaced),
        "first_misplaced": get(misplaced, 0),
    }
    checked = with_columns_no_inline(
        with_raw_cells(filter_record_lines(lines)), diagnostics
    ).drop("written")
    return checked.filter(
        col("too_short") | col("loses_text") | (col("misplaced_cells") > 0)
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts and `status`: `ignored`, `other_format`, `prefix_clash` or `ok`."""
    file_name = col("file_name")
    file_stats = materialise(
        lines.groupBy("file_name").agg(
            count("*").alias("line_count"),
            count_if(is_blank_line()).alias("blank_lines"),
            count_if(col("line_text").rlike(r'\A[ "]*Title:')).alias("title_lines"),
            when(is_dump_file(file_name), id_prefix(file_name)).alias("id_prefix"),
        )
    )
    status = (
        when(col("id_prefix").isNull(), "ignored")
        .when(col("title_lines") == 0, "other_format")
        .when(col("count") > 1, "prefix_clash")
        .otherwise("ok")
    )
    audited = lookup_join(
        file_stats, file_stats.groupBy("id_prefix").count(), ["id_prefix"], "left"
    )
    return audited.select(*file_stats.columns, status.alias("status"))


def find_duplicate_records(lines: DataFrame) -> DataFrame:
    """Return records that duplicate an earlier record on all fields, with the id of the first occurrence.

    Records are compared by digest to avoid shuffling their text.
    """
    digest = content_digest(*FIELDS).alias("content")
    digests = parse_fields(filter_record_lines(lines)).select(
        "file_name", "line_no", digest
    )
    records = materialise(with_record_ids(with_row_numbers(digests, lines)))
    duplicate_groups = (
        records.groupBy("content")
        .agg(
            F.min(struct("file_name", "line_no", "id")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    in_other_file = col("file_name") != col("original.file_name")
    duplicates = lookup_join(records, duplicate_groups, ["content"]).filter(
        in_other_file | (col("line_no") != col("original.line_no"))
    )
    return duplicates.select(
        "file_name",
        "line_no",
        "id",
        col("original.id").alias("original_id"),
        "copies",
        in_other_file.alias("other_file"),
    )
