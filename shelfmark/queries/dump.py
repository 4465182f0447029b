"""Queries that read and audit the raw catalogue dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.operators.dump import (
    dump_records,
    legacy_ids,
    filter_record_lines,
    with_cells,
)
from shelfmark.plans.quarantine import import_xml_sections, quarantine_faulty_lines
from shelfmark.plans.union_store import store_union_catalogue
from shelfmark.queries import shared_sql as sql
from shelfmark.reports.dump_audit import audit_files, find_duplicate_records
from shelfmark.schema import FIELDS
from shelfmark.sources.archive import restore_dump
from shelfmark.sources.dump_folder import read_dump
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table, read_tables

_FIFTEEN_CELLS = (
    "list_transform(range(1, 16), lambda place: nullif(written[place], ''))"
)


def scan_catalogue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the dump files from disk as rows of exactly 15 cells, numbered within each file."""
    folder = restore_dump(read_table(spark, warehouse, "catalogue_lines"))
    return with_cells(read_dump(spark, folder)).select("file_name", "row_no", "cells")


SCAN_CATALOGUE_SQL = (
    f"SELECT file_name, row_no, {_FIFTEEN_CELLS} AS cells FROM {sql.DUMP_LINES}"
)


def scan_ragged_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return record lines with extra or missing tabs, truncated or padded to 15 cells."""
    lines = with_cells(
        filter_record_lines(read_table(spark, warehouse, "catalogue_lines"))
    )
    return lines.filter(col("cell_count") != len(FIELDS)).select(
        "file_name", "line_no", "cell_count", "cells"
    )


SCAN_RAGGED_ROWS_SQL = f"""
SELECT file_name, line_no, len(written)::INT AS cell_count, {_FIFTEEN_CELLS} AS cells
FROM {sql.DUMP_LINES} WHERE len(written) <> 15
"""


def catalogue_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse all dump files into one table of named fields, with ids derived from file prefix and row number."""
    records = dump_records(read_table(spark, warehouse, "catalogue_lines"))
    return records.select("file_name", "line_no", "id", *FIELDS)


CATALOGUE_RECORDS_SQL = (
    f"SELECT file_name, line_no, id, {sql.FIELD_LIST} FROM {sql.DUMP_RECORDS}"
)


def legacy_id_crosswalk(spark: SparkSession, warehouse: str) -> DataFrame:
    """Map each record's id to its legacy export id, so that earlier match decisions stay usable."""
    return legacy_ids(read_table(spark, warehouse, "catalogue_lines"))


LEGACY_ID_CROSSWALK_SQL = f"""
SELECT file_name, line_no, 'NLS:' || id AS id,
       lag('NLS:' || id) OVER (PARTITION BY file_name ORDER BY line_no) AS legacy_id
FROM {sql.DUMP_RECORDS}
"""


def scan_xml_sections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse the dump's XML sections into the standard record fields, quarantining malformed lines."""
    lines = read_table(spark, warehouse, "catalogue_lines")
    return import_xml_sections(lines, new_scratch_path(spark, "xml_quarantine"))


def union_catalogue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store and return the cleaned union catalogue of all libraries, with provenance on every record."""
    lines, records = read_tables(spark, warehouse, "catalogue_lines", "library_records")
    return store_union_catalogue(
        lines, records, new_scratch_path(spark, "union_catalogue")
    )


UNION_CATALOGUE_SQL = (
    f"SELECT library AS source_library, * EXCLUDE (library) FROM {sql.ALL_RECORDS}"
)


def catalogue_line_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quarantine dump lines that positional parsing would corrupt and return their validation errors."""
    lines = read_table(spark, warehouse, "catalogue_lines")
    return quarantine_faulty_lines(
        lines, new_scratch_path(spark, "line_quarantine")
    ).drop("line_text")


CATALOGUE_LINE_QUARANTINE_SQL = f"""
SELECT file_name, line_no, len(written)::INT AS cell_count, len(written) < 15 AS too_short,
       len(list_filter(written[16:], lambda cell: cell <> '')) > 0 AS loses_text,
       len(misplaced)::INT AS misplaced_cells, misplaced[1]::INT AS first_misplaced
FROM (
    SELECT *, list_filter(range(1, 16), lambda place: NOT starts_with(
        ltrim(written[place], ' '), {[field.capitalize() + ":" for field in FIELDS]}[place]
    )) AS misplaced
    FROM {sql.DUMP_LINES}
)
WHERE too_short OR loses_text OR misplaced_cells > 0
"""


def catalogue_file_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Audit the dump files, flagging those that an export would skip, misparse or assign colliding ids."""
    return audit_files(read_table(spark, warehouse, "catalogue_lines"))


CATALOGUE_FILE_AUDIT_SQL = rf"""
SELECT *, CASE WHEN id_prefix IS NULL THEN 'ignored' WHEN title_lines = 0 THEN 'other_format'
               WHEN count(*) OVER (PARTITION BY id_prefix) > 1 THEN 'prefix_clash' ELSE 'ok' END AS status
FROM (
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (regexp_full_match(line_text, '[ \t]*')) AS blank_lines,
           count(*) FILTER (starts_with(ltrim(line_text, ' "'), 'Title:')) AS title_lines,
           if(ends_with(file_name, '.txt'), {sql.ID_PREFIX}, NULL) AS id_prefix
    FROM catalogue_lines GROUP BY file_name
)
"""


def repeated_catalogue_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find duplicates of earlier dump records, within or across files. These inflate export row counts."""
    return find_duplicate_records(read_table(spark, warehouse, "catalogue_lines"))


REPEATED_CATALOGUE_RECORDS_SQL = f"""
SELECT file_name, line_no, id, first_value(id) OVER earliest AS original_id,
       count(*) OVER (PARTITION BY {sql.FIELD_LIST}) AS copies,
       first_value(file_name) OVER earliest <> file_name AS other_file
FROM {sql.DUMP_RECORDS}
WINDOW earliest AS (PARTITION BY {sql.FIELD_LIST} ORDER BY file_name, line_no)
QUALIFY row_number() OVER earliest > 1
"""
