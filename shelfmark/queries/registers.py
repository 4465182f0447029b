"""Queries that read, export, clean and audit the transcribed copyright registers."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.entries import clean_entries, fill_dittos, with_entry_ids
from shelfmark.operators.register_files import check_headers, register_rows
from shelfmark.plans.register_export import validate_register_files, export_registers
from shelfmark.plans.register_lines import RegisterLineStore
from shelfmark.queries import shared_sql as sql
from shelfmark.reports.register_audit import (
    audit_pages,
    find_serials,
    sample_for_proofreading,
)
from shelfmark.schema import REGISTER_HEADERS, REQUIRED_HEADERS
from shelfmark.sources.archive import restore_register_files
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table

_CELL = r'(?:"(?:[^"]|"")*"|[^,\n]*)'
_PARSED_FILES = rf"""(
    SELECT *, coalesce({sql.split_cells_sql("csv_rows[1]", ",")}, []) AS headers
    FROM (
        SELECT file_name, list_filter(list_transform(
            regexp_extract_all(regexp_replace(csv_text, '^\x{{feff}}', '') || chr(10), '{_CELL}(?:,{_CELL})*\r?\n'),
            lambda csv_row: regexp_replace(csv_row, '\r?\n$', '')
        ), lambda csv_row: trim(csv_row, ' ') <> '') AS csv_rows
        FROM register_files
    )
)"""
_BY_HEADER = ", ".join(
    f"nullif(written[list_position(headers, '{header}')], '') AS {name}"
    for header, name in REGISTER_HEADERS.items()
)


def register_header_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check each register file for the six required headers and report any missing or extra ones."""
    header_checks = check_headers(read_table(spark, warehouse, "register_files"))
    return header_checks.select(
        "file_name", "accepted", "missing_headers", "extra_headers"
    )


REGISTER_HEADER_CHECK_SQL = f"""
SELECT file_name, list_has_all(headers, {list(REQUIRED_HEADERS)}) AS accepted,
       list_filter({list(REQUIRED_HEADERS)}, lambda h: NOT list_contains(headers, h)) AS missing_headers,
       list_filter(headers, lambda h: NOT list_contains({list(REQUIRED_HEADERS)}, h)) AS extra_headers
FROM {_PARSED_FILES}
"""


def scan_register(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read register files from disk into one DataFrame using each file's own header. Rejected files are reported."""
    input_paths = [
        restore_register_files(read_table(spark, warehouse, "register_files"))
    ]
    return register_rows(
        validate_register_files(
            spark, input_paths, new_scratch_path(spark, "intake"), strict=False
        )
    )


SCAN_REGISTER_SQL = f"""
SELECT file_name, row_no, {_BY_HEADER}
FROM (
    SELECT *, {sql.split_cells_sql("csv_row", ",")} AS written
    FROM (
        SELECT file_name, headers, unnest(range(len(csv_rows) - 1)) AS row_no, unnest(csv_rows[2:]) AS csv_row
        FROM {_PARSED_FILES} WHERE list_has_all(headers, {list(REQUIRED_HEADERS)})
    )
)
"""


def register_export_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export each valid register file as an import-ready CSV and return the exported rows."""
    input_paths = [
        restore_register_files(read_table(spark, warehouse, "register_files"))
    ]
    return export_registers(
        spark, input_paths, new_scratch_path(spark, "exports"), strict=False
    ).rows


REGISTER_EXPORT_JOB_SQL = f"""
SELECT file_name, row_no, register || ':' || row_no AS id, * EXCLUDE (file_name, row_no),
       {sql.cleaned("title")} AS clean_title
FROM ({SCAN_REGISTER_SQL})
"""


def clean_register_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each loaded register entry with its export id, register year and clean title."""
    entries = clean_entries(
        with_entry_ids(read_table(spark, warehouse, "register_entries"))
    )
    return entries.select("entry_id", "id", "entry_year", "clean_title")


CLEAN_REGISTER_ENTRIES_SQL = f"""
SELECT entry_id, register_year || ':' || (row_number() OVER (PARTITION BY file_name ORDER BY entry_id) - 1) AS id,
       entry_year, clean_title
FROM {sql.ENTRIES}
"""


def register_ditto_fill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Forward-fill publishers recorded as ditto marks and add a normalised publisher key for comparison."""
    entries = fill_dittos(read_table(spark, warehouse, "register_entries"))
    return entries.select(
        "entry_id", "source_entry_id", "filled_publisher", "publisher_key"
    )


REGISTER_DITTO_FILL_SQL = f"""
SELECT entry_id, named.entry_id AS source_entry_id, named.publisher AS filled_publisher, publisher_key
FROM {sql.ENTRIES}
"""


def register_line_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert transcriptions by register line, archive superseded versions and return the current rows."""
    store = RegisterLineStore(spark, new_scratch_path(spark, "register_lines"))
    store.load(read_table(spark, warehouse, "register_entries"))
    return store.current()


REGISTER_LINE_UPSERT_SQL = f"""
SELECT entry_id, file_name, page, line, book_title, publisher, count(*) OVER same AS versions,
       count(DISTINCT clean_title) OVER same > 1 AS titles_differ
FROM (SELECT *, {sql.parse_number_sql("page_in_pdf")} AS page, {sql.parse_number_sql("line_number")} AS line FROM {sql.ENTRIES})
WINDOW same AS (PARTITION BY file_name, page, line, if(page IS NULL OR line IS NULL, entry_id, NULL))
QUALIFY entry_id = max(entry_id) OVER same
"""


def register_page_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count each page's missing, duplicate and unparseable line numbers, and the pages skipped before it."""
    return audit_pages(read_table(spark, warehouse, "register_entries"))


REGISTER_PAGE_AUDIT_SQL = f"""
SELECT file_name, page, count(*) AS entry_count, count(*) - count(line) AS unreadable_lines,
       max(line) AS last_line, coalesce(max(line), 0) - count(DISTINCT nullif(line, 0)) AS missing_lines,
       count(line) - count(DISTINCT line) AS repeated_lines,
       coalesce(page - lag(page) OVER (PARTITION BY file_name ORDER BY page) - 1, 0) AS pages_skipped
FROM (
    SELECT file_name, {sql.parse_number_sql("page_in_pdf")} AS page, {sql.parse_number_sql("line_number")} AS line
    FROM register_entries
)
WHERE page IS NOT NULL GROUP BY file_name, page
"""


def transcription_check_sample(
    spark: SparkSession, warehouse: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 2% random sample of each file's entries for proofreading against the page images."""
    return sample_for_proofreading(
        read_table(spark, warehouse, "register_entries"), seed
    )


def serial_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group the separately registered issues and volumes of each publication into one serial run."""
    return find_serials(read_table(spark, warehouse, "register_entries"))


SERIAL_RUNS_SQL = f"""
SELECT entry_year, publisher_key, clean_title, count(*) AS entry_count,
       count(DISTINCT nullif(regexp_extract_all(book_title, '[0-9]+'), [])) AS issue_count,
       count(DISTINCT file_name) AS file_count, min(entry_id) AS first_entry_id
FROM {sql.ENTRIES}
WHERE entry_year IS NOT NULL AND publisher_key IS NOT NULL AND clean_title <> ''
GROUP BY entry_year, publisher_key, clean_title HAVING issue_count >= 2
"""
