"""Queries that replay warehouse history through the streaming jobs, restarting each job between batches."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.config import ExportConfig
from shelfmark.queries import shared_sql as sql
from shelfmark.queries.exports import CATALOGUE_EXPORT_JOB_SQL
from shelfmark.queries.matching import EXACT_TITLE_MATCHES_SQL
from shelfmark.queries.registers import (
    REGISTER_EXPORT_JOB_SQL,
    REGISTER_HEADER_CHECK_SQL,
)
from shelfmark.schema import FIELDS
from shelfmark.sources.archive import restore_dump
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table, read_tables
from shelfmark.streaming.exports import CatalogueExportStream, RegisterIntake
from shelfmark.streaming.inbox import deliver_in_batches, create_inbox, replay
from shelfmark.streaming.matches import EntryMatchStream, FoundEntryAlerts
from shelfmark.streaming.monitors import (
    DuplicateIdWatch,
    RegisterCountStream,
    ReviewProgress,
)


def stream_catalogue_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deliver the dump files to a watched folder in batches and return the per-register exports."""
    config = ExportConfig.from_table(read_table(spark, warehouse, "register_years"))
    staging_dir = restore_dump(read_table(spark, warehouse, "catalogue_lines"))
    inbox = create_inbox(spark)
    job = CatalogueExportStream(
        spark, inbox, new_scratch_path(spark, "exports"), config
    )
    return deliver_in_batches(job, job.arrivals(), staging_dir, inbox)


_EMPTY_AS_NULL = ", ".join(
    f"""nullif("{name}", '') AS "{name}" """ for name in ("clean_title", *FIELDS)
)
STREAM_CATALOGUE_EXPORT_SQL = (
    f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ({CATALOGUE_EXPORT_JOB_SQL})"
)


def stream_register_intake(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the register files, exporting or rejecting each one, and return the ingestion log."""
    job = RegisterIntake(spark, new_scratch_path(spark, "intake"))
    return replay(job, read_table(spark, warehouse, "register_files"), "received_at")


STREAM_REGISTER_INTAKE_SQL = f"""
SELECT file_name, received_at::DATE AS received_on, if(accepted, 'exported', 'refused') AS status,
       missing_headers, count(row_no) AS exported_rows,
       count(row_no) FILTER (coalesce(clean_title, '') = '') AS untitled_rows
FROM register_files JOIN ({REGISTER_HEADER_CHECK_SQL}) USING (file_name)
LEFT JOIN ({REGISTER_EXPORT_JOB_SQL}) USING (file_name)
GROUP BY ALL
"""


def stream_entry_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the register entries and return the libraries that already hold each book."""
    job = EntryMatchStream(
        read_table(spark, warehouse, "library_records"),
        new_scratch_path(spark, "entry_matches"),
    )
    return replay(job, read_table(spark, warehouse, "register_entries"), "entry_id")


STREAM_ENTRY_MATCHES_SQL = f"""
SELECT entry_id, e.clean_title, count(record_id) AS match_count,
       list_sort(list_distinct(list(library))) AS holders, min(record_id) AS first_record_id
FROM {sql.ENTRIES} e LEFT JOIN {sql.RECORDS} r ON {sql.MATCH_CONDITION} GROUP BY entry_id, e.clean_title
"""


def stream_found_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return alerts for previously unmatched entries that match a record in the change feed."""
    entries, records = read_tables(
        spark, warehouse, "register_entries", "library_records"
    )
    job = FoundEntryAlerts(entries, records, new_scratch_path(spark, "alerts"))
    return replay(job, read_table(spark, warehouse, "record_changes"), "received_at")


STREAM_FOUND_ENTRIES_SQL = f"""
SELECT entry_id, count(*) OVER (PARTITION BY entry_id) AS find_count, change_id, record_id, library, changed_at
FROM {sql.ENTRIES} e
JOIN {sql.with_cleaning_sql("(SELECT DISTINCT * FROM record_changes WHERE change_kind = 'upsert')")} r ON {sql.MATCH_CONDITION}
WHERE entry_id NOT IN (SELECT entry_id FROM ({EXACT_TITLE_MATCHES_SQL}))
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at, change_id) = 1
"""


def stream_register_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count candidate records per register and library, before and after applying the change feed."""
    tables = read_tables(
        spark, warehouse, "library_records", "register_years", "libraries"
    )
    job = RegisterCountStream(*tables, new_scratch_path(spark, "register_counts"))
    return replay(job, read_table(spark, warehouse, "record_changes"), "received_at")


STREAM_REGISTER_COUNTS_SQL = f"""
SELECT register, library, count(*) FILTER (NOT changed) AS initial_records,
       count(*) FILTER (changed) AS current_records
FROM (FROM register_years, libraries) LEFT JOIN (
    SELECT register, library, false AS changed FROM {sql.taken(sql.RECORDS)}
    UNION ALL SELECT register, library, true FROM {sql.taken(sql.CHANGED_RECORDS)}
) USING (register, library)
GROUP BY register, library
"""


def stream_duplicate_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stream the library records and return the local ids that are duplicated within a library."""
    job = DuplicateIdWatch(spark, new_scratch_path(spark, "duplicate_ids"))
    return replay(job, read_table(spark, warehouse, "library_records"), "record_id")


STREAM_DUPLICATE_IDS_SQL = f"""
SELECT library, local_id, count(*) AS occurrences, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, count(DISTINCT clean_title) AS title_count
FROM {sql.RECORDS} GROUP BY library, local_id HAVING occurrences > 1
"""


def stream_review_progress(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count match reviews per day and reviewer from a stream with duplicate and late-arriving events."""
    job = ReviewProgress(spark, new_scratch_path(spark, "review_progress"))
    return replay(job, read_table(spark, warehouse, "match_reviews"), "received_at")


STREAM_REVIEW_PROGRESS_SQL = """
SELECT reviewed_at::DATE AS review_day, coalesce(reviewer, '') AS reviewer, count(*) AS review_count,
       count(*) FILTER (decision = 'confirmed') AS confirmed_count,
       count(*) FILTER (decision = 'rejected') AS rejected_count,
       count(*) FILTER (received_at > reviewed_at + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM match_reviews) GROUP BY 1, 2
"""
