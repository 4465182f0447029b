"""Queries that run the catalogue export jobs on the warehouse's archived deliveries."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmark.config import ExportConfig
from shelfmark.operators.cleaning import with_clean_title, with_year_range
from shelfmark.operators.dump import dump_records
from shelfmark.operators.exports import format_for_import
from shelfmark.operators.selection import filter_year_window, clamp_min_year
from shelfmark.plans.catalogue_export import count_snapshot_rows, export_catalogue
from shelfmark.plans.library_export import (
    LibraryExportResult,
    export_libraries,
    write_manifest,
)
from shelfmark.plans.resumable_export import resume_catalogue_export
from shelfmark.queries import shared_sql as sql
from shelfmark.schema import CLEANED_COLUMNS, DUMP_LIBRARY, YEAR_RANGE
from shelfmark.sources.archive import restore_dump
from shelfmark.sources.dump_folder import list_dump_files
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table

# Fields not used by the matching database.
UNUSED_FIELDS = ("format", "rights", "coverage")


def build_export_sql(
    records: str, library: str, local_id: str, exclude: Sequence[str] = ()
) -> str:
    """Build the SQL that selects export rows from a relation of cleaned records."""
    columns = (
        sql.export_date_sql(name) if name in YEAR_RANGE else f'"{name}"'
        for name in CLEANED_COLUMNS
        if name not in exclude
    )
    return f"""
    SELECT {library} || ':' || {local_id} AS id, {", ".join(columns)}, {library} AS source_library, register
    FROM {sql.taken(records)}
    """


def _config(spark: SparkSession, warehouse: str) -> ExportConfig:
    return ExportConfig.from_table(read_table(spark, warehouse, "register_years"))


def _prepare_folders(spark: SparkSession, warehouse: str) -> tuple[str, str]:
    return restore_dump(
        read_table(spark, warehouse, "catalogue_lines")
    ), new_scratch_path(spark, "exports")


def catalogue_export_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Convert the dump files into one import-ready export per register and return the exported rows."""
    return export_catalogue(
        spark, *_prepare_folders(spark, warehouse), _config(spark, warehouse)
    ).rows


CATALOGUE_EXPORT_JOB_SQL = build_export_sql(sql.CLEAN_DUMP, "'NLS'", "id")


def legacy_catalogue_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reproduce the rows and ids of legacy catalogue exports, which dropped each file's first record."""
    config = replace(_config(spark, warehouse), skip_first_record=True)
    return export_catalogue(spark, *_prepare_folders(spark, warehouse), config).rows


LEGACY_CATALOGUE_EXPORT_SQL = build_export_sql(
    f"(FROM {sql.CLEAN_DUMP} WHERE row_no > 0)",
    "'NLS'",
    "prefix || ':' || (row_no - 1)",
)


def catalogue_stage_snapshots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the catalogue export in debug mode and return row counts for each intermediate snapshot."""
    export = export_catalogue(
        spark,
        *_prepare_folders(spark, warehouse),
        _config(spark, warehouse),
        debug=True,
    )
    return count_snapshot_rows(spark, export.snapshots)


CATALOGUE_STAGE_SNAPSHOTS_SQL = f"""
WITH compiled AS {sql.CLEAN_DUMP}
SELECT unnest(['columnar', 'clean_titles', 'processed_dates', 'cleaned_dates', 'compiled']) AS snapshot,
       count(*) AS row_count, count(DISTINCT id) AS id_count
FROM compiled
UNION ALL
SELECT 'datetypes', count(*), count(DISTINCT id) FROM (SELECT id, unnest({sql.year_mentions_sql("date", 1)}) FROM compiled)
UNION ALL
SELECT 'filtered_' || register, count(id), count(DISTINCT id)
FROM register_years LEFT JOIN {sql.taken("compiled")} USING (register) GROUP BY register
"""


def catalogue_export_resume(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stop the catalogue export halfway, resume it, then rerun it. Return row statistics per file and register."""
    config = _config(spark, warehouse)
    input_folder, output_folder = _prepare_folders(spark, warehouse)
    half_file_count = math.ceil(len(list_dump_files(spark, input_folder)) / 2)
    resume_catalogue_export(
        spark,
        input_folder,
        output_folder,
        config,
        files_per_step=half_file_count,
        max_steps=1,
    )
    resume_catalogue_export(spark, input_folder, output_folder, config)
    return resume_catalogue_export(
        spark, input_folder, output_folder, config
    ).rows_by_file()


CATALOGUE_EXPORT_RESUME_SQL = f"""
SELECT file_name, register, count(row_no) AS exported_rows, min(row_no) AS first_row, max(row_no) AS last_row
FROM (SELECT DISTINCT file_name, register FROM catalogue_lines, register_years WHERE ends_with(file_name, '.txt'))
LEFT JOIN {sql.taken(sql.CLEAN_DUMP)} USING (file_name, register)
GROUP BY file_name, register
"""


def format_library_export(
    spark: SparkSession, warehouse: str, register: str = "1863b", year: int = 1863
) -> DataFrame:
    """Preview one register's dump export without writing it, validating ids and dropping unused fields."""
    records = with_year_range(
        dump_records(read_table(spark, warehouse, "catalogue_lines"))
    )
    selected = with_clean_title(
        clamp_min_year(filter_year_window(records, year))
    ).select("id", *CLEANED_COLUMNS)
    return format_for_import(selected, DUMP_LIBRARY, register, UNUSED_FIELDS)


FORMAT_LIBRARY_EXPORT_SQL = f"""
WITH register_years AS (SELECT '1863b' AS register, 1863 AS year)
{build_export_sql(sql.CLEAN_DUMP, "'NLS'", "id", UNUSED_FIELDS)}
"""


def _run_library_export(spark: SparkSession, warehouse: str) -> LibraryExportResult:
    records = read_table(spark, warehouse, "library_records")
    return export_libraries(
        records,
        UNUSED_FIELDS,
        _config(spark, warehouse),
        new_scratch_path(spark, "exports"),
    )


def library_export_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export `library_records` per library and register, rejecting any export with duplicate ids."""
    return _run_library_export(spark, warehouse).rows


LIBRARY_EXPORT_JOB_SQL = f"""
{build_export_sql(sql.RECORDS, "library", "local_id", UNUSED_FIELDS)}
WINDOW export AS (PARTITION BY library, register)
QUALIFY count(*) OVER export = count(DISTINCT local_id) OVER export
"""


def library_export_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the library export and reconcile its files with the source, distinguishing empty and rejected exports."""
    return write_manifest(_run_library_export(spark, warehouse))


LIBRARY_EXPORT_MANIFEST_SQL = f"""
SELECT register, library, if(repeated_ids > 0, 'refused', if(selected_rows = 0, 'empty', 'exported')) AS status,
       selected_rows, repeated_ids, if(repeated_ids = 0, selected_rows, NULL) AS exported_rows
FROM (
    SELECT register, library, coalesce(sum(uses), 0)::BIGINT AS selected_rows,
           count(*) FILTER (uses > 1) AS repeated_ids
    FROM (SELECT DISTINCT register, library FROM register_years, library_records) LEFT JOIN (
        SELECT register, library, count(*) AS uses FROM {sql.taken(sql.RECORDS)} GROUP BY register, library, local_id
    ) USING (register, library)
    GROUP BY register, library
)
"""
