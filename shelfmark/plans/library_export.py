"""Build import-ready exports for the libraries that supply columnar records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, when

from shelfmark.config import ExportConfig
from shelfmark.errors import ExportMismatchError
from shelfmark.operators.cleaning import with_clean_title, with_year_range
from shelfmark.operators.exports import (
    MAX_ERROR_EXAMPLES,
    drop_columns_strict,
    lower_case_columns,
    find_duplicate_ids,
    tag_provenance,
    years_to_dates,
)
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.operators.selection import select_candidates
from shelfmark.schema import CLEANED_COLUMNS
from shelfmark.sources.delimited import (
    count_delimited_rows,
    write_delimited,
    write_headers,
)
from shelfmark.sources.scratch import stage_table

log = logging.getLogger(__name__)

_EXPORT_SET_KEY = ["source_library", "register"]
# Spark omits partition columns from the data files, so partition by copies of the key columns.
_PARTITION_COLUMNS = ["of_library", "for_register"]


@dataclass(frozen=True)
class LibraryExportResult:
    """The exported rows, the duplicate ids of rejected sets, and the output folder of a run.

    `sets` has one row per library and register, with its `status`, `selected_rows` and `repeated_ids`.
    """

    rows: DataFrame
    refused: DataFrame
    sets: DataFrame
    output_folder: str


def library_export_rows(
    records: DataFrame, drop_columns: Sequence[str], config: ExportConfig
) -> DataFrame:
    """Return every register's candidates in the import schema, before id validation and year-to-date conversion.

    Requires the columns `library`, `local_id`, `title` and `date` (case-insensitive). Other columns pass
    through unless listed in `drop_columns`. `record_id` is internal to the warehouse and is never exported.
    """
    with_years = with_year_range(lower_case_columns(records))
    registers = config.register_table(records.sparkSession)
    candidates = with_clean_title(
        select_candidates(with_years, registers, config.tolerance, config.year_bounds)
    )
    standard_columns = [name for name in CLEANED_COLUMNS if name in candidates.columns]
    extra_columns = [f"`{name}`" for name in candidates.drop(*standard_columns).columns]
    projected = candidates.select(*standard_columns, *extra_columns).withColumn(
        "id", col("local_id")
    )
    tagged = tag_provenance(projected, col("library"), col("register"))
    return drop_columns_strict(tagged, drop_columns).drop(
        "record_id", "library", "local_id"
    )


def _summarise_export_sets(
    records: DataFrame,
    config: ExportConfig,
    candidates: DataFrame,
    duplicate_ids: DataFrame,
) -> DataFrame:
    libraries = lower_case_columns(records).select("library").dropna().distinct()
    sets = libraries.select("library", explode(lit(list(config.registers)))).toDF(
        *_EXPORT_SET_KEY
    )
    for name, df in (("selected_rows", candidates), ("repeated_ids", duplicate_ids)):
        sets = sets.join(
            df.groupBy(*_EXPORT_SET_KEY).agg(count("*").alias(name)),
            _EXPORT_SET_KEY,
            "left",
        ).fillna({name: 0})
    status = when(col("repeated_ids") > 0, "refused").when(
        col("selected_rows") == 0, "empty"
    )
    return sets.withColumn("status", status.otherwise("exported"))


def export_libraries(
    records: DataFrame,
    drop_columns: Sequence[str],
    config: ExportConfig,
    output_folder: str,
) -> LibraryExportResult:
    """Write one export per library and register under `<output_folder>/library_exports`.

    An empty set gets a header-only export. A set with duplicate ids cannot be imported, so it is rejected
    entirely rather than deduplicated. Rejected sets and their duplicate ids are listed in
    `<output_folder>/refused_sets.tsv`. The records are selected and cleaned only once.
    """
    candidates = stage_table(
        library_export_rows(records, drop_columns, config), "library_candidates"
    )
    duplicate_ids = stage_table(find_duplicate_ids(candidates), "repeated_ids")
    write_delimited(duplicate_ids, f"{output_folder}/refused_sets.tsv")
    sets = stage_table(
        _summarise_export_sets(records, config, candidates, duplicate_ids),
        "library_sets",
    )
    rejected = sets.filter(col("status") == "refused").select(*_EXPORT_SET_KEY)
    if rejected_count := rejected.count():
        log.warning(
            "%d sets repeat an id and were refused: see %s/refused_sets.tsv",
            rejected_count,
            output_folder,
        )

    rows = candidates.join(
        broadcast_if_small(rejected, rejected_count), _EXPORT_SET_KEY, "left_anti"
    ).to(candidates.schema)
    rows = years_to_dates(rows, config.year_bounds)
    export_path = f"{output_folder}/library_exports"
    write_delimited(
        rows.withColumns(dict(zip(_PARTITION_COLUMNS, map(col, _EXPORT_SET_KEY)))),
        export_path,
        _PARTITION_COLUMNS,
    )
    write_headers(
        sets.filter(col("status") == "empty")
        .select(*_EXPORT_SET_KEY)
        .toDF(*_PARTITION_COLUMNS),
        rows.columns,
        export_path,
    )
    return LibraryExportResult(rows, duplicate_ids, sets, output_folder)


def write_manifest(export: LibraryExportResult) -> DataFrame:
    """Read every export back, and write `<output_folder>/manifest.tsv` with one row per register and library.

    Raises `ExportMismatchError`, and writes no manifest, if an accepted set's export is missing or holds
    another number of records than were selected, or if there is an export that should not be there.
    """
    written_counts = count_delimited_rows(
        export.rows.sparkSession,
        f"{export.output_folder}/library_exports",
        _PARTITION_COLUMNS,
    )
    joined = export.sets.join(
        written_counts.toDF(*_EXPORT_SET_KEY, "exported_rows"), _EXPORT_SET_KEY, "full"
    ).select(
        "register",
        col("source_library").alias("library"),
        "status",
        "selected_rows",
        "repeated_ids",
        "exported_rows",
    )
    manifest = stage_table(joined, "manifest")
    expected_count = when(col("status") != "refused", col("selected_rows"))
    if mismatches := manifest.filter(
        ~col("exported_rows").eqNullSafe(expected_count)
    ).take(MAX_ERROR_EXAMPLES):
        raise ExportMismatchError(f"exports differ from their sets: {mismatches}")
    write_delimited(manifest, f"{export.output_folder}/manifest.tsv")
    return manifest
