"""Format a library's records for import into the matching database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfmark.errors import DuplicateIdError, UnknownColumnError
from shelfmark.functions.ids import content_digest, qualified_id
from shelfmark.functions.years import EXPORT_YEARS, YearBounds, year_start_date
from shelfmark.operators.joins import lookup_join
from shelfmark.schema import FIELDS, YEAR_RANGE
from shelfmark.sources.delimited import write_delimited
from shelfmark.sources.scratch import materialise

# Maximum number of offending rows to include in an error message.
MAX_ERROR_EXAMPLES = 20


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    return df.toDF(*(name.lower() for name in df.columns))


def drop_columns_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising on unknown names because a typo would otherwise leak the column."""
    unknown = [name for name in columns if name not in df.columns]
    if unknown:
        raise UnknownColumnError(f"cannot drop {unknown}: the columns are {df.columns}")
    return df.drop(*columns)


def tag_provenance(records: DataFrame, library: Column, register: Column) -> DataFrame:
    """Prefix `id` with the library code, make it the first column, and append `source_library` and `register`."""
    return records.select(
        qualified_id(library, "id").alias("id"),
        *(
            records[f"`{name}`"]
            for name in records.drop("id", "source_library", "register").columns
        ),
        library.alias("source_library"),
        register.alias("register"),
    )


def years_to_dates(records: DataFrame, bounds: YearBounds = EXPORT_YEARS) -> DataFrame:
    """Convert the year range columns to dates. Years outside `bounds` become null."""
    year_cols = (name for name in YEAR_RANGE if name in records.columns)
    return records.withColumns(
        {name: year_start_date(col(name), bounds) for name in year_cols}
    )


def find_duplicate_ids(export: DataFrame) -> DataFrame:
    """Return the ids duplicated within a library and register, with their `occurrences`."""
    id_counts = export.groupBy("source_library", "register", "id").agg(
        count("*").alias("occurrences")
    )
    return id_counts.filter(col("occurrences") > 1)


def require_unique_ids(export: DataFrame, report_path: str | None = None) -> None:
    """Raise `DuplicateIdError` if any ids are duplicated, first writing them all to `report_path` if given."""
    duplicates = find_duplicate_ids(export)
    examples = duplicates.orderBy("register", "id").take(MAX_ERROR_EXAMPLES)
    if not examples:
        return
    message = "repeated ids: " + ", ".join(
        f"{row.id} x{row.occurrences} in {row.register}" for row in examples
    )
    if report_path:
        write_delimited(duplicates, report_path)
        message += f"; the full list is in {report_path}"
    raise DuplicateIdError(message)


def format_for_import(
    records: DataFrame, library: str, register: str, drop_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert one library's selected records for one register to the import format. Raise on duplicate ids.

    Requires `id`, `min_date` and `max_date` columns (case-insensitive); other columns pass through.
    """
    projected = drop_columns_strict(lower_case_columns(records), drop_columns)
    export = years_to_dates(tag_provenance(projected, lit(library), lit(register)))
    require_unique_ids(export)
    return export


def find_duplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates that duplicate the local id of an earlier record in the same library and register."""
    keys = ["register", "library", "local_id"]
    duplicate_groups = (
        candidates.groupBy(*keys)
        .agg(
            F.min("record_id").alias("first_record_id"), count("*").alias("occurrences")
        )
        .filter(col("occurrences") > 1)
    )
    digests = candidates.select(
        *keys, "record_id", content_digest(*FIELDS).alias("content")
    )
    members = materialise(lookup_join(digests, duplicate_groups, keys))
    is_first = col("record_id") == col("first_record_id")
    first_records = members.filter(is_first).select(
        *keys, col("content").alias("first_content")
    )
    return lookup_join(members.filter(~is_first), first_records, keys).select(
        "register",
        "record_id",
        qualified_id("library", "local_id").alias("id"),
        "first_record_id",
        "occurrences",
        (col("content") == col("first_content")).alias("same_content"),
    )
