"""Schemas and readers for the warehouse, a directory of named Parquet tables."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType

from shelfmark.errors import ConfigError
from shelfmark.schema import FIELDS_DDL, build_string_ddl

SCHEMAS = {
    "catalogue_lines": "file_name string, line_no bigint, line_text string",
    "library_records": f"record_id bigint, library string, local_id string, {FIELDS_DDL}",
    "record_changes": (
        "change_id bigint, record_id bigint, change_kind string, changed_at timestamp_ntz, "
        f"received_at timestamp_ntz, library string, local_id string, {FIELDS_DDL}"
    ),
    "register_files": "file_name string, received_at timestamp_ntz, csv_text string",
    "register_entries": "entry_id bigint, "
    + build_string_ddl(
        "file_name",
        "register_year",
        "register_block",
        "page_in_pdf",
        "line_number",
        "book_title",
        "publisher",
        "creator",
    ),
    "match_reviews": (
        "review_id bigint, entry_id bigint, record_id bigint, reviewer string, decision string, "
        "reviewed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "register_years": "register string, year int",
    "libraries": "library string, library_name string",
}

# The register and library lookup tables are job parameters. Exceeding this size indicates a configuration error.
MAX_LOOKUP_ROWS = 10_000


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse}/{name}.parquet")


def read_tables(spark: SparkSession, warehouse: str, *names: str) -> list[DataFrame]:
    """Read multiple warehouse tables in the given order."""
    return [read_table(spark, warehouse, name) for name in names]


def collect_lookup_table(lookup_df: DataFrame) -> list[Row]:
    """Collect a lookup table to the driver, raising `ConfigError` if it exceeds `MAX_LOOKUP_ROWS`."""
    rows = lookup_df.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ConfigError(
            f"the list of {lookup_df.columns} has more than {MAX_LOOKUP_ROWS} rows"
        )
    return rows


def cross_join_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Cross join `df` with a small lookup table, such as `libraries`, by inlining its rows as literals."""
    structs = (struct(*map(lit, row)) for row in collect_lookup_table(lookup_df))
    return df.select(
        "*", inline(array(*structs).cast(ArrayType(lookup_df.schema.toNullable())))
    )
