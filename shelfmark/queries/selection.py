"""Queries that select candidate records for each copyright register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.years import DEFAULT_TOLERANCE
from shelfmark.operators import exports, selection
from shelfmark.operators.cleaning import clean_records, with_year_range
from shelfmark.operators.dump import dump_fields
from shelfmark.queries import shared_sql as sql
from shelfmark.reports.holdings import sweep_tolerances
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.tables import read_table


def _load_dated_records(spark: SparkSession, warehouse: str) -> DataFrame:
    return with_year_range(read_table(spark, warehouse, "library_records"))


def _load_candidates(
    spark: SparkSession, warehouse: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    registers = read_table(spark, warehouse, "register_years")
    return selection.select_candidates(
        _load_dated_records(spark, warehouse), registers, tolerance
    )


def filter_year_window(
    spark: SparkSession,
    warehouse: str,
    year: int = 1863,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return records whose year range is within `tolerance` of `year`, to preview a register not yet listed."""
    candidates = selection.filter_year_window(
        _load_dated_records(spark, warehouse), year, tolerance
    )
    return candidates.select("record_id", "library", "title", "date", *YEAR_RANGE)


FILTER_YEAR_WINDOW_SQL = f"""
SELECT record_id, library, title, date, min_date, max_date
FROM {sql.RECORDS} WHERE min_date <= 1864 AND max_date >= 1862
"""


def filter_undated(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return records whose date is blank or contains no year, including the raw date value."""
    return selection.filter_undated(_load_dated_records(spark, warehouse)).select(
        "record_id", "library", "title", "date"
    )


FILTER_UNDATED_SQL = """
SELECT record_id, library, title, date
FROM library_records WHERE NOT regexp_matches(coalesce(date, ''), '[0-9]{4}')
"""


def assign_registers(
    spark: SparkSession, warehouse: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Assign each register the records within `tolerance` of its year, or the undated records if it has no year."""
    return _load_candidates(spark, warehouse, tolerance).select(
        "register", "record_id", "library", *YEAR_RANGE
    )


ASSIGN_REGISTERS_SQL = f"SELECT register, record_id, library, min_date, max_date FROM {sql.taken(sql.RECORDS)}"


def years_to_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each record's year range with the corresponding min and max export dates."""
    year_ranges = _load_dated_records(spark, warehouse).select(
        "record_id",
        col("min_date").alias("min_year"),
        col("max_date").alias("max_year"),
        *YEAR_RANGE,
    )
    return exports.years_to_dates(selection.clamp_min_year(year_ranges))


YEARS_TO_DATES_SQL = f"""
SELECT record_id, min_year, max_date AS max_year, {sql.export_date_sql("min_date")}, {sql.export_date_sql("max_date")}
FROM (
    SELECT record_id, min_date AS min_year, if(min_date < 1678, 1678, min_date) AS min_date, max_date
    FROM {sql.RECORDS}
)
"""


def register_record_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the dump's total records and each register's candidates, as a dry run of the catalogue export."""
    records = with_year_range(
        dump_fields(read_table(spark, warehouse, "catalogue_lines"), "date")
    )
    return selection.count_candidates(
        records, read_table(spark, warehouse, "register_years")
    )


REGISTER_RECORD_COUNTS_SQL = f"""
SELECT register, year, count(id) AS selected_records, (SELECT count(*) FROM {sql.DUMP_LINES}) AS total_records
FROM register_years LEFT JOIN {sql.taken(sql.CLEAN_DUMP)} USING (register)
GROUP BY register, year
"""


def duplicate_id_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find records with duplicate ids within a register and library, which would block that export."""
    return exports.find_duplicate_candidates(_load_candidates(spark, warehouse))


DUPLICATE_ID_REPORT_SQL = f"""
SELECT register, record_id, library || ':' || local_id AS id, min(record_id) OVER same AS first_record_id,
       count(*) OVER same AS occurrences,
       [{sql.FIELD_LIST}] IS NOT DISTINCT FROM arg_min([{sql.FIELD_LIST}], record_id) OVER same AS same_content
FROM {sql.taken(sql.RECORDS)}
WINDOW same AS (PARTITION BY register, library, local_id)
QUALIFY record_id > first_record_id
"""


def tolerance_sweep(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count each register's candidates at several year tolerances, to help choose one before exporting."""
    records = clean_records(read_table(spark, warehouse, "library_records"))
    return sweep_tolerances(records, read_table(spark, warehouse, "register_years"))


TOLERANCE_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT register, {tolerance} AS date_range, count(record_id) AS selected_records,
           count(DISTINCT nullif(clean_title, '')) AS distinct_titles
    FROM register_years LEFT JOIN {sql.taken(sql.RECORDS, tolerance)} USING (register) GROUP BY register
    """ for tolerance in (0, 1, 2, 5, 10))
