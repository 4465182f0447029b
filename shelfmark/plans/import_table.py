"""Maintain the table of candidates per register, adding rows when the tolerance is increased."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfmark.functions.titles import clean_title
from shelfmark.operators.cleaning import with_year_range
from shelfmark.operators.selection import select_candidates
from shelfmark.sources.keyed_table import KeyedTable

_KEYS = ["register", "record_id"]
_SCHEMA = (
    "register string, record_id bigint, library string, clean_title string, min_date int, max_date int, "
    "first_tolerance int"
)


def merge_candidates(
    records: DataFrame, registers: DataFrame, tolerance: int, folder: str
) -> DataFrame:
    """Insert any new candidates at `tolerance` into the table in `folder`, and return the table.

    Existing rows are unchanged and keep the `first_tolerance` that selected them, so the merge is
    idempotent. Titles are cleaned only for the inserted rows.
    """
    table = KeyedTable(records.sparkSession, folder, _SCHEMA, _KEYS)
    candidates = select_candidates(with_year_range(records), registers, tolerance)
    new_rows = candidates.join(table.read().select(*_KEYS), _KEYS, "left_anti")
    table.upsert(
        new_rows.withColumns(
            {"clean_title": clean_title("title"), "first_tolerance": lit(tolerance)}
        )
    )
    return table.read()
