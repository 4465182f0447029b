"""Queries that incrementally update stored tables and exports when the catalogue or tolerance changes."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.ordering import arrival_batch
from shelfmark.plans.catalogue_store import CatalogueStore
from shelfmark.plans.export_delta import export_changes
from shelfmark.plans.import_table import merge_candidates
from shelfmark.queries import shared_sql as sql
from shelfmark.schema import YEAR_RANGE
from shelfmark.sources.scratch import new_scratch_path
from shelfmark.sources.tables import read_table, read_tables


def tolerance_backfill(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store the candidates at tolerance 1, backfill the additional ones at tolerance 2 and return the table."""
    records, registers = read_tables(
        spark, warehouse, "library_records", "register_years"
    )
    folder = new_scratch_path(spark, "import_table")
    merge_candidates(records, registers, 1, folder)
    return merge_candidates(records, registers, 2, folder)


TOLERANCE_BACKFILL_SQL = f"""
SELECT register, record_id, library, clean_title, min_date, max_date, min(tolerance) AS first_tolerance
FROM (
    SELECT *, 1 AS tolerance FROM {sql.taken(sql.RECORDS, 1)}
    UNION ALL SELECT *, 2 FROM {sql.taken(sql.RECORDS, 2)}
)
GROUP BY ALL
"""


def apply_record_changes(
    spark: SparkSession, warehouse: str, batches: int = 3
) -> DataFrame:
    """Store the cleaned catalogue and merge the change feed into it in batches, in arrival order."""
    store = CatalogueStore(spark, new_scratch_path(spark, "catalogue"))
    store.load(read_table(spark, warehouse, "library_records"))
    changes = read_table(spark, warehouse, "record_changes")
    batch_column = arrival_batch(changes, "received_at", batches)
    for batch_id in range(batches):
        store.merge(changes.filter(batch_column == batch_id))
    return store.read()


APPLY_RECORD_CHANGES_SQL = (
    f"SELECT * EXCLUDE (last_change_id), last_change_id FROM {sql.CHANGED_RECORDS}"
)


def export_delta(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the inserts, updates and deletes that the change feed produces for each register's import."""
    tables = read_tables(
        spark, warehouse, "library_records", "record_changes", "register_years"
    )
    delta = export_changes(*tables, new_scratch_path(spark, "export_delta"))
    return delta.select("register", "record_id", "action", "clean_title", *YEAR_RANGE)


EXPORT_DELTA_SQL = f"""
WITH was AS (SELECT *, [library, local_id, {sql.FIELD_LIST}] AS content FROM {sql.taken(sql.RECORDS)}),
     now AS (SELECT *, [library, local_id, {sql.FIELD_LIST}] AS content FROM {sql.taken(sql.CHANGED_RECORDS)})
SELECT register, record_id,
       CASE WHEN was.content IS NULL THEN 'insert' WHEN now.content IS NULL THEN 'delete' ELSE 'update' END
       AS action, now.clean_title, now.min_date, now.max_date
FROM was FULL JOIN now USING (register, record_id)
WHERE was.content IS DISTINCT FROM now.content
"""
