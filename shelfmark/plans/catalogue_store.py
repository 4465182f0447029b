"""Store the cleaned catalogue as a table that is updated incrementally from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.operators.changes import (
    CHANGE_ORDER,
    RECORD_CONTENT,
    as_baseline_upserts,
    is_upsert,
    filter_newer_than_stored,
    get_latest_changes,
)
from shelfmark.operators.cleaning import clean_records
from shelfmark.schema import YEAR_RANGE, build_string_ddl
from shelfmark.sources.keyed_table import KeyedTable

_SCHEMA = (
    f"record_id bigint, {build_string_ddl(*RECORD_CONTENT)}, clean_title string, min_date int, max_date int, "
    "change_kind string, changed_at timestamp_ntz, change_id bigint"
)


class CatalogueStore:
    """A table of cleaned records that tracks the last change applied to each.

    Deleted records are kept as tombstones, so that an older, late-arriving update cannot restore them.
    The result is independent of how the feed is batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _SCHEMA, ["record_id"])

    def load(self, records: DataFrame) -> None:
        """Overwrite the table with a full load."""
        self._table.replace(clean_records(as_baseline_upserts(records)))

    def merge(self, changes: DataFrame) -> None:
        """Apply one batch of changes. Only the affected records are cleaned and written."""
        applied = (
            self._table.read()
            .filter(col("change_id").isNotNull())
            .select("record_id", *CHANGE_ORDER)
        )
        self._table.upsert(
            clean_records(
                filter_newer_than_stored(get_latest_changes(changes), applied)
            )
        )

    def read(self) -> DataFrame:
        """Return the current records, with `last_change_id`."""
        current = self._table.read().filter(is_upsert())
        return current.select(
            "record_id",
            *RECORD_CONTENT,
            "clean_title",
            *YEAR_RANGE,
            col("change_id").alias("last_change_id"),
        )
