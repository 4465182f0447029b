"""Change data capture (CDC) for library records: upserts and deletes.

Changes may be late, duplicated or out of order. The latest change to each record wins, with ties on
`changed_at` broken by the highest `change_id`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct

from shelfmark.schema import FIELDS

UPSERT, DELETE = "upsert", "delete"
RECORD_CONTENT = ("library", "local_id", *FIELDS)
CHANGE_ORDER = ("changed_at", "change_id")


def is_upsert() -> Column:
    """Return whether the change is an upsert rather than a delete."""
    return col("change_kind") == UPSERT


def filter_supported_changes(changes: DataFrame) -> DataFrame:
    """Keep only upserts and deletes."""
    return changes.filter(col("change_kind").isin(UPSERT, DELETE))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest supported change for each record.

    Spark also applies the rank limit on the map side, so each task shuffles one row per record regardless
    of how often that record changed.
    """
    latest_first = Window.partitionBy("record_id").orderBy(*map(desc, CHANGE_ORDER))
    ranked = filter_supported_changes(changes).withColumn(
        "_rank", row_number().over(latest_first)
    )
    return ranked.filter(col("_rank") == 1).drop("_rank")


def as_baseline_upserts(records: DataFrame) -> DataFrame:
    """Convert records from the initial load to baseline upserts that any real change supersedes."""
    return records.withColumns(
        {
            "change_kind": lit(UPSERT),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
        }
    )


def filter_newer_than_stored(latest_changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep changes newer than the last one applied to their record, adding the stored row as `previous`."""
    previous_rows = stored.select(
        "record_id", struct(*stored.columns).alias("previous")
    )
    last_applied = struct(*(f"previous.{name}" for name in CHANGE_ORDER))
    is_newer = col("previous.change_id").isNull() | (
        struct(*CHANGE_ORDER) > last_applied
    )
    return latest_changes.join(previous_rows, "record_id", "left").filter(is_newer)


def apply_latest_changes(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the records after applying the latest upserts and deletes."""
    unchanged = records.join(
        latest_changes.select("record_id"), "record_id", "left_anti"
    )
    return unchanged.unionByName(
        latest_changes.filter(is_upsert()).select(*records.columns)
    )
