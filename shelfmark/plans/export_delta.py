"""Build incremental exports for the matching database from batches of catalogue changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from shelfmark.errors import ExportMismatchError
from shelfmark.functions.titles import clean_title
from shelfmark.functions.years import DEFAULT_TOLERANCE
from shelfmark.operators.changes import (
    RECORD_CONTENT,
    apply_latest_changes,
    is_upsert,
    get_latest_changes,
)
from shelfmark.operators.cleaning import with_year_range
from shelfmark.operators.exports import MAX_ERROR_EXAMPLES
from shelfmark.operators.selection import select_candidates
from shelfmark.schema import YEAR_RANGE, build_string_ddl
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.parquet import save_parquet
from shelfmark.sources.scratch import materialise

_KEYS = ["register", "record_id"]
_VALUE_COLUMNS = (*RECORD_CONTENT, "clean_title", *YEAR_RANGE)
_SCHEMA = (
    f"register string, record_id bigint, action string, {build_string_ddl(*RECORD_CONTENT)}, "
    "clean_title string, min_date int, max_date int"
)


def _select_export_rows(
    records: DataFrame, registers: DataFrame, tolerance: float
) -> DataFrame:
    candidates = select_candidates(with_year_range(records), registers, tolerance)
    return candidates.withColumn("clean_title", clean_title("title")).select(
        *_KEYS, *_VALUE_COLUMNS
    )


def selection_delta(
    records: DataFrame,
    latest_changes: DataFrame,
    registers: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the inserts, updates and deletes per register caused by `latest_changes`, with the new values.

    Only changed records are compared. A change that restores the old values produces no row.
    """
    changed_records = records.join(
        latest_changes.select("record_id"), "record_id", "left_semi"
    )
    before = _select_export_rows(changed_records, registers, tolerance).select(
        *_KEYS, struct(*RECORD_CONTENT).alias("old")
    )
    after = _select_export_rows(
        latest_changes.filter(is_upsert()), registers, tolerance
    ).withColumn("selected", lit(True))
    action = (
        when(col("old").isNull(), "insert")
        .when(col("selected").isNull(), "delete")
        .when(col("old") != struct(*RECORD_CONTENT), "update")
    )
    diff = before.join(after, _KEYS, "full").select(
        *_KEYS, action.alias("action"), *_VALUE_COLUMNS
    )
    return diff.filter(col("action").isNotNull())


class ExportStore:
    """A table mirroring the candidates in the matching database, partitioned by register."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, folder, _SCHEMA, _KEYS, partition_by=["register"]
        )

    @property
    def exist(self) -> bool:
        """Whether anything has been stored yet."""
        return self._table.version >= 0

    def load(self, candidates: DataFrame) -> None:
        """Overwrite the table with a full set of candidates."""
        self._table.replace(candidates.withColumn("action", lit("insert")))

    def merge(self, delta: DataFrame) -> None:
        """Upsert a delta. This operation is idempotent."""
        self._table.upsert(delta)

    def read(self) -> DataFrame:
        """Return the current candidates."""
        return self._table.read().filter(col("action") != "delete").drop("action")

    def verify(self, expected: DataFrame) -> None:
        """Raise `ExportMismatchError` unless each register's checksum equals that of `expected`."""

        def compute_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
            return df.select("register", (_row_checksum() * sign).alias("checksum"))

        checksums = compute_signed_checksums(self.read(), 1).union(
            compute_signed_checksums(expected, -1)
        )
        checksum_diffs = checksums.groupBy("register").agg(
            F.sum("checksum").alias("off")
        )
        mismatches = checksum_diffs.filter(col("off") != 0).take(MAX_ERROR_EXAMPLES)
        if mismatches:
            raise ExportMismatchError(
                f"exports differ from a rebuild: {[row.register for row in mismatches]}"
            )


def _row_checksum() -> Column:
    return xxhash64(to_json(struct("record_id", *_VALUE_COLUMNS))).cast(
        "decimal(28, 0)"
    )


def export_changes(
    records: DataFrame,
    changes: DataFrame,
    registers: DataFrame,
    output_folder: str,
    tolerance: float = DEFAULT_TOLERANCE,
    verify: bool = True,
) -> DataFrame:
    """Write the delta to `<output_folder>/deltas/<number>`, merge it into `<output_folder>/exports`, and return it.

    Each run uses the next sequence number, so a delta that has not been imported yet is never overwritten.
    `records` is the catalogue that the stored exports reflect; the first run builds them from it.
    With `verify`, the merged exports are checked against a full rebuild.
    """
    spark = records.sparkSession
    store = ExportStore(spark, f"{output_folder}/exports")
    if not store.exist:
        store.load(_select_export_rows(records, registers, tolerance))

    latest_changes = materialise(get_latest_changes(changes))
    delta = selection_delta(records, latest_changes, registers, tolerance)
    sequence_number = (
        max(
            map(
                int,
                HadoopFileSystem(spark).find(f"{output_folder}/deltas", "[0-9]" * 8),
            ),
            default=-1,
        )
        + 1
    )
    delta = save_parquet(
        delta, f"{output_folder}/deltas/{sequence_number:08d}", ["register"]
    )
    store.merge(delta)
    if verify:
        store.verify(
            _select_export_rows(
                apply_latest_changes(records, latest_changes), registers, tolerance
            )
        )
    return delta
