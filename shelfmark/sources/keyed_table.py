"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from shelfmark.operators.joins import lookup_join
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.parquet import read_parquet
from shelfmark.sources.scratch import materialise

_SNAPSHOT, _CHANGES = "_SNAPSHOT", "_CHANGES"

# After this many delta versions on top of a snapshot, the next upsert compacts them into a new snapshot.
MAX_LAYERS = 16


class KeyedTable:
    """A merge-on-read table with one current row per key. Requires non-null keys and a single writer.

    An upsert writes only the incoming rows, as a new numbered version that is committed by adding a
    marker file. An interrupted write therefore leaves the previous state readable. Older versions are
    retained for time travel with `read(before=...)`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._partition_by = partition_by

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if nothing has been committed."""
        return max(self._markers(), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given version."""
        versions = self._layers(before)
        if not versions:
            return self._spark.createDataFrame([], self._schema).limit(0)
        base, *deltas = versions
        return (
            self._overlay(self._scan(base), self._newest(deltas))
            if deltas
            else self._scan(base)
        )

    def rows_matching(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Semi-join the table with `lookup_df`, using all columns of `lookup_df` as join keys.

        If `lookup_df` is small enough to broadcast, the table is scanned but not shuffled.
        """
        return lookup_join(
            self.read(before), lookup_df.distinct(), lookup_df.columns, "left_semi"
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df` by committing a new snapshot."""
        self._commit(df, self.version + 1, _SNAPSHOT)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update rows by key. `df` must contain at most one row per key.

        Streaming jobs pass the batch ID as `version`, which makes a replayed batch a no-op.
        """
        if version is None:
            version = self.version + 1
        elif version <= self.version:
            return
        if len(self._layers()) <= MAX_LAYERS:
            self._commit(df, version, _CHANGES)
        else:
            changes_df = materialise(df.select(*self._schema.names))
            self._commit(self._overlay(self.read(), changes_df), version, _SNAPSHOT)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose keys are not in the table, leaving existing rows unchanged."""
        self.upsert(df.join(self.read().select(*self._keys), self._keys, "left_anti"))

    def _markers(self) -> dict[int, str]:
        paths = self._files.find(self._folder, f"v*/{{{_SNAPSHOT},{_CHANGES}}}")
        return {
            int(version_dir[1:]): marker
            for version_dir, marker in (path.split("/") for path in paths)
        }

    def _layers(self, before: int | None = None) -> list[int]:
        markers = {
            version: marker
            for version, marker in self._markers().items()
            if before is None or version < before
        }
        base_version = max(
            (version for version, marker in markers.items() if marker == _SNAPSHOT),
            default=0,
        )
        return sorted(version for version in markers if version >= base_version)

    def _path(self, version: int) -> str:
        return f"{self._folder}/v{version:08d}"

    def _scan(self, version: int) -> DataFrame:
        return read_parquet(
            self._spark, self._path(version), self._schema, self._partition_by
        )

    def _newest(self, versions: Sequence[int]) -> DataFrame:
        if len(versions) == 1:
            return self._scan(versions[0])
        versioned_dfs = (
            self._scan(version).withColumn("_version", lit(version))
            for version in versions
        )
        key_window = Window.partitionBy(*self._keys).orderBy(desc("_version"))
        ranked_df = reduce(DataFrame.union, versioned_dfs).withColumn(
            "_rank", row_number().over(key_window)
        )
        return ranked_df.filter(col("_rank") == 1).drop("_version", "_rank")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(
            base_df.join(changes_df.select(*self._keys), self._keys, "left_anti")
        )

    def _commit(self, df: DataFrame, version: int, marker: str) -> None:
        conformed_df = df.select(*self._schema.names).to(self._schema)
        conformed_df.write.partitionBy(*self._partition_by).parquet(
            self._path(version), "overwrite"
        )
        self._files.write_text(f"{self._path(version)}/{marker}")
