"""Base classes for streaming jobs, with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.sources.filesystem import HadoopFileSystem, escape_glob
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.scratch import temporary_scratch

_DEDUP_SALT_BUCKETS = 256


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row regardless of how late duplicates arrive.

    Streaming `dropDuplicates` has no map-side aggregation, so all rows for a hot key would go to one task.
    Deduplicating within salt buckets first reduces this skew, at the cost of keeping state for both stages.
    """
    salted_df = stream_df.withColumn(
        "_lane", spark_partition_id() % _DEDUP_SALT_BUCKETS
    ).dropDuplicates([*keys, "_lane"])
    return salted_df.drop("_lane").dropDuplicates(list(keys))


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in `folder` and resumes from there on restart."""

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, which may be stateful."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`. Without an interval, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until the query finishes."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            self.write_batch(batch_df, batch_id)


class UpsertStreamJob(StreamJob):
    """A streaming job that upserts each micro-batch into a table, using the batch ID as the table version."""

    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a micro-batch of the transformed stream."""
        return batch_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version:
            self.table.upsert(self.rows_for(batch_df), batch_id)
        else:
            # The rows are already written, but Spark only commits its state store if the batch is consumed.
            batch_df.write.save(format="noop", mode="append")

    def read(self) -> DataFrame:
        return self.table.read()


class AppendStreamJob(StreamJob):
    """A stateless streaming job that appends each micro-batch to a table, so each row is written once.

    A batch is committed by moving its completed staging directory into the table directory.
    """

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._files.make_folder(f"{folder}/table")

    @abstractmethod
    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to append for a micro-batch of the transformed stream."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{self.folder}/table/batch-{batch_id:08d}"
        if not self._files.exists(batch_dir):
            with self._files.temporary_folder(self.folder) as staging_dir:
                self.rows_for(batch_df).to(
                    StructType.fromDDL(self.schema)
                ).write.parquet(f"{staging_dir}/rows")
                self._files.move(f"{staging_dir}/rows", batch_dir)

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob(f"{self.folder}/table"))
