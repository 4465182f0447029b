"""Streaming jobs that export dump files and register files as they arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, count, count_if, lit, row_number, when

from shelfmark.config import ExportConfig
from shelfmark.functions.ids import DUMP_SUFFIX, labelled_file_name
from shelfmark.functions.text import has_text
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.operators.register_files import check_headers, register_export_rows
from shelfmark.plans.register_export import EXPORT_LABEL
from shelfmark.plans.resumable_export import FILES_PER_STEP, ExportLedger
from shelfmark.schema import REGISTER_EXPORT_COLUMNS
from shelfmark.sources.delimited import write_csv_per_file
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.scratch import materialise
from shelfmark.streaming.arrivals import watch_arrivals
from shelfmark.streaming.job import StreamJob, UpsertStreamJob


class CatalogueExportStream(StreamJob):
    """Appends candidates from incoming dump files to the per-register exports.

    Use `arrivals` as the input stream. A file is never split across micro-batches, so its IDs match those of
    the batch export. A duplicate ID within a register fails the query.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        config: ExportConfig,
    ):
        super().__init__(output_folder)
        self._spark = spark
        self._input_folder = input_folder
        self._ledger = ExportLedger(spark, input_folder, output_folder, config)

    def arrivals(self) -> DataFrame:
        """Return a stream of the names of `*.txt` files moved into the input directory."""
        return watch_arrivals(
            self._spark, self._input_folder, DUMP_SUFFIX, FILES_PER_STEP
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.export_files(batch_df)

    def catch_up(self, stream_df: DataFrame) -> None:
        # With a Python data source, the `availableNow` trigger would stop after only one micro-batch.
        query = self.start(stream_df, "100 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def read(self) -> DataFrame:
        return self._ledger.read()


class RegisterIntake(UpsertStreamJob):
    """Exports each incoming register file to `<folder>/exports` and maintains a log with one row per file.

    Files with missing headers go to the `quarantine` table without failing the query and can be resubmitted
    once fixed. Files that have already been exported are skipped. Exports are named by file stem and never
    overwritten: on a stem collision, the file is written to `exports/same_stem` under its full name.
    """

    schema = (
        "file_name string, received_on date, status string, missing_headers array<string>, "
        "exported_rows bigint, untitled_rows bigint"
    )
    keys = ("file_name",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        quarantine_ddl = "file_name string, received_at timestamp_ntz, missing_headers array<string>, csv_text string"
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", quarantine_ddl, self.keys
        )

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        exported_df = (
            self.read().filter(col("status") == "exported").select("file_name")
        )
        new_files_df = batch_df.dropDuplicates(["file_name"]).join(
            exported_df, "file_name", "left_anti"
        )
        checked_df = materialise(check_headers(new_files_df))
        self.quarantine.upsert(checked_df.filter(~col("accepted")))
        rows_df = materialise(register_export_rows(checked_df))
        self._export(
            checked_df.filter("accepted").select("file_name"), rows_df, exported_df
        )
        counts_df = rows_df.groupBy("file_name").agg(
            count("*").alias("exported_rows"),
            count_if(~has_text("clean_title")).alias("untitled_rows"),
        )
        status_df = checked_df.select(
            "file_name",
            col("received_at").cast("date").alias("received_on"),
            when(col("accepted"), "exported").otherwise("refused").alias("status"),
            "missing_headers",
        )
        return status_df.join(counts_df, "file_name", "left").fillna(0)

    def _export(
        self, accepted_df: DataFrame, rows_df: DataFrame, exported_df: DataFrame
    ) -> None:
        """Export accepted files, resolving output name collisions by earliest batch, then by file name order."""
        files_df = exported_df.withColumn("is_new", lit(False)).union(
            accepted_df.withColumn("is_new", lit(True))
        )
        name_window = Window.partitionBy(
            labelled_file_name("file_name", EXPORT_LABEL)
        ).orderBy("is_new", "file_name")
        ranked_df = files_df.withColumn("turn", row_number().over(name_window))
        collisions_df = materialise(
            ranked_df.filter(col("is_new") & (col("turn") > 1)).select("file_name")
        )
        export_dir = f"{self.folder}/exports"
        if collision_count := collisions_df.count():
            collisions_df = broadcast_if_small(collisions_df, collision_count)
            with_extension = {"file_name": concat("file_name", lit(".csv"))}
            same_stem_dfs = (
                df.join(collisions_df, "file_name").withColumns(with_extension)
                for df in (accepted_df, rows_df)
            )
            write_csv_per_file(
                *same_stem_dfs,
                REGISTER_EXPORT_COLUMNS,
                f"{export_dir}/same_stem",
                EXPORT_LABEL,
            )
            accepted_df, rows_df = (
                df.join(collisions_df, "file_name", "left_anti")
                for df in (accepted_df, rows_df)
            )
        write_csv_per_file(
            accepted_df, rows_df, REGISTER_EXPORT_COLUMNS, export_dir, EXPORT_LABEL
        )
