"""Resumable catalogue export that processes files in batches and checkpoints after each step."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from shelfmark.config import ExportConfig
from shelfmark.errors import ConfigError
from shelfmark.functions.ids import id_prefix
from shelfmark.operators.exports import require_unique_ids
from shelfmark.operators.joins import lookup_join
from shelfmark.plans.catalogue_export import (
    EXPORT_SCHEMA,
    PROGRESS_FOLDER,
    export_paths,
    stage_candidates,
)
from shelfmark.sources.delimited import read_delimited, write_all_delimited
from shelfmark.sources.dump_folder import list_dump_files, scan_dump_files
from shelfmark.sources.filesystem import HadoopFileSystem, escape_glob
from shelfmark.sources.parquet import save_parquet
from shelfmark.sources.scratch import temporary_scratch
from shelfmark.sources.text_files import base_name, create_file_name_df

log = logging.getLogger(__name__)

FILES_PER_STEP = 5_000

_FILES_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("prefix", "string")
    .add("step", "integer")
)
_LINEAGE_SCHEMA = (
    StructType()
    .add("register", "string")
    .add("id", "string")
    .add("file_name", "string")
)


def _exported_prefix() -> Column:
    return regexp_extract("id", "(?s):(.*):", 1)


class ExportLedger:
    """Manages incremental per-register exports and a persistent checkpoint of processed files.

    Each step stages its part files and input file list under `<output_folder>/_progress`, and is committed
    once its settings file appears there. Only then is each register's staged folder moved into its
    export. Opening the ledger completes any interrupted move, and an uncommitted step is rerun when the
    export resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        config: ExportConfig,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._config = config
        self._input_folder = input_folder
        self._output_folder = output_folder
        self._progress = f"{output_folder}/{PROGRESS_FOLDER}"
        self._settings = json.dumps(
            asdict(config) | {"tolerance": float(config.tolerance)}, sort_keys=True
        )
        self.exports = export_paths(spark, input_folder, output_folder, config)
        self._steps_done = len(self._files.find(self._progress, "step-*/settings.json"))
        self._open()

    @property
    def finished_files(self) -> DataFrame:
        """The `file_name` and id `prefix` of each fully exported input file."""
        return self._read_steps("files", _FILES_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current rows of all exports."""
        paths = list(self.exports.values()) if self._steps_done else []
        return read_delimited(self._spark, paths, EXPORT_SCHEMA)

    def rows_by_file(self) -> DataFrame:
        """Read the exports and return the row count and row number range per processed file and register."""
        prefix_owners = self.finished_files.groupBy("prefix").agg(
            min_by("file_name", "step").alias("owner")
        )
        row_no = substring_index("id", ":", -1).cast("bigint")
        export_stats = (
            lookup_join(
                self.read().withColumn("prefix", _exported_prefix()),
                prefix_owners,
                ["prefix"],
            )
            .join(
                self._read_steps("origins", _LINEAGE_SCHEMA).distinct(),
                ["register", "id"],
                "left",
            )
            .groupBy(coalesce("file_name", "owner").alias("file_name"), "register")
            .agg(
                F.count("*").alias("exported_rows"),
                F.min(row_no).alias("first_row"),
                F.max(row_no).alias("last_row"),
            )
        )
        all_keys = self.finished_files.select(
            "file_name", explode(lit(list(self.exports))).alias("register")
        )
        return all_keys.join(export_stats, ["file_name", "register"], "left").fillna(
            {"exported_rows": 0}
        )

    def export_files(
        self,
        input_files: DataFrame,
        files_per_step: int = FILES_PER_STEP,
        max_steps: int | None = None,
    ) -> None:
        """Export the unprocessed files in `input_files.file_name`, stopping after `max_steps` steps if set."""
        for _ in islice(count(), max_steps):
            pending_files = input_files.join(
                self.finished_files, "file_name", "left_anti"
            ).orderBy("file_name")
            file_names = [row.file_name for row in pending_files.take(files_per_step)]
            if file_names:
                self._write_step(file_names)
                self._finish_step()
            if len(file_names) < files_per_step:
                return

    def _write_step(self, file_names: Sequence[str]) -> None:
        folder = self._step_folder(self._steps_done)
        metadata_columns = {
            "prefix": id_prefix(col("file_name")),
            "step": lit(self._steps_done),
        }
        manifest = (
            create_file_name_df(self._spark, file_names)
            .withColumns(metadata_columns)
            .coalesce(1)
        )
        step_files = save_parquet(manifest, f"{folder}/files", replace=True)
        # Duplicate ids and ambiguous source files are only possible when files share a prefix.
        shared_prefixes = (
            self.finished_files.union(step_files)
            .groupBy("prefix")
            .count()
            .filter(col("count") > 1)
        )
        prefixes = [
            row.prefix
            for row in shared_prefixes.join(step_files, "prefix", "left_semi").collect()
        ]
        with temporary_scratch(self._spark):
            candidates = stage_candidates(
                scan_dump_files(self._spark, self._input_folder, file_names),
                self._config,
            )
            if prefixes:
                existing = self.read().filter(_exported_prefix().isin(prefixes))
                require_unique_ids(
                    candidates.rows.unionByName(existing),
                    f"{self._output_folder}/repeated_ids.tsv",
                )
                save_parquet(
                    candidates.staged.select(*_LINEAGE_SCHEMA.names),
                    f"{folder}/origins",
                    replace=True,
                )
            parts = {
                f"{folder}/{base_name(path)}": candidates.of(register)
                for register, path in self.exports.items()
            }
            write_all_delimited(self._spark, parts)

    def _finish_step(self) -> None:
        settings_path = f"{self._step_folder(self._steps_done)}/settings"
        self._files.write_text(f"{settings_path}.new", self._settings)
        self._files.move(f"{settings_path}.new", f"{settings_path}.json")
        self._steps_done += 1
        self._publish_last_step()
        log.info("finished step %d", self._steps_done)

    def _step_folder(self, step: int) -> str:
        return f"{self._progress}/step-{step:06d}"

    def _read_steps(self, table: str, schema: StructType) -> DataFrame:
        paths = (
            f"{self._progress}/{path}"
            for path in self._files.find(self._progress, f"step-*/{table}")
        )
        committed_paths = [
            escape_glob(path)
            for path in paths
            if path < self._step_folder(self._steps_done)
        ]
        return self._spark.read.schema(schema).parquet(*committed_paths)

    def _open(self) -> None:
        if self._steps_done:
            initial_settings = self._files.read_text(
                f"{self._step_folder(0)}/settings.json"
            )
            if initial_settings != self._settings:
                raise ConfigError(
                    f"the export in {self._output_folder} was begun with {initial_settings}"
                )
            self._publish_last_step()
        elif any(self._files.exists(path) for path in self.exports.values()):
            raise ConfigError(
                f"{self._output_folder} holds exports with no record of the files that are in them"
            )

    def _publish_last_step(self) -> None:
        folder = self._step_folder(self._steps_done - 1)
        pending_exports = self._files.find(folder, "*_export.tsv")
        step = base_name(folder)
        self._files.move_all(
            {
                f"{folder}/{name}": f"{self._output_folder}/{name}/{step}"
                for name in pending_exports
            }
        )


def resume_catalogue_export(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    config: ExportConfig,
    files_per_step: int = FILES_PER_STEP,
    max_steps: int | None = None,
) -> ExportLedger:
    """Export the unprocessed dump files, stopping after `max_steps` steps if set.

    The completed exports contain the same rows as `export_catalogue`, regardless of interruptions.
    A run with no pending work is a no-op.
    """
    ledger = ExportLedger(spark, input_folder, output_folder, config)
    ledger.export_files(
        create_file_name_df(spark, list_dump_files(spark, input_folder)),
        files_per_step,
        max_steps,
    )
    return ledger
