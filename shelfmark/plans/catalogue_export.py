"""Build one import-ready export of candidates per register from a folder of raw dump files."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
    xxhash64,
)

from shelfmark.config import ExportConfig
from shelfmark.errors import ConfigError
from shelfmark.functions.titles import clean_title
from shelfmark.operators.cleaning import (
    clean_records,
    explode_year_mentions,
    with_year_range,
    with_year_summary,
)
from shelfmark.operators.dump import parse_fields, with_fields, with_record_ids
from shelfmark.operators.exports import (
    require_unique_ids,
    tag_provenance,
    years_to_dates,
)
from shelfmark.operators.selection import (
    filter_undated,
    filter_year_window,
    join_registers,
    clamp_min_year,
)
from shelfmark.schema import CLEANED_COLUMNS, FIELDS, YEAR_RANGE
from shelfmark.sources.delimited import read_delimited, write_all_delimited
from shelfmark.sources.dump_folder import (
    SCAN_POSITION_COLUMNS,
    assign_row_numbers,
    scan_dump,
)
from shelfmark.sources.filesystem import HadoopFileSystem, encode_path_segment
from shelfmark.sources.scratch import stage_table
from shelfmark.sources.text_files import base_name

log = logging.getLogger(__name__)

# Output subfolder in which a resumable or streaming export tracks the files it has processed.
PROGRESS_FOLDER = "_progress"

EXPORT_SCHEMA = ", ".join(
    f"{name} {'date' if name in YEAR_RANGE else 'string'}"
    for name in ("id", *CLEANED_COLUMNS, "source_library", "register")
)


@dataclass(frozen=True)
class StagedCandidates:
    """Staged export rows for a set of dump files, partitioned so that each register can be read separately."""

    staged: DataFrame
    files: DataFrame
    total_records: int
    prefixes_clash: bool

    @property
    def rows(self) -> DataFrame:
        """The rows of all registers."""
        return self.staged.drop("register_key", "file_name")

    def of(self, register: str) -> DataFrame:
        """Return the rows of one register."""
        pruned = self.staged.filter(col("register_key") == xxhash64(lit(register)))
        return pruned.filter(col("register") == register).drop(
            "register_key", "file_name"
        )


@dataclass(frozen=True)
class CatalogueExportResult:
    """The output of an export run. `exports` and `counts` are keyed by register, `snapshots` by stage."""

    rows: DataFrame
    exports: dict[str, str]
    counts: dict[str, int]
    total_records: int
    snapshots: dict[str, str]


def export_paths(
    spark: SparkSession, input_folder: str, output_folder: str, config: ExportConfig
) -> dict[str, str]:
    """Return each register's output path: `<input folder>_<register>_export.tsv`, a folder of part files."""
    dump_name = base_name(HadoopFileSystem(spark).qualified(input_folder))
    return {
        register: f"{output_folder}/{dump_name}_{encode_path_segment(register)}_export.tsv"
        for register in config.registers
    }


def stage_candidates(
    scanned_lines: DataFrame, config: ExportConfig
) -> StagedCandidates:
    """Parse, select and clean scanned dump lines in one pass without a shuffle.

    Only the date is parsed for every line. Lines that match no register are still staged, without their
    text, because the ids of subsequent records depend on their row numbers.
    """
    with_years = with_year_range(with_fields(scanned_lines, "date"))
    joined = join_registers(
        with_years,
        config.register_table(scanned_lines.sparkSession),
        config.tolerance,
        "left",
    )
    is_candidate = col("register").isNotNull()
    lines = joined.select(
        *SCAN_POSITION_COLUMNS,
        *YEAR_RANGE,
        "register",
        xxhash64("register").alias("register_key"),
        when(is_candidate, col("line_text")).alias("line_text"),
    )
    cleaned = parse_fields(lines).withColumn("clean_title", clean_title("title"))
    scan = assign_row_numbers(stage_table(cleaned, "candidates", ["register_key"]))
    records = with_record_ids(scan.rows.filter(is_candidate), config.skip_first_record)
    projected = records.select(
        "id", *CLEANED_COLUMNS, "register", "register_key", "file_name"
    )
    tagged = tag_provenance(projected, lit(config.library), col("register"))
    return StagedCandidates(
        years_to_dates(clamp_min_year(tagged, config.year_bounds), config.year_bounds),
        scan.files,
        scan.record_count - (scan.file_count if config.skip_first_record else 0),
        scan.prefixes_clash,
    )


def stage_snapshots(
    scanned_lines: DataFrame, config: ExportConfig
) -> dict[str, DataFrame]:
    """Return the output of each cleaning step, keyed by step name. Every row includes its record id."""
    scan = assign_row_numbers(
        stage_table(clean_records(parse_fields(scanned_lines)), "compiled")
    )
    cleaned = with_record_ids(scan.rows, config.skip_first_record).select(
        "id", *CLEANED_COLUMNS
    )
    stages = {
        "columnar": cleaned.select("id", *FIELDS),
        "clean_titles": cleaned.drop(*YEAR_RANGE),
        "datetypes": explode_year_mentions(cleaned, "id"),
        "processed_dates": with_year_summary(cleaned.select("id", "date")).drop("date"),
        "cleaned_dates": cleaned,
        "compiled": cleaned,
    }
    for register, year in config.registers.items():
        candidates = (
            filter_undated(cleaned)
            if year is None
            else filter_year_window(cleaned, year, config.tolerance)
        )
        stages[f"filtered_{register}"] = clamp_min_year(candidates, config.year_bounds)
    return stages


def export_catalogue(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    config: ExportConfig,
    debug: bool = False,
) -> CatalogueExportResult:
    """Export the dump's candidate records for every register in `config`.

    A register without records gets a header-only export, and a rerun overwrites previous exports.
    With `debug`, the output of each cleaning step is saved under `<output_folder>/snapshots`.

    Raises `NoInputError` if the folder has no `*.txt` file. Raises `DuplicateIdError`, before any export
    is written, if files sharing an id prefix produce duplicate ids within a register.
    """
    if HadoopFileSystem(spark).exists(f"{output_folder}/{PROGRESS_FOLDER}"):
        raise ConfigError(
            f"{output_folder} belongs to a resumable export, whose list of files would go wrong"
        )
    scanned_lines = scan_dump(spark, input_folder)
    candidates = stage_candidates(scanned_lines, config)
    if candidates.prefixes_clash:
        require_unique_ids(candidates.rows, f"{output_folder}/repeated_ids.tsv")

    output_paths = export_paths(spark, input_folder, output_folder, config)
    stages = stage_snapshots(scanned_lines, config) if debug else {}
    snapshot_paths = {
        stage: f"{output_folder}/snapshots/{encode_path_segment(stage)}.tsv"
        for stage in stages
    }
    tables = {path: candidates.of(register) for register, path in output_paths.items()}
    write_all_delimited(
        spark,
        tables | {snapshot_paths[stage]: table for stage, table in stages.items()},
    )

    counts = dict.fromkeys(config.registers, 0) | dict(
        candidates.rows.groupBy("register").count().collect()
    )
    log.info(
        "%d records read; exported per register: %s", candidates.total_records, counts
    )
    return CatalogueExportResult(
        candidates.rows, output_paths, counts, candidates.total_records, snapshot_paths
    )


def count_snapshot_rows(
    spark: SparkSession, snapshot_paths: dict[str, str]
) -> DataFrame:
    """Read back each saved snapshot and count its rows and distinct ids."""
    snapshots = (
        read_delimited(spark, [path], "id string").withColumn("snapshot", lit(stage))
        for stage, path in snapshot_paths.items()
    )
    placeholders = spark.range(1).select(
        lit(None).alias("id"), explode(lit(list(snapshot_paths))).alias("snapshot")
    )
    return (
        reduce(DataFrame.union, snapshots, placeholders)
        .groupBy("snapshot")
        .agg(count("id").alias("row_count"), count_distinct("id").alias("id_count"))
    )
