"""Build import-ready exports from transcribed register files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from shelfmark.errors import MISSING_HEADERS_MESSAGE, ConfigError, MissingHeadersError
from shelfmark.functions.ids import labelled_file_name
from shelfmark.operators.exports import MAX_ERROR_EXAMPLES
from shelfmark.operators.register_files import check_headers, register_export_rows
from shelfmark.schema import REGISTER_EXPORT_COLUMNS, REGISTER_HEADERS
from shelfmark.sources.delimited import write_csv_per_file, write_delimited
from shelfmark.sources.register_folder import read_register_files
from shelfmark.sources.scratch import materialise

log = logging.getLogger(__name__)

EXPORT_LABEL = "export.csv"
_SNAPSHOT_COLUMNS = ("row_no", "clean_title", *REGISTER_HEADERS.values())


@dataclass(frozen=True)
class RegisterExportResult:
    """The exported rows and the rejected files of a run."""

    rows: DataFrame
    refused: DataFrame


def get_rejected_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their `missing_headers` and an `error` message."""
    return checked_files.filter(~col("accepted")).select(
        "file_name", "missing_headers", lit(MISSING_HEADERS_MESSAGE).alias("error")
    )


def validate_register_files(
    spark: SparkSession,
    input_files: Sequence[str],
    output_folder: str,
    strict: bool = True,
) -> DataFrame:
    """Read the files once and validate their headers.

    If `strict`, an invalid file raises `MissingHeadersError`. Otherwise invalid files are listed in
    `<output_folder>/refused_files.tsv` and the job continues without them.
    """
    checked_files = materialise(check_headers(read_register_files(spark, input_files)))
    rejected_files = get_rejected_files(checked_files).withColumn(
        "missing_headers", array_join("missing_headers", ", ")
    )
    examples = [
        f"{row.file_name} lacks {row.missing_headers}"
        for row in rejected_files.take(MAX_ERROR_EXAMPLES)
    ]
    if examples:
        message = f"{MISSING_HEADERS_MESSAGE}: {'; '.join(examples)}"
        if strict:
            raise MissingHeadersError(message)
        log.warning(message)
    if not strict:
        write_delimited(rejected_files, f"{output_folder}/refused_files.tsv")
    return checked_files


def write_register_exports(
    checked_files: DataFrame, output_folder: str, debug: bool = False
) -> DataFrame:
    """Write `<stem>_export.csv` for each accepted file, and return the rows written."""
    accepted_files = checked_files.filter("accepted")
    rows = materialise(register_export_rows(checked_files))
    write_csv_per_file(
        accepted_files, rows, REGISTER_EXPORT_COLUMNS, output_folder, EXPORT_LABEL
    )
    if debug:
        write_csv_per_file(
            accepted_files,
            rows,
            _SNAPSHOT_COLUMNS,
            f"{output_folder}/snapshots",
            "clean_titles.csv",
        )
    return rows


def export_registers(
    spark: SparkSession,
    input_files: Sequence[str],
    output_folder: str,
    debug: bool = False,
    strict: bool = True,
) -> RegisterExportResult:
    """Validate, clean and export each register file to a single CSV file, overwriting it on a rerun.

    With `debug`, each file's table with clean titles is also saved under `<output_folder>/snapshots`.
    For `strict`, see `validate_register_files`.
    """
    checked_files = validate_register_files(spark, input_files, output_folder, strict)
    name_counts = (
        checked_files.filter("accepted")
        .groupBy(labelled_file_name("file_name", EXPORT_LABEL).alias("name"))
        .count()
    )
    if collision := name_counts.filter(col("count") > 1).first():
        raise ConfigError(
            f"several register files would be exported as {collision['name']}"
        )
    return RegisterExportResult(
        write_register_exports(checked_files, output_folder, debug),
        get_rejected_files(checked_files),
    )
