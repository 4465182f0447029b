"""Read a folder of catalogue dump files and assign each record its row number within its file.

Files of any size are read in splits. Each task assigns sequential ids to its records; once those ids
are persisted, one offset per split is enough to convert them to row numbers. The records themselves
are never shuffled, and the row numbers do not depend on how the files were split.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    left,
    length,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from shelfmark.errors import NoInputError
from shelfmark.functions.ids import DUMP_SUFFIX, id_prefix
from shelfmark.operators.dump import is_blank_line
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.scratch import materialise, stage_table
from shelfmark.sources.text_files import read_text_files, read_text_folder

DUMP_PATTERN = f"*{DUMP_SUFFIX}"
SPLIT_COLUMNS = ["file_name", "split_start"]
SCAN_POSITION_COLUMNS = [*SPLIT_COLUMNS, "read_order"]


@dataclass(frozen=True)
class NumberedScan:
    """Scanned rows with their `row_no`, plus file statistics collected while numbering them."""

    rows: DataFrame
    files: DataFrame
    record_count: int
    file_count: int
    prefixes_clash: bool


def list_dump_files(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the `*.txt` files directly under `folder`. Raises `NoInputError` if there are none."""
    file_names = HadoopFileSystem(spark).find_files(folder, DUMP_PATTERN)
    if not file_names:
        raise NoInputError(f"there is no {DUMP_PATTERN} file in {folder}")
    return file_names


def with_scan_position(raw_lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of a text scan with `SCAN_POSITION_COLUMNS`. Lines may end in LF or CRLF."""
    line = col("value")
    line_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    lines = raw_lines.select(*SPLIT_COLUMNS, line_text.alias("line_text"))
    return lines.filter(~is_blank_line()).withColumn(
        "read_order", monotonically_increasing_id()
    )


def scan_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read record lines and scan positions from the `*.txt` files directly under `folder`. At least one must exist."""
    _, raw_lines = read_text_folder(spark, folder, DUMP_PATTERN)
    return with_scan_position(raw_lines)


def scan_dump_files(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read record lines and scan positions from the named files."""
    return with_scan_position(
        read_text_files(spark, [f"{folder}/{name}" for name in file_names])
    )


def assign_row_numbers(staged_rows: DataFrame) -> NumberedScan:
    """Replace `split_start` and `read_order` with `row_no`, the record's 0-based position within its file.

    The input must already be written to storage, since a second scan could split the files differently,
    and must still contain every scanned line at least once.
    """
    record_count = col("last") - col("first") + 1
    row_offset = (
        F.sum(record_count).over(Window.partitionBy("file_name").orderBy("split_start"))
        - record_count
    )
    splits = materialise(
        staged_rows.groupBy(*SPLIT_COLUMNS)
        .agg(F.min("read_order").alias("first"), F.max("read_order").alias("last"))
        .select(
            *SPLIT_COLUMNS,
            record_count.alias("records"),
            (row_offset - col("first")).alias("shift"),
        )
    )
    totals = splits.agg(
        count("*").alias("splits"),
        zeroifnull(F.sum("records")).alias("records"),
        count_distinct("file_name").alias("files"),
        count_distinct(id_prefix(col("file_name"))).alias("prefixes"),
    ).first()
    rows = (
        staged_rows.join(
            broadcast_if_small(splits.drop("records"), totals.splits), SPLIT_COLUMNS
        )
        .withColumn("row_no", col("read_order") + col("shift"))
        .drop("split_start", "read_order", "shift")
    )
    files = splits.select("file_name").distinct()
    return NumberedScan(
        rows, files, totals.records, totals.files, totals.prefixes < totals.files
    )


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file_name`, `row_no` and `line_text` for every record in the folder's `*.txt` files."""
    return assign_row_numbers(stage_table(scan_dump(spark, folder), "lines")).rows
