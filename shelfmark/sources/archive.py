"""Restore raw input files from warehouse archive tables so that file-based jobs can run on them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.sources.named_files import write_named_files
from shelfmark.sources.scratch import new_scratch_path


def restore_dump(lines: DataFrame) -> str:
    """Rebuild dump files from archived lines in a new scratch folder and return its path."""
    folder = f"{new_scratch_path(lines.sparkSession, 'restored')}/catalogue"
    write_named_files(
        lines.withColumnsRenamed({"line_no": "position", "line_text": "line"}), folder
    )
    return folder


def restore_register_files(files: DataFrame) -> str:
    """Write archived register files to a new scratch folder and return a glob pattern matching them."""
    folder = new_scratch_path(files.sparkSession, "restored")
    write_named_files(files.select("file_name", col("csv_text").alias("line")), folder)
    return f"{folder}/*"
