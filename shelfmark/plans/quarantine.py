"""Quarantine malformed dump lines, unmodified, for manual repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfmark.operators.xml_sections import parse_xml_lines
from shelfmark.reports.dump_audit import find_malformed_lines
from shelfmark.sources.parquet import save_parquet
from shelfmark.sources.scratch import materialise


def quarantine_faulty_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write lines that positional parsing would misread to a new `folder`, with their errors, and return them."""
    return save_parquet(find_malformed_lines(lines), folder)


def import_xml_sections(lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Parse the XML sections of a dump, and write the malformed lines to a new `quarantine_folder`."""
    is_malformed = ~col("well_formed")
    parsed = materialise(
        parse_xml_lines(lines).withColumn(
            "line_text", when(is_malformed, col("line_text"))
        )
    )
    parsed.filter(is_malformed).select(*lines.columns).write.parquet(quarantine_folder)
    return parsed.drop("line_text")
