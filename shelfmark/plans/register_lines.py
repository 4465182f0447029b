"""Deduplicate register pages or lines transcribed more than once, keeping the latest version of each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct

from shelfmark.functions.titles import clean_title
from shelfmark.operators.entries import parse_number
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.keyed_table import KeyedTable
from shelfmark.sources.scratch import materialise

_LINE_KEY = ["file_name", "line_key"]
_CONTENT_COLUMNS = [
    "entry_id",
    "page",
    "line",
    "book_title",
    "publisher",
    "clean_title",
]
_TRANSCRIPTION_SCHEMA = (
    "file_name string, line_key string, entry_id bigint, page int, line int, book_title string, "
    "publisher string, clean_title string"
)


def _to_transcriptions(entries: DataFrame) -> DataFrame:
    parsed = entries.withColumns(
        {"page": parse_number("page_in_pdf"), "line": parse_number("line_number")}
    )
    # If the page or line number cannot be parsed, fall back to a unique key based on the entry id.
    line_key = coalesce(
        concat("page", lit("/"), "line"), concat(lit("entry "), "entry_id")
    )
    keyed = parsed.withColumns(
        {"line_key": line_key, "clean_title": clean_title("book_title")}
    )
    return keyed.select(*_LINE_KEY, *_CONTENT_COLUMNS)


class RegisterLineStore:
    """A table of each line's latest transcription, plus a history table of superseded transcriptions."""

    def __init__(self, spark: SparkSession, folder: str):
        current_schema = (
            f"{_TRANSCRIPTION_SCHEMA}, versions bigint, titles_differ boolean"
        )
        self._current = KeyedTable(
            spark, f"{folder}/current", current_schema, _LINE_KEY
        )
        self._replaced = KeyedTable(
            spark,
            f"{folder}/replaced",
            f"{_TRANSCRIPTION_SCHEMA}, replaced_by bigint",
            ["entry_id"],
        )

    def load(self, entries: DataFrame) -> None:
        """Upsert entries, keeping the entire row with the highest `entry_id` for each line.

        Each affected line is recomputed from all its known transcriptions, so loads are idempotent,
        order-independent and safe to retry after a failure.
        """
        incoming = materialise(_to_transcriptions(entries))
        affected_keys = incoming.select(*_LINE_KEY)
        all_versions = incoming
        for table in (self._current, self._replaced):
            all_versions = all_versions.unionByName(
                table.rows_matching(affected_keys).select(*incoming.columns)
            )
        all_versions = all_versions.dropDuplicates(["entry_id"])

        titles_differ = coalesce(
            F.min("clean_title") != F.max("clean_title"), lit(False)
        )
        latest = materialise(
            all_versions.groupBy(*_LINE_KEY)
            .agg(
                F.max(struct(*_CONTENT_COLUMNS)).alias("newest"),
                count("*").alias("versions"),
                titles_differ.alias("titles_differ"),
            )
            .select(*_LINE_KEY, "newest.*", "versions", "titles_differ")
        )
        replacements = latest.filter(col("versions") > 1).select(
            *_LINE_KEY, col("entry_id").alias("replaced_by")
        )
        # Write the history table first, so that a failure between the two writes cannot lose a transcription.
        self._replaced.upsert(
            lookup_join(all_versions, replacements, _LINE_KEY).filter(
                col("entry_id") != col("replaced_by")
            )
        )
        self._current.upsert(latest)

    def current(self) -> DataFrame:
        """Return the latest entry per line, with the number of `versions` and whether their titles differ."""
        return self._current.read().select(
            "entry_id",
            "file_name",
            "page",
            "line",
            "book_title",
            "publisher",
            "versions",
            "titles_differ",
        )

    def replaced(self) -> DataFrame:
        """Return the superseded entries, with the id of the superseding entry in `replaced_by`."""
        return self._replaced.read().drop("line_key", "clean_title")
