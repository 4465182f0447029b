"""Row keys and text helpers for document tables, which may have null or duplicate ids and arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfmark.schema import quoted

# A word is a run of characters other than ASCII whitespace. `bytes.split()` uses the same delimiters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1


def with_row_keys(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a `row` struct to avoid column name collisions, and add its row key and `extra_cols`.

    `variant` is a hash of the row. `doc` is its `doc_id`; a null id gets a surrogate near the maximum long value,
    so that such rows sort last and do not form a hot key. Only rows that are equal in every column share a key.
    """
    non_text_cols = (quoted(name) for name in docs.columns if name != "text")
    row_hash = xxhash64("text", to_json(struct(*non_text_cols)))
    doc_key = coalesce(
        col("doc_id").cast("long"), lit(_MAX_ID) - shiftrightunsigned(row_hash, 16)
    )
    return docs.select(
        struct("*").alias("row"),
        doc_key.alias("doc"),
        row_hash.alias("variant"),
        *extra_cols
    )


def has_words(text: Column) -> Column:
    """Check whether the text contains a word (see `WORD_PATTERN`). Unlike a regex, this does not decode the text."""
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name), lit("")).cast("binary")


def with_text(keyed_docs: DataFrame, new_text: Column) -> DataFrame:
    """Unnest the `row` struct with its text replaced. Update `n_chars`, if present, where the text changed."""
    row_schema = keyed_docs.schema["row"].dataType
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in row_schema.names:
        is_unchanged = col("new_text").eqNullSafe(col("row.text"))
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        keyed_docs.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
