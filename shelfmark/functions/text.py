"""Column expressions for free text. Trimming removes leading and trailing spaces only, not other whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
    trim,
)


def trim_or_empty(text: Column | str) -> Column:
    """Trim the text, replacing null with the empty string."""
    return coalesce(trim(text), lit(""))


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or space-only text, and true otherwise. Never returns null."""
    return trim_or_empty(text) != ""


def normalise_code(text: Column | str) -> Column:
    """Trim and lowercase a code, such as a language or material type, for grouping."""
    return lower(trim_or_empty(text))


def empty_as_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def extract_number(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group as an integer, or null if it captures nothing.

    Avoids `try_cast`, which would throw and catch an exception for every non-matching row.
    """
    return empty_as_null(regexp_extract(text, pattern, group)).cast("int")


def words(key: Column | str) -> Column:
    """Split a single-spaced key into words, preserving order and duplicates. An empty key yields an empty array."""
    return array_remove(split(key, " "), "")


def distinct_words(key: Column | str) -> Column:
    """Return the distinct words of a single-spaced key."""
    return array_distinct(words(key))


def character_ngrams(text: Column | str, size: int) -> Column:
    """Return all character n-grams of length `size`, preserving order and duplicates."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)
