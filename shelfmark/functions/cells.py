"""Parse delimited text into rows and cells.

Spark's CSV reader applies one schema to every file and does not expose a row's position or actual cell count.
Ids and audits need both, so files are read as raw text and parsed with these expressions.

A cell that starts with a double quote is quoted: it may contain separators, and quotes inside it are
escaped by doubling. A quote anywhere else, or an unterminated one, is treated as a literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# Possessive quantifiers prevent a regex stack overflow on very long cells.
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_CSV_CELL = rf"(?>{_QUOTED_CELL}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_CSV_ROW = rf"(?: *+\r?\n)*+(?: *+\z|({_CSV_CELL}(?:,{_CSV_CELL})*+)(?:\r?\n|\z))"
_BYTE_ORDER_MARK = "\ufeff"


def _strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_csv_rows(text: Column) -> Column:
    """Split CSV text with LF or CRLF line endings into rows, skipping blank lines."""
    return array_remove(
        regexp_extract_all(_strip_byte_order_mark(text), lit(_CSV_ROW), 1), ""
    )


def first_csv_row(text: Column) -> Column:
    """Return the first row of `split_csv_rows` without parsing the rest, or null if there is none."""
    return nullif(regexp_extract(_strip_byte_order_mark(text), _CSV_ROW, 1), lit(""))


def _unquote(cell: Column) -> Column:
    return when(
        cell.like('"%"'), regexp_replace(cell, r'\A"|"\z|"(")', "$1")
    ).otherwise(cell)


def _split_quoted(row: Column, separator: str) -> Column:
    cell_pattern = rf"{separator}({_QUOTED_CELL}(?={separator}|\z)|[^{separator}]*+)"
    return regexp_extract_all(concat(lit(separator), row), lit(cell_pattern), 1)


def split_cells(row: Column, separator: str) -> Column:
    """Split a row into unquoted cell values, using a plain split as a fast path for rows without quotes."""
    unquoted = transform(_split_quoted(row, separator), _unquote)
    return when(row.contains('"'), unquoted).otherwise(split(row, separator))


def cell_at(row: Column, separator: str, position: int) -> Column:
    """Return the cell at `position`, empty or null if missing. Only a quote in or before it triggers a full split."""
    prefix = substring_index(
        concat(row, lit(separator * position)), separator, position + 1
    )
    unquoted = _unquote(get(_split_quoted(row, separator), position))
    return when(prefix.contains('"'), unquoted).otherwise(
        substring_index(prefix, separator, -1)
    )


def after_key(cell: Column) -> Column:
    """Extract the value after the first colon of a `Key: value` cell, including its leading space.

    Returns an empty string if the cell has no colon, and null if the cell is missing or empty.
    """
    return when(cell != "", substr(cell, length(substring_index(cell, ":", 1)) + 2))
