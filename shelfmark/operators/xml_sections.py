"""Parse the XML sections of a dump, which contain one `<record>` element per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    from_xml,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from shelfmark.functions.evaluation import with_columns_no_inline
from shelfmark.functions.text import empty_as_null
from shelfmark.schema import FIELDS

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "fault",
    "valueTag": "stray_text",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}

# Spark's XML parser ignores anything after the root element. Each line is therefore wrapped in an
# envelope element whose last child is a sentinel confirming that the whole line was parsed.
_ENVELOPE = ("<envelope>", "<read_to_end>true</read_to_end></envelope>")
_CHILD_FIELDS_DDL = ", ".join(f"{field}: array<string>" for field in FIELDS)
_SCHEMA = (
    f"record array<struct<{_CHILD_FIELDS_DDL}>>, read_to_end boolean, fault string"
)

# Only whitespace, comments and processing instructions may follow a document's root element.
_ENDS_AFTER_RECORD = r"(?s)</record\s*>(?:[ \t\r\n]++|(?><!--.*?-->)|(?><\?.*?\?>))*+\z"

# The parser also matches element names case-insensitively. Outside CDATA, double the first letter of any
# name containing an uppercase letter, so that `<Title>` is treated as an unknown element.
_CAPITALISED_TAG = r"(?s)(<!\[CDATA\[.*?\]\]>)|(</?)(?=\w*\p{Upper})(\w)", "$1$2$3$3"


def _field_text(children: Column) -> Column:
    trimmed = transform(children, lambda text: btrim(text, lit(" \t")))
    return empty_as_null(array_join(array_remove(trimmed, ""), " "))


def parse_xml_lines(lines: DataFrame) -> DataFrame:
    """Parse the record lines of `.xml` files, adding `well_formed` and the fields (all null if malformed).

    Repeated child elements are concatenated with a space; empty and unknown elements are ignored.
    """
    line = col("line_text")
    records = lines.filter(
        col("file_name").endswith(".xml") & line.startswith("<record>")
    )
    wrapped = concat(
        lit(_ENVELOPE[0]), regexp_replace(line, *_CAPITALISED_TAG), lit(_ENVELOPE[1])
    )
    parsed = with_columns_no_inline(
        records, {"xml": from_xml(wrapped, _SCHEMA, _XML_OPTIONS)}
    )
    is_valid = (
        col("xml.fault").isNull() & col("xml.read_to_end") & (size("xml.record") == 1)
    )
    checked = parsed.withColumn(
        "well_formed", coalesce(is_valid & line.rlike(_ENDS_AFTER_RECORD), lit(False))
    )
    record = when(col("well_formed"), get("xml.record", 0))
    return checked.select(
        *lines.columns,
        "well_formed",
        *(_field_text(record[field]).alias(field) for field in FIELDS),
    )
