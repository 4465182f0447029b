"""Column names and schemas shared by readers, transforms and exports."""

# The Dublin Core fields of a catalogue record, in the order they appear in a dump line.
FIELDS = (
    "title",
    "creator",
    "type",
    "publisher",
    "date",
    "language",
    "format",
    "relation",
    "rights",
    "identifier",
    "description",
    "subject",
    "coverage",
    "contributor",
    "source",
)

# The code of the library that delivers its catalogue as a dump of text files.
DUMP_LIBRARY = "NLS"

YEAR_RANGE = ("min_date", "max_date")

# Column order for cleaned records: `clean_title` comes first and the year range follows `date`.
_AFTER_DATE_INDEX = FIELDS.index("date") + 1
CLEANED_COLUMNS = (
    "clean_title",
    *FIELDS[:_AFTER_DATE_INDEX],
    *YEAR_RANGE,
    *FIELDS[_AFTER_DATE_INDEX:],
)

# Required headers of a transcribed register, mapped to their column names.
REQUIRED_HEADERS = {
    "Register Year": "register",
    "Register Block": "block",
    "Page in PDF": "page",
    "Line number": "line",
    "Book Title": "title",
    "Publisher": "publisher",
}
REGISTER_HEADERS = {**REQUIRED_HEADERS, "creator": "creator"}
REGISTER_EXPORT_COLUMNS = ("id", *REGISTER_HEADERS.values(), "clean_title")


def build_string_ddl(*names: str) -> str:
    """Build a DDL schema in which every named column is a string."""
    return ", ".join(f"{name} string" for name in names)


FIELDS_DDL = build_string_ddl(*FIELDS)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
