"""Shared DuckDB expressions and subqueries used to build the queries' reference SQL."""

from shelfmark.schema import FIELDS

FIELD_LIST = ", ".join(f'"{field}"' for field in FIELDS)

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_YEAR_MENTION_PATTERN = r"c(?:a\.?|irca)? ?([0-9]{4})|([0-9]{4})\?|([0-9]{4})"


def _replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"


def stripped(title: str) -> str:
    """Build SQL that strips title metadata. Dotted capital I is special-cased as DuckDB's `lower` drops its dot."""
    lowercased = f"lower(replace({title}, chr(304), 'i' || chr(775)))"
    without_tags = _replace(lowercased, r"\[(microform|illustrated|a novel|plates)\]")
    tokens = (
        f"regexp_extract_all({without_tags}, " + r"'[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')"
    )
    filtered_tokens = f"list_filter({tokens}, lambda w: w NOT IN ('n', 'nos', 'ed', 'vol', 'vols', 'volume', 'volumes'))"
    joined = f"if({title} IS NULL, NULL, coalesce(array_to_string({filtered_tokens}, ''), ''))"
    without_numbers = _replace(joined, r"\p{Nd}{1,4}( *- *\p{Nd}{1,4})?")
    return _replace(
        _replace(without_numbers, _WHITESPACE_PATTERN + "{2,}", " "),
        f"^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$",
    )


def normalised(text: str) -> str:
    """Build SQL that normalises text to space-separated, lowercase ASCII alphanumeric words."""
    replaced = f"replace(replace(replace(replace({text}, '&amp;', '&'), '&', 'and'), '''', ''), '`', '')"
    return f"lower(trim({_replace(replaced, '[^a-zA-Z0-9]+', ' ')}, ' '))"


def cleaned(title: str) -> str:
    """Build SQL that cleans a title by stripping its metadata and normalising it."""
    return normalised(stripped(title))


def year_mentions_sql(date: str, group: int) -> str:
    """Build a SQL list with one element per year mention: the year if capture group `group` matched, else null."""
    return f"list_transform(regexp_extract_all({date}, '{_YEAR_MENTION_PATTERN}', {group}), lambda y: try_cast(y AS INT))"


def summary_years_sql(date: str) -> list[str]:
    """Build SQL expressions for the first uncertain (`1863?`), first circa, and min and max unqualified years."""
    first_qualified_years = [
        f"list_filter({year_mentions_sql(date, group)}, lambda y: y IS NOT NULL)[1]"
        for group in (2, 1)
    ]
    return [
        *first_qualified_years,
        f"list_min({year_mentions_sql(date, 3)})",
        f"list_max({year_mentions_sql(date, 3)})",
    ]


def year_columns_sql(date: str) -> str:
    """Build the SELECT expressions for `min_date` and `max_date`."""
    years = ", ".join(summary_years_sql(date))
    return f"least({years}) AS min_date, greatest({years}) AS max_date"


def with_cleaning_sql(relation: str) -> str:
    """Build a subquery that adds `clean_title`, `min_date` and `max_date` to a relation of records."""
    return f"(SELECT *, {cleaned('title')} AS clean_title, {year_columns_sql('date')} FROM {relation})"


def taken(relation: str, tolerance: int = 1) -> str:
    """Build a subquery joining cleaned records to their candidate registers, clamping `min_date` to at least 1678."""
    return f"""(
        SELECT r.* REPLACE (if(min_date < 1678, 1678, min_date) AS min_date), register
        FROM {relation} r, register_years
        WHERE if(year IS NULL, min_date IS NULL, min_date <= year + {tolerance} AND max_date >= year - {tolerance})
    )"""


def export_date_sql(year_col: str) -> str:
    """Build a SELECT expression that converts a year to its export date (1 January), or null if out of range."""
    return f"if({year_col} BETWEEN 1678 AND 2262, make_date({year_col}, 1, 1), NULL) AS {year_col}"


def split_cells_sql(row: str, separator: str) -> str:
    """Build SQL that splits a delimited row into a list of cells and unquotes them."""
    raw_cells = f"""regexp_extract_all({row} || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1)"""
    return f"""list_transform({raw_cells}, lambda c: if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c))"""


def parse_number_sql(cell: str) -> str:
    """Build SQL that parses a page or line number as an integer, or null if it is invalid."""
    return f"try_cast(regexp_extract({cell}, '^ *([0-9]{{1,9}}) *$', 1) AS INT)"


def first_year_sql(label: str) -> str:
    """Build SQL that extracts the first four-digit year from a register label."""
    return f"try_cast(regexp_extract({label}, '[0-9]{{4}}') AS INT)"


def word_set_sql(title: str) -> str:
    """Build SQL that lists the distinct words in a clean title."""
    return f"list_distinct(string_split({title}, ' '))"


ID_PREFIX = r"coalesce(nullif(regexp_extract(file_name, '([0-9]{2})\.txt$', 1), ''), file_name[:-5])"
SURNAME = "nullif(" + normalised("split_part(creator, ',', 1)") + ", '')"

DUMP_LINES = rf"""(
    SELECT file_name, line_no, {ID_PREFIX} AS prefix, {split_cells_sql("line_text", chr(9))} AS written,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no
    FROM catalogue_lines
    WHERE ends_with(file_name, '.txt') AND regexp_matches(line_text, '[^ \t]')
)"""

_DUMP_FIELDS = ", ".join(
    f"""regexp_replace(nullif(written[{position}], ''), '^[^:]*:?', '') AS "{field}" """
    for position, field in enumerate(FIELDS, 1)
)
DUMP_RECORDS = f"""(
    SELECT file_name, line_no, prefix, row_no, prefix || ':' || row_no AS id, {_DUMP_FIELDS} FROM {DUMP_LINES}
)"""
CLEAN_DUMP = with_cleaning_sql(DUMP_RECORDS)
RECORDS = with_cleaning_sql("library_records")

ALL_RECORDS = f"""(
    SELECT 'NLS' AS library, 'NLS:' || id AS id, clean_title, title, creator, publisher, date, min_date, max_date
    FROM {CLEAN_DUMP}
    UNION ALL
    SELECT library, library || ':' || local_id, clean_title, title, creator, publisher, date, min_date, max_date
    FROM {RECORDS}
)"""

CHANGED_RECORDS = with_cleaning_sql(f"""(
    SELECT * EXCLUDE (change_kind, changed_at) FROM (
        SELECT record_id, library, local_id, {FIELD_LIST}, change_kind, changed_at, change_id AS last_change_id
        FROM (SELECT *, 'upsert' AS change_kind FROM library_records UNION ALL BY NAME FROM record_changes)
        WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    ) WHERE change_kind = 'upsert'
)""")

_IS_DITTO = """lower(trim(publisher, ' ')) IN ('do', 'do.', 'ditto', '"')"""
ENTRIES = f"""(
    SELECT *, {first_year_sql("register_year")} AS entry_year, {cleaned("book_title")} AS clean_title,
           nullif({normalised("named.publisher")}, '') AS publisher_key
    FROM (
        SELECT *, if({_IS_DITTO}, last_value(own IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY entry_id), own)
                  AS named
        FROM (
            SELECT *, if(trim(publisher, ' ') <> '' AND NOT {_IS_DITTO}, struct_pack(entry_id, publisher), NULL)
                      AS own
            FROM register_entries
        )
    )
)"""

REVIEW_DECISIONS = """(
    SELECT entry_id, record_id,
           coalesce(first(decision ORDER BY reviewed_at DESC, review_id DESC) FILTER (decisive), 'open') AS verdict,
           max(reviewed_at) FILTER (decisive) AS decided_at,
           count(*) AS review_count,
           count(DISTINCT decision) FILTER (decisive) = 2 AS disputed
    FROM (SELECT DISTINCT *, decision IN ('confirmed', 'rejected') AS decisive FROM match_reviews)
    GROUP BY entry_id, record_id
)"""

# Join conditions between an entry aliased as `e` and a record aliased as `r`.
YEAR_IN_RANGE = "r.min_date <= e.entry_year + 1 AND r.max_date >= e.entry_year - 1"
SAME_TITLE = "e.clean_title = r.clean_title AND e.clean_title <> ''"
MATCH_CONDITION = f"{SAME_TITLE} AND {YEAR_IN_RANGE}"
YEAR_GAP = """if(
    r.min_date + e.entry_year IS NULL, NULL, greatest(r.min_date - e.entry_year, e.entry_year - r.max_date, 0)
)"""
