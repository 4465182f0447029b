"""People and bodies in a catalogue's flat creator field, such as `Pell, T.,editor. Leith Tide Society.`"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from shelfmark.functions.text import empty_as_null, extract_number
from shelfmark.functions.titles import normalise_text

# Keywords that identify a corporate name.
CORPORATE_KEYWORDS = (
    "Academy",
    "Association",
    "Board",
    "Club",
    "College",
    "Committee",
    "Company",
    "Congress",
    "Council",
    "Department",
    "Firm",
    "Friends",
    "Guild",
    "Institute",
    "Library",
    "Museum",
    "Press",
    "School",
    "Society",
    "Trust",
    "University",
)

# Abbreviations whose period does not end a heading.
ABBREVIATIONS = ("b", "d", "fl", "ca", "St", "Dr", "Mr", "Mrs", "Rev")

_CORPORATE_KEYWORD = rf"(?:&|\b(?:{'|'.join(CORPORATE_KEYWORDS)})\b)"
_PARTICLES = r"(?:\p{Ll}{1,3} |\p{Ll}['’]|St\. ){0,2}"
_NAME_START = rf"{_PARTICLES}\p{{Lu}}"
# Personal names have the form `Surname, Forenames`. A single-word surname may itself be a corporate keyword.
_PERSON_START = rf"(?![^,.]* {_CORPORATE_KEYWORD}|{_CORPORATE_KEYWORD} ){_NAME_START}[\p{{L}}\p{{M}}'’ -]++, ?\p{{Lu}}"
_CORPORATE_START = (
    rf"(?=\p{{Lu}})(?:St\. |\p{{Lu}}\. (?=&))?[^,.]{{0,80}}?{_CORPORATE_KEYWORD}"
)

_PERIOD = rf"(?<=\.)(?<!\b(?:{'|'.join(ABBREVIATIONS)})\.)"
_WORD_PERIOD = rf"{_PERIOD}(?<!\P{{L}}\p{{Lu}}\.)(?<!\A\p{{Lu}}\.)"
_OPEN_YEAR_RANGE = r"(?<=[0-9]-)"
_SEMICOLON = r"(?<!&amp);"

# Any heading can end at a period after a full word, an open year range or a parenthesis; only personal ones at an initial.
_CORPORATE_END = rf"\s*+(?:{_SEMICOLON}|\z)|(?:{_WORD_PERIOD}|{_OPEN_YEAR_RANGE}|(?<=\)))(?:\s++{_NAME_START}|{_PERSON_START})"
_PERSON_END = rf"{_CORPORATE_END}|{_PERIOD}\s*+(?:{_PERSON_START}|{_CORPORATE_START})"
_PARENS_OR_CHAR = r"(?:\([^()]*+\)|.)"
_HEADING = rf"(?s)(?={_PERSON_START}).(?:(?!{_PERSON_END}){_PARENS_OR_CHAR})*+|[^\s;](?:(?!{_CORPORATE_END}){_PARENS_OR_CHAR})*+"

_ACTIVE = r"\b(?:active|fl\.) ?([0-9]{3,4})\??(?:-([0-9]{3,4})?)?"
_BIRTH = r"(?:\bb\. ?(?=[0-9])|(?=[0-9]{3,4}\??-))([0-9]{3,4})"
_DEATH = r"(?:\bd\. ?|-)([0-9]{3,4})"
_NAME = r"(?s)\A(?:\([^()]*+\)|[^,]|,(?= ?\p{Lu}))*+"
_FORENAMES = r"\A[^,]*, ?(\p{Lu}[^,0-9(]*)"
_ROLE = r"(?:,|(?<=[0-9]-)) ?(\p{Ll}[\p{Ll}\p{M} ]*+)(?=,|\.?\z)"
_TRAILING_PERIOD = r"(?<!\p{Lu})\.\z"


def surname_key(creator: Column | str) -> Column:
    """Return the first creator's normalised surname (the text before the first comma), or null if empty."""
    return empty_as_null(normalise_text(substring_index(creator, ",", 1)))


def split_creator_headings(creator: Column | str) -> Column:
    """Split the creator field into one heading per person or corporate body, preserving order."""
    return regexp_extract_all(creator, lit(_HEADING), 0)


def parse_heading(heading_col: str) -> dict[str, Column]:
    """Parse a heading into name parts, birth and death years, roles and active years. Corporate names go in `surname`."""

    def clean_name(name: Column) -> Column:
        return empty_as_null(regexp_replace(trim(name), _TRAILING_PERIOD, ""))

    is_person = col(heading_col).rlike(rf"\A{_PERSON_START}")
    person_heading = when(is_person, col(heading_col))
    without_active_years = regexp_replace(person_heading, _ACTIVE, "")
    return {
        "surname": clean_name(
            coalesce(
                substring_index(person_heading, ",", 1),
                regexp_extract(heading_col, _NAME, 0),
            )
        ),
        "forenames": clean_name(regexp_extract(person_heading, _FORENAMES, 1)),
        "birth_year": extract_number(without_active_years, _BIRTH),
        "death_year": extract_number(without_active_years, _DEATH),
        "roles": regexp_extract_all(heading_col, lit(_ROLE), 1),
        "active_from": extract_number(person_heading, _ACTIVE),
        "active_to": extract_number(person_heading, _ACTIVE, 2),
        "is_person": is_person,
    }


def short_name_key(surname: Column | str, forenames: Column | str) -> Column:
    """Build a normalised key from the first initial and surname, matching the author format used in registers."""
    return empty_as_null(
        normalise_text(concat_ws(" ", left(forenames, lit(1)), surname))
    )
