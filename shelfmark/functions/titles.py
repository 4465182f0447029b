"""Title normalisation for matching across collections.

The rules are deliberately simple and must not change, because manually confirmed matches depend on
them: accents are not folded, `no` is kept although `nos` is removed, and cleaning is not
idempotent (a second pass may shorten a title further).
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

# Bracketed tags that describe the copy rather than the work.
FORMAT_TAGS = ("microform", "illustrated", "a novel", "plates")

# Whole words that introduce an issue, edition or volume number.
NUMBERING_WORDS = ("n", "nos", "ed", "vol", "vols", "volume", "volumes")

# A number of up to four digits in any script, or a range of two such numbers.
NUMBER_OR_RANGE = r"\p{Nd}{1,4}(?: *- *\p{Nd}{1,4})?"

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Alnum is ASCII only. The equivalent range-based class causes thread contention on Java 17 and is 20x slower.
_NOT_ALPHANUMERIC = r"\P{Alnum}++"
_TAG = rf"\[(?:{'|'.join(FORMAT_TAGS)})\]"
# Capture and restore the preceding character, because a Java lookbehind would see only half of the
# surrogate pair for a letter outside the Basic Multilingual Plane.
_NUMBERING_WORD = rf"(\A|[^{_WORD_CHARACTERS}])(?:{'|'.join(NUMBERING_WORDS)})(?![{_WORD_CHARACTERS}])"


def _remove_metadata_tokens(title: Column | str) -> Column:
    untagged = regexp_replace(lower(title), _TAG, "")
    return regexp_replace(
        regexp_replace(untagged, _NUMBERING_WORD, "$1"), NUMBER_OR_RANGE, ""
    )


def strip_metadata(title: Column | str) -> Column:
    """Lowercase the title and remove format tags, numbering words, numbers and extra whitespace."""
    collapsed = regexp_replace(
        _remove_metadata_tokens(title), _WHITE_SPACE + "{2,}", " "
    )
    return regexp_replace(collapsed, rf"\A{_WHITE_SPACE}|{_WHITE_SPACE}\z", "")


def normalise_text(text: Column | str) -> Column:
    """Normalise text to lowercase ASCII alphanumeric tokens separated by single spaces.

    Ampersands become `and`, ASCII apostrophes are removed, and any other character is a delimiter.
    """
    expanded = regexp_replace(text, "&(?:amp;)?", "and")
    separated = regexp_replace(
        regexp_replace(expanded, "['`]", ""), _NOT_ALPHANUMERIC, " "
    )
    return lower(trim(separated))


def clean_title(title: Column | str) -> Column:
    """Build the title join key, equivalent to `strip_metadata` followed by `normalise_text`.

    The whitespace cleanup in `strip_metadata` is skipped because `normalise_text` already covers it.
    """
    return normalise_text(_remove_metadata_tokens(title))
