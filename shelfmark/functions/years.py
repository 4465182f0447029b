"""Parse free-text dates into years and year ranges."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    col,
    get,
    greatest,
    least,
    lit,
    make_date,
    regexp_extract_all,
    when,
)

# Matches a single year. Capture groups: 1 circa (`c1863`), 2 uncertain (`1863?`), 3 unqualified.
YEAR_PATTERN = r"c(?:a\.?|irca)? ?([0-9]{4})|([0-9]{4})\?|([0-9]{4})"
YEAR_PATTERN_GROUPS = {"circa_date": 1, "question_date": 2, "unqualified_date": 3}

# The first and last year whose 1 January fits in the nanosecond timestamps used by downstream tools.
EXPORT_YEARS = (1678, 2262)
CALENDAR_YEARS = (1, 9999)

# The inclusive range of years to export, or None to export all years unchanged.
YearBounds = tuple[int, int] | None

DEFAULT_TOLERANCE = 1

# A range matches if its distance from a register's year is less than the tolerance plus this margin.
TOLERANCE_MARGIN = 0.1


def _extract_years_of_kind(date: Column | str, kind: str) -> Column:
    # Always match the full pattern so that a circa year is never also parsed as unqualified.
    matches = regexp_extract_all(date, lit(YEAR_PATTERN), YEAR_PATTERN_GROUPS[kind])
    return array_remove(matches, "").cast("array<int>")


def extract_years(text: Column | str) -> Column:
    """Extract all years from the text in order, regardless of qualifier."""
    return regexp_extract_all(text, lit("[0-9]{4}"), 0).cast("array<int>")


def year_summary(date: Column | str) -> dict[str, Column]:
    """Return the first uncertain year, the first circa year, and the min and max unqualified years."""
    unqualified = _extract_years_of_kind(date, "unqualified_date")
    return {
        "question_date": get(_extract_years_of_kind(date, "question_date"), 0),
        "circa_date": get(_extract_years_of_kind(date, "circa_date"), 0),
        "min_uq_date": array_min(unqualified),
        "max_uq_date": array_max(unqualified),
    }


def year_range(date: Column | str) -> dict[str, Column]:
    """Return `min_date` and `max_date` across the `year_summary` values. Both are null if no year is found."""
    summary = year_summary(date).values()
    return {"min_date": least(*summary), "max_date": greatest(*summary)}


def extract_label_year(label: Column | str) -> Column:
    """Extract the year (the first four consecutive digits, if any) from a register label such as `1863b`."""
    return get(extract_years(label), 0)


def year_gap(year_col: str) -> Column:
    """Return the distance in years from `year_col` to the row's year range: 0 if inside it, null if unknown."""
    gap = greatest(col("min_date") - col(year_col), col(year_col) - col("max_date"))
    return when(gap < 0, 0).otherwise(gap)


def max_year_gap(tolerance: float) -> int:
    """Return the largest whole-year gap allowed by a possibly fractional tolerance."""
    return math.ceil(tolerance + TOLERANCE_MARGIN) - 1


def overlaps_year(year: Column, tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """Check whether the row's year range overlaps `year` plus or minus the tolerance. Null if either is unknown."""
    max_gap = max_year_gap(tolerance)
    return (col("min_date") - max_gap <= year) & (col("max_date") + max_gap >= year)


def is_undated() -> Column:
    """Check whether the row has no year range."""
    return col("min_date").isNull() & col("max_date").isNull()


def year_start_date(year: Column, bounds: YearBounds = EXPORT_YEARS) -> Column:
    """Return 1 January of the year, or null if the year is 0 or outside `bounds`."""
    return make_date(
        when(year.between(*(bounds or CALENDAR_YEARS)), year), lit(1), lit(1)
    )
