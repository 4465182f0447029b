"""Tests for parsing years from date strings, filtering by year and converting years to export dates."""

from datetime import date

import pytest
from pyspark.sql.functions import array

from shelfmark.functions.years import extract_label_year, year_range, year_summary
from shelfmark.operators.exports import years_to_dates
from shelfmark.operators.selection import (
    filter_undated,
    filter_year_window,
    join_registers,
    clamp_min_year,
)
from tests.comparison import assert_same_rows, evaluate, collect_sorted_rows

# Date string -> (uncertain year, circa year, min unqualified year, max unqualified year, range start, range end).
DATE_CASES = {
    "[1985]": (None, None, 1985, 1985, 1985, 1985),
    "ca. 1850": (None, 1850, None, None, 1850, 1850),
    "circa 1850": (None, 1850, None, None, 1850, 1850),
    "c. 1850 C1860": (None, None, 1850, 1860, 1850, 1860),
    "1863?": (1863, None, None, None, 1863, 1863),
    "c1863?": (None, 1863, None, None, 1863, 1863),
    "Dec 1863": (None, 1863, None, None, 1863, 1863),
    "1863-64": (None, None, 1863, 1863, 1863, 1863),
    "c1850 c1870": (None, 1850, None, None, 1850, 1850),
    "1870? 1850?": (1870, None, None, None, 1870, 1870),
    "1850? c1860 1870": (1850, 1860, 1870, 1870, 1850, 1870),
    "18631864": (None, None, 1863, 1864, 1863, 1864),
    "12345": (None, None, 1234, 1234, 1234, 1234),
    "5623 [1863]": (None, None, 1863, 5623, 1863, 5623),
    "0000": (None, None, 0, 0, 0, 0),
    **dict.fromkeys(["Sep 85", "[186-?]", "١٨٦٣", " ", None], (None,) * 6),
}
RANGES = [
    (year, year) for year in (0, *range(1859, 1868), 1898, 1899, 1900, 1901, 9999)
]
RANGES += [(1710, 1969), (0, 9999), (1800, 1861), (1865, 2100), (None, None)]


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(RANGES, "min_date int, max_date int")


def test_parses_years_from_date_strings(spark):
    years = array(*year_summary("text").values(), *year_range("text").values())
    assert list(map(tuple, evaluate(spark, years, list(DATE_CASES)))) == list(
        DATE_CASES.values()
    )


def test_extract_label_year_returns_first_four_digits(spark):
    assert evaluate(
        spark, extract_label_year("text"), [" 1863B", "18631", "l837", None]
    ) == [1863, 1863, None, None]


@pytest.mark.parametrize("tolerance", [0, 0.5, 0.95, 1, 1.0, 2, 250, 1e12])
def test_registers_match_year_ranges_within_tolerance(spark, ranges, tolerance):
    register_years = {
        "a": 1863,
        "b|c": 1900,
        "early": -1,
        "late": 10_000,
        "undated": None,
        "also undated": None,
    }
    expected = [
        (low, high, name, year)
        for low, high in RANGES
        for name, year in register_years.items()
        if (
            low is year
            if None in (low, year)
            else max(low - year, year - high) < tolerance + 0.1
        )
    ]
    registers = spark.createDataFrame(
        list(register_years.items()), "register string, year int"
    )
    assert_same_rows(
        collect_sorted_rows(join_registers(ranges, registers, tolerance)), expected
    )
    assert_same_rows(
        collect_sorted_rows(filter_year_window(ranges, 1863, tolerance)),
        [r[:2] for r in expected if r[2] == "a"],
    )


def test_only_records_without_years_are_undated(ranges):
    assert collect_sorted_rows(filter_undated(ranges)) == [(None, None)]


def test_export_clamps_min_year_and_nulls_out_of_range_years(spark):
    cases = {
        (1600, 1900): (date(1678, 1, 1), date(1900, 1, 1)),
        (1557, 1557): (date(1678, 1, 1), None),
        (2262, 2263): (date(2262, 1, 1), None),
        (None, None): (None, None),
    }
    years = spark.createDataFrame(list(cases), "min_date int, max_date int")
    assert list(map(tuple, years_to_dates(clamp_min_year(years)).collect())) == list(
        cases.values()
    )
