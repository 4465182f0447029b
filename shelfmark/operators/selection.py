"""Select the candidate catalogue records for each copyright register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from shelfmark.functions.years import (
    DEFAULT_TOLERANCE,
    EXPORT_YEARS,
    YearBounds,
    is_undated,
    max_year_gap,
    overlaps_year,
)

_NO_CENTURY = -1
_LAST_YEAR = 9999


def filter_year_window(
    records: DataFrame, year: int, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return records whose year range overlaps `year` plus or minus `tolerance`, excluding undated records."""
    return records.filter(overlaps_year(lit(year), tolerance))


def filter_undated(records: DataFrame) -> DataFrame:
    """Return records whose date is blank or contains no year."""
    return records.filter(is_undated())


def _century(year: Column) -> Column:
    clamped_year = least(greatest(year, lit(0)), lit(_LAST_YEAR))
    return when(year.isNull(), _NO_CENTURY).otherwise((clamped_year / 100).cast("int"))


def join_registers(
    records: DataFrame,
    registers: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    how: str = "inner",
) -> DataFrame:
    """Return one row per record and matching register, adding the `register` and `year` columns.

    A register with a year matches as in `filter_year_window`; one without matches undated records.
    The range join runs as an equi-join on the centuries that each range spans, so a single pass handles
    any number of registers. With `how="left"` every record is preserved, and each century without a
    match yields a row with a null register.
    """
    max_gap = max_year_gap(tolerance)
    centuries = sequence(
        _century(col("min_date") - max_gap), _century(col("max_date") + max_gap)
    )
    year = col("year")
    join_condition = (col("_century") == _century(year)) & (
        year.isNull() | overlaps_year(year, tolerance)
    )
    return (
        records.withColumn("_century", explode(centuries))
        .join(registers, join_condition, how)
        .drop("_century")
    )


def clamp_min_year(records: DataFrame, bounds: YearBounds = EXPORT_YEARS) -> DataFrame:
    """Clamp `min_date` to the lower bound, so that an earlier start year is not exported as null."""
    min_year = bounds[0] if bounds else 0
    return records.withColumn(
        "min_date",
        when(col("min_date") < min_year, min_year).otherwise(col("min_date")),
    )


def select_candidates(
    records: DataFrame,
    registers: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    bounds: YearBounds = EXPORT_YEARS,
) -> DataFrame:
    """Select each register's candidates by their original year range, then clamp `min_date` for export."""
    return clamp_min_year(
        join_registers(records, registers, tolerance).drop("year"), bounds
    )


def count_candidates(
    records: DataFrame, registers: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return each register's candidate count, including zero counts, alongside the total record count."""
    range_counts = records.groupBy("min_date", "max_date").count()
    register_counts = (
        join_registers(range_counts, registers, tolerance)
        .groupBy("register")
        .agg(F.sum("count").alias("taken"))
    )
    return registers.join(register_counts, "register", "left").select(
        "register",
        "year",
        zeroifnull("taken").alias("selected_records"),
        range_counts.agg(zeroifnull(F.sum("count"))).scalar().alias("total_records"),
    )
