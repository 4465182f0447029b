"""Prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append columns that downstream filters and joins will reference rather than recompute.

    When Catalyst pushes a filter below a projection, it inlines the projected expression once per
    reference; for a chain of regular expressions, that multiplies the cost of the scan.
    Filters are not pushed below the generator that produces their column, so a single-row generator
    acts as an optimisation barrier. Predicate pushdown still applies to other columns.
    """
    computed = df.withColumn(
        "_once", struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    return computed.drop(*columns).select("*", inline(array("_once"))).drop("_once")
