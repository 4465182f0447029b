"""Helpers for comparing Spark results with DuckDB results over the same warehouse."""

import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from shelfmark.sources import scratch
from shelfmark.sources.tables import SCHEMAS

# Simulate a large table with a few thousand rows: disable auto-broadcast and lower the skew join thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 64,
}


def run_sql(warehouse: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run the statement in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{warehouse}/{table}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(warehouse: str, statement: str) -> list[tuple]:
    """Run the statement in DuckDB and return its rows."""
    return run_sql(warehouse, statement)[1]


def _row_sort_key(row: tuple) -> str:
    return repr(
        [round(value, 6) if isinstance(value, float) else value for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def _values_match(a, b) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, warehouse: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the statement's result."""
    columns, expected = run_sql(warehouse, statement)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def evaluate(spark: SparkSession, expression: Column, texts: list) -> list:
    """Evaluate an expression on a `text` column built from `texts`, returning the values in input order."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the initial physical plan of every DataFrame checkpointed or staged within the block."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(store_fn):
        def wrapper(df: DataFrame, *args):
            with redirect_stdout(StringIO()) as output:
                df.explain()
            plans.append(output.getvalue())
            return store_fn(df, *args)

        return wrapper

    with (
        patch.object(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        ),
        patch.object(scratch, "save_parquet", with_plan_capture(scratch.save_parquet)),
    ):
        yield plans


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    # Reference every column to prevent column pruning, which would change the size statistics used for planning.
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(xxhash64(*df.columns))
    )
    row_counts = [row_count for _, row_count, _ in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)
