"""Materialize intermediate tables of the corpus operators in the cluster's shared scratch directory."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from shelfmark.operators.joins import broadcast_if_small
from shelfmark.sources.scratch import stage_table

_STAGING_CONF = {
    # Shuffle files are not reused once the table is written, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of a text batch are held in memory during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back, saving executor disk and memory."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STAGING_CONF}
    try:
        for name, value in _STAGING_CONF.items():
            conf.set(name, value)
        return stage_table(df, label)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def stage_in_passes(passes: Iterable[DataFrame], label: str) -> DataFrame:
    """Stage one or more parts sequentially and union them, so only one part's shuffle files are on disk at a time."""
    return reduce(DataFrame.union, (stage(part, label) for part in passes))


def sized(staged_df: DataFrame) -> DataFrame:
    """Count the rows of a narrow staged table (a few short columns), and add a broadcast hint only if it is small."""
    return broadcast_if_small(staged_df, staged_df.count())


def bounded_sample(
    staged_df: DataFrame, sample_hash: Column, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows of a staged table by `sample_hash`. A table within the limit is returned in full.

    Rows are pre-filtered, since otherwise every task would send its own `max_rows` candidates to a single task.
    """
    bucket = pmod(sample_hash, lit(max(staged_df.count(), 1)))
    return (
        staged_df.filter(bucket < 2 * max_rows)
        .orderBy(bucket, sample_hash)
        .limit(max_rows)
    )
