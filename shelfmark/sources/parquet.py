"""Helpers for lossless round trips through a Parquet directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructType

from shelfmark.schema import quoted
from shelfmark.sources.filesystem import escape_glob


def read_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet directory in schema column order. Partition values must have been non-null when written."""
    df = spark.read.schema(schema).parquet(escape_glob(folder))
    # Spark reads an empty partition value back as null.
    string_partition_cols = [
        name for name in partition_by if isinstance(schema[name].dataType, StringType)
    ]
    restored_df = df.withColumns(
        {name: coalesce(name, lit("")) for name in string_partition_cols}
    )
    return restored_df.select(*map(quoted, schema.names))


def save_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write `df` as Parquet and read it back.

    `folder` must not exist unless `replace` is set, which is intended for a job rerunning one of its own steps.
    """
    df.write.partitionBy(*partition_by).parquet(
        folder, "overwrite" if replace else "error"
    )
    return read_parquet(df.sparkSession, folder, df.schema, partition_by)
