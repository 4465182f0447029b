"""Read and write TSV and CSV exports, preserving whitespace, quotes and line breaks in values.

Nulls and empty strings are indistinguishable on disk; both are read back as null.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, struct, to_csv
from pyspark.sql.types import StructType

from shelfmark.functions.ids import labelled_file_name
from shelfmark.schema import build_string_ddl
from shelfmark.sources.filesystem import escape_glob
from shelfmark.sources.named_files import write_named_files

_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TSV_READ_OPTIONS = {"sep": "\t", "escape": '"', "lineSep": "\n", "multiLine": True}
_CONCURRENT_WRITES = 8


def write_delimited(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write TSV part files, overwriting `path`. Every part file has a header, even if it has no rows."""
    writer = df.write.options(**_LOSSLESS_CSV_OPTIONS, extension="tsv").partitionBy(
        *partition_by
    )
    writer.csv(path, mode="overwrite", sep="\t", header=True)


def write_headers(partitions: DataFrame, columns: Sequence[str], path: str) -> None:
    """Append a header-only part file for each row of `partitions`, since Spark does not write empty partitions."""
    header = (lit(name).alias(f"cell_{index}") for index, name in enumerate(columns))
    writer = partitions.select("*", *header).write.options(
        **_LOSSLESS_CSV_OPTIONS, extension="tsv"
    )
    writer.partitionBy(*partitions.columns).csv(path, mode="append", sep="\t")


def count_delimited_rows(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Count data `rows` in each partition that has a part file. Header-only partitions count as zero."""
    reader = spark.read.schema(build_string_ddl("first_cell", *partition_by)).options(
        **_TSV_READ_OPTIONS
    )
    lines = (
        reader.csv(escape_glob(path))
        .select(*partition_by, "_metadata.file_path")
        .fillna("")
    )
    return lines.groupBy(*partition_by).agg(
        (count("*") - count_distinct("file_path")).alias("rows")
    )


def write_all_delimited(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Write each table to its path with `write_delimited`, concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_delimited), table, path)
            for path, table in tables.items()
        ]
    for future in futures:
        future.result()


def read_delimited(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the output of `write_delimited`. The schema may omit trailing columns."""
    reader = spark.read.schema(schema).options(
        **_TSV_READ_OPTIONS, recursiveFileLookup=True
    )
    return reader.csv([escape_glob(path) for path in paths], header=True)


def write_csv_per_file(
    files: DataFrame, rows: DataFrame, columns: Sequence[str], folder: str, label: str
) -> None:
    """Write a `<stem>_<label>` CSV for each `file_name` in `files`, with a header and rows ordered by `row_no`."""
    headers = files.select("file_name", lit(-1), lit(",".join(columns)))
    body = rows.select(
        "file_name", "row_no", to_csv(struct(*columns), _LOSSLESS_CSV_OPTIONS)
    )
    lines = headers.union(body).toDF("file_name", "position", "line")
    write_named_files(
        lines.withColumn("file_name", labelled_file_name("file_name", label)), folder
    )
