"""Read transcribed register files."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfmark.errors import ConfigError, NoInputError
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.text_files import (
    base_name,
    create_file_name_df,
    read_text_files,
    read_text_folder,
)


def _read_input(
    spark: SparkSession, fs: HadoopFileSystem, path: str
) -> tuple[list[str], DataFrame]:
    if fs.exists(path):
        return read_text_folder(spark, path, "*.csv", whole=True)
    folder, _, pattern = path.rpartition("/")
    return read_text_folder(spark, folder or ".", pattern, whole=True)


def read_register_files(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    """Return the `file_name` and full `csv_text` of each file, including empty files.

    Each input is a file, a directory of `*.csv` files, or a directory followed by a glob pattern. Quoted line
    breaks make CSV files unsplittable, so each file is read by a single task.
    """
    if not inputs:
        raise NoInputError("no register file was given")
    inputs = [inputs] if isinstance(inputs, str) else inputs
    fs = HadoopFileSystem(spark)
    file_paths = {path for path in inputs if fs.exists(path) and fs.is_file(path)}
    scans = [_read_input(spark, fs, path) for path in inputs if path not in file_paths]
    if file_paths:
        scans.append(
            (
                list(map(base_name, file_paths)),
                read_text_files(spark, sorted(file_paths), whole=True),
            )
        )

    file_names = [name for names, _ in scans for name in names]
    name, count = Counter(file_names).most_common(1)[0]
    if count > 1:
        raise ConfigError(
            f"{count} register files are named {name}, so their rows could not be told apart"
        )

    text_df = reduce(DataFrame.union, (df for _, df in scans))
    # Scans skip empty files, so add them back to be rejected by name later. The anti-join compares only file names.
    empty_df = create_file_name_df(spark, file_names).join(
        text_df.select("file_name"), "file_name", "left_anti"
    )
    return text_df.select("file_name", col("value").alias("csv_text")).union(
        empty_df.withColumn("csv_text", lit(""))
    )
