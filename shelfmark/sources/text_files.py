"""Read text files, including the hidden files that Spark normally skips."""

from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from shelfmark.errors import NoInputError
from shelfmark.functions.ids import source_file_name
from shelfmark.sources.filesystem import HadoopFileSystem, escape_glob
from shelfmark.sources.named_files import copy_files
from shelfmark.sources.scratch import new_scratch_path

_HIDDEN_PREFIXES = ("_", ".")
_ALIAS_PREFIX = "copy-of-"


def base_name(path: str) -> str:
    """Return the last segment of a path, ignoring any trailing slash."""
    return PurePosixPath(path).name


def create_file_name_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame of `file_name` values whose size is known to the query planner."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(sorted(names), pa.string())})
    )


def _scan(
    spark: SparkSession, paths: Sequence[str], whole: bool, **options
) -> DataFrame:
    """Read each line (or file, if `whole`) as `value`, with `file_name` and the split's byte offset, `split_start`.

    In whole-file mode, a file is opened only if its `value` is used.
    """
    patterns = [escape_glob(path) for path in paths]
    if whole:
        df = spark.read.load(patterns, "binaryFile", **options)
        value = col("content").cast("string")
    else:
        df = spark.read.text(patterns, lineSep="\n", **options)
        value = col("value")
    metadata_cols = source_file_name().alias("file_name"), col(
        "_metadata.file_block_start"
    ).alias("split_start")
    return df.select(*metadata_cols, value.alias("value"))


def read_text_files(
    spark: SparkSession, paths: Sequence[str], whole: bool = False
) -> DataFrame:
    """Read UTF-8 files as `file_name`, `split_start` and `value`, with one row per line (or file, if `whole`).

    Spark treats files whose names start with `_` or `.` as hidden and skips them even when they are
    listed explicitly, so these are read from a scratch copy.
    """
    hidden_paths = {
        path for path in paths if base_name(path).startswith(_HIDDEN_PREFIXES)
    }
    text_df = _scan(spark, [path for path in paths if path not in hidden_paths], whole)
    if not hidden_paths:
        return text_df
    scratch_dir = new_scratch_path(spark, "copies")
    HadoopFileSystem(spark).make_folder(scratch_dir)
    copy_paths = {
        path: f"{scratch_dir}/{_ALIAS_PREFIX}{base_name(path)}" for path in hidden_paths
    }
    copy_files(spark, copy_paths)
    original_name = substr("file_name", lit(len(_ALIAS_PREFIX) + 1))
    return text_df.unionByName(
        _scan(spark, list(copy_paths.values()), whole).withColumn(
            "file_name", original_name
        )
    )


def read_text_folder(
    spark: SparkSession, folder: str, pattern: str, whole: bool = False
) -> tuple[list[str], DataFrame]:
    """Return the names and contents of the files directly under `folder` that match a glob pattern.

    See `read_text_files` for the schema. Spark resolves explicit file paths one at a time, so the directory
    is passed instead when the result is equivalent. Raises `NoInputError` if no file matches.
    """
    fs = HadoopFileSystem(spark)
    names = fs.find_files(folder, pattern)
    if not names:
        raise NoInputError(f"there is no {pattern} file in {folder}")
    if fs.is_flat(folder) and not any(
        name.startswith(_HIDDEN_PREFIXES) for name in names
    ):
        return names, _scan(spark, [folder], whole, pathGlobFilter=pattern)
    return names, read_text_files(spark, [f"{folder}/{name}" for name in names], whole)
