"""A streaming source that discovers new files in a directory, regardless of name or size.

Spark's built-in file source skips names that start with `_` or `.`, and delivers files twice if any name in
their batch contains a glob character. This source emits file names, and each micro-batch's files are then read
in splits as in a batch job. Each offset lists its batch's file names, so a replay after a failure gets the same
files. After a restart, the source emits the directory's existing files again, so the sink must deduplicate them.
"""

import sys
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.named_files import resolve_arrow_path

# Pickle the data source by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def watch_arrivals(
    spark: SparkSession, folder: str, suffix: str, max_files_per_batch: int
) -> DataFrame:
    """Stream the `file_name` of each file directly under `folder` that ends in `suffix`.

    Files must be fully written before they are moved into the directory.
    """
    spark.dataSource.register(_ArrivalSource)
    options = {
        "folder": HadoopFileSystem(spark).qualified(folder),
        "suffix": suffix,
        "limit": max_files_per_batch,
    }
    return spark.readStream.format(_ArrivalSource.name()).options(**options).load()


class _ArrivalSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "file_arrivals"

    def schema(self) -> str:
        return "file_name string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ArrivalReader(
            self.options["folder"], self.options["suffix"], int(self.options["limit"])
        )


class _ArrivalReader(DataSourceStreamReader):
    def __init__(self, folder: str, suffix: str, limit: int):
        self._folder = folder
        self._suffix = suffix
        self._limit = limit
        self._run = uuid.uuid4().hex
        self._announced: set[str] = set()
        self._last = self.initialOffset()

    def initialOffset(self) -> dict:
        return {"run": "", "names": ""}

    def latestOffset(self) -> dict:
        fs, root = resolve_arrow_path(self._folder)
        names = {
            file_info.base_name
            for file_info in fs.get_file_info(FileSelector(root))
            if file_info.is_file
        }
        new_names = sorted(
            name for name in names - self._announced if name.endswith(self._suffix)
        )
        return (
            {"run": self._run, "names": "/".join(new_names[: self._limit])}
            if new_names
            else self._last
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        names = list(filter(None, end["names"].split("/")))
        self._announced.update(names)
        self._last = end
        return [InputPartition(names)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        return zip(partition.value)
