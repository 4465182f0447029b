"""Write single files with exact names from the executors.

Spark's writers produce directories of part files. When a file needs a specific name, its lines are still
sorted and written as part files by as many tasks as needed. A single part is then renamed, or multiple parts
are concatenated, so a failed or retried task never leaves a partial file. Tasks access storage through
Arrow. If only Hadoop can access the storage, Spark's text writer writes the parts and the driver
concatenates them.
"""

import shutil
import sys
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat, lit, sort_array, struct

from shelfmark.sources.filesystem import HadoopFileSystem

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_arrow_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a path qualified by `HadoopFileSystem`."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _is_arrow_accessible(qualified_path: str) -> bool:
    try:
        fs, path = resolve_arrow_path(qualified_path)
        return fs.get_file_info(path).type == arrow_fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _plain(name: str) -> str:
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"{name!r} is not a plain file name")
    return name


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Pair each file name in a sorted batch with the Arrow buffer slice that holds its lines."""
    lines = batch["line"].cast(pa.large_binary())
    name_runs = pc.run_end_encode(batch["file_name"])
    _, offsets, data = lines.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lines.offset :][
        [0, *name_runs.run_ends.to_pylist()]
    ].tolist()
    return zip(
        name_runs.values.to_pylist(),
        (data[start:end] for start, end in zip(bounds, bounds[1:])),
    )


def _write_parts(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(staging)
    for name, chunks in groupby(
        chain.from_iterable(map(_stretches, batches)), key=itemgetter(0)
    ):
        part = f"{root}/{uuid.uuid4().hex}"
        with fs.open_output_stream(part, compression=None) as stream:
            for _, chunk in chunks:
                stream.write(chunk)
        yield pa.record_batch(
            {
                "file_name": [_plain(name)],
                "task": [TaskContext.get().partitionId()],
                "part": [part],
            }
        )


def _join_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder)
    for batch in batches:
        for name, parts in zip(*batch.to_pydict().values()):
            merged_path = (
                parts[0] if len(parts) == 1 else f"{parts[0]}-{uuid.uuid4().hex}"
            )
            target = f"{root}/{name}"
            if len(parts) > 1:
                with fs.open_output_stream(
                    merged_path, compression=None
                ) as output_stream:
                    for part in parts:
                        with fs.open_input_stream(
                            part, compression=None
                        ) as input_stream:
                            shutil.copyfileobj(input_stream, output_stream, 1 << 22)
            # On a task retry, an earlier attempt may have already renamed the part file.
            if (
                fs.get_file_info(merged_path).is_file
                or not fs.get_file_info(target).is_file
            ):
                fs.move(merged_path, target)
        yield batch


def _write_whole_files(
    staging: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder)
    for part_batch in _write_parts(staging, batches):
        (part_info,) = part_batch.to_pylist()
        fs.move(part_info["part"], f"{root}/{part_info['file_name']}")
    yield from ()


def _get_sort_columns(lines: DataFrame) -> list[str]:
    return [name for name in ("file_name", "position") if name in lines.columns]


def _write_with_arrow(lines: DataFrame, staging: str, folder: str) -> None:
    line_bytes = concat("line", lit("\n")).cast("binary").alias("line")
    if "position" not in lines.columns:
        write = partial(_write_whole_files, staging, folder)
        lines.select("file_name", line_bytes).mapInArrow(
            write, "file_name string"
        ).write.save(format="noop", mode="append")
        return
    sorted_df = lines.orderBy(*_get_sort_columns(lines)).select("file_name", line_bytes)
    parts_df = sorted_df.mapInArrow(
        partial(_write_parts, staging), "file_name string, task bigint, part string"
    )
    sorted_parts = sort_array(collect_list(struct("task", "part")))["part"]
    # The list of parts is tiny, so without an explicit partition count Spark would do all the copying in one task.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    files_df = (
        parts_df.repartition(num_partitions, "file_name")
        .groupBy("file_name")
        .agg(sorted_parts.alias("parts"))
    )
    merged_df = files_df.mapInArrow(
        partial(_join_parts, folder), "file_name string, parts array<string>"
    )
    merged_df.write.save(format="noop", mode="append")


def _write_with_hadoop(lines: DataFrame, staging: str, folder: str) -> None:
    sort_cols = _get_sort_columns(lines)
    partitioned_df = (
        lines.repartitionByRange(*sort_cols)
        if "position" in sort_cols
        else lines.repartition("file_name")
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
        "file_name", "line"
    )
    sorted_df.write.partitionBy("file_name").option("maxRecordsPerFile", 0).text(
        f"{staging}/parts"
    )
    fs = HadoopFileSystem(lines.sparkSession)
    parts_by_target = defaultdict(list)
    part_paths = (
        part.split("/") for part in fs.find(f"{staging}/parts", "file_name=*/part-*")
    )
    # Part file names contain the partition ID, and range partitioning puts the partitions in ascending order.
    for partition_dir, part in sorted(
        part_paths, key=lambda segments: int(segments[1].split("-")[1])
    ):
        name = _plain(unquote(partition_dir.removeprefix("file_name=")))
        parts_by_target[f"{folder}/{name}"].append(
            f"{staging}/parts/{partition_dir}/{part}"
        )
    fs.join_all(parts_by_target)


def write_named_files(lines: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per `file_name`, with LF-terminated `line` values sorted by `position`.

    Without `position`, each row is written as a whole file and no sort is performed. Existing files with the
    same name are overwritten. Concatenating a multi-part file copies its bytes again in a single task, so
    use `write_delimited` for bulk output.
    """
    fs = HadoopFileSystem(lines.sparkSession)
    fs.make_folder(folder)
    folder = fs.qualified(folder)
    with fs.temporary_folder(folder) as staging:
        (_write_with_arrow if _is_arrow_accessible(folder) else _write_with_hadoop)(
            lines, staging, folder
        )


def _copy_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            (source_fs, source), (target_fs, target) = resolve_arrow_path(
                row["source"]
            ), resolve_arrow_path(row["target"])
            arrow_fs.copy_files(
                source,
                target,
                source_filesystem=source_fs,
                destination_filesystem=target_fs,
            )
        yield batch


def copy_files(spark: SparkSession, targets_by_source: Mapping[str, str]) -> None:
    """Copy each file to its target path. The target directories must already exist."""
    fs = HadoopFileSystem(spark)
    paths_df = spark.createDataFrame(
        [
            (fs.qualified(source), fs.qualified(target))
            for source, target in targets_by_source.items()
        ],
        "source string, target string",
    )
    paths_df.mapInArrow(_copy_file_batches, paths_df.schema).write.save(
        format="noop", mode="append"
    )
