"""Directory and file operations on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

_CONCURRENT_MOVES = 16
_COPY_BUFFER_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def encode_path_segment(name: str) -> str:
    """Percent-encode the characters reserved in Hadoop paths so that `name` is a valid path segment."""
    return re.sub(r"[/:%\\]", lambda match: quote(match.group(), safe=""), name)


class HadoopFileSystem:
    """Wrapper around the session's Hadoop file systems that accepts paths as strings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file. The path must exist."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def is_flat(self, folder: str) -> bool:
        """Return whether the directory has no subdirectories. The directory must exist."""
        fs, hadoop_path = self._resolve(folder)
        return fs.getContentSummary(hadoop_path).getDirectoryCount() <= 1

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths, relative to `folder`, that match a glob pattern."""
        fs, glob_path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        statuses = fs.globStatus(glob_path)
        if not statuses:
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per file.
        path_array = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths = self._jvm.scala.Predef.genericWrapArray(path_array).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths.split("\0"))

    def find_files(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted names of the files directly under `folder` that match a glob pattern."""
        names = self.find(folder, pattern)
        if not names or self.is_flat(folder):
            return names
        return [name for name in names if self.is_file(f"{folder}/{name}")]

    def make_folder(self, path: str) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory under `parent` and delete it on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path_class(str(source)), target_path):
            raise OSError(f"could not move {source} to {target}")

    def move_over_file(self, source: str, target: str) -> None:
        """Rename a file, or overwrite the target with a copy if the target already exists."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
            copy(
                fs,
                self._path_class(source),
                fs,
                target_path,
                False,
                self._configuration,
            )
        else:
            self.move(source, target)

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Move each source to its target concurrently, using `move`."""
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def join(self, target: str, parts: Sequence[str]) -> None:
        """Concatenate part files into a sibling file, then move it to the target with `move_over_file`."""
        merged_path = parts[0] if len(parts) == 1 else f"{parts[0]}-{uuid.uuid4().hex}"
        if len(parts) > 1:
            fs, hadoop_path = self._resolve(merged_path)
            copy_bytes = self._jvm.org.apache.hadoop.io.IOUtils.copyBytes
            with closing(fs.create(hadoop_path, False)) as output_stream:
                for part in parts:
                    with closing(fs.open(self._path_class(part))) as input_stream:
                        copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
        self.move_over_file(merged_path, target)

    def join_all(self, parts_by_target: Mapping[str, Sequence[str]]) -> None:
        """Concatenate each target's part files with `join`, processing targets concurrently."""
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(pool.map(self.join, parts_by_target, parts_by_target.values()))

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small control file, such as a marker or a manifest."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a control file written by `write_text`."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode("utf-8")
        finally:
            stream.close()
