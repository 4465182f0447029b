"""The `warc` data source: `read_warc(spark, path, where=...)` and `df.write.format("warc").mode("append")`.

The path is a file, or a directory searched recursively for `*.warc` and `*.warc.gz`, on any filesystem that PyArrow
supports. Pushed filters on header columns are evaluated before a record's payload is decompressed or decoded.

Spark 4.1 caches the filters last pushed into a loaded Python data source and applies them to every later use of that
DataFrame. A plain `spark.read.format("warc")` therefore disables filter pushdown unless the `pushFilters` option is
set. `read_warc` pushes down one fixed predicate, so its result is safe to reuse.

Read options: `maxPartitionBytes` (small files are packed into partitions up to this size; files are never split,
because a payload may itself contain WARC records). Python data sources do not support column pruning, so to skip
payloads, omit `payload`, `http_headers` and `http_status` from the read schema.
Write options: `maxFileBytes` and `compressionLevel`.
"""

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.warc_records import RecordReader, encode_record
from shelfmark.sources.named_files import resolve_arrow_path

# Standard WARC headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# `headers` holds all remaining headers, keyed by lowercase name.
SCHEMA = ", ".join(f"{name} string" for name in HEADER_COLUMNS) + (
    ", content_length long, file string, headers map<string, string>,"
    " http_status int, http_headers string, payload binary"
)

_CONTENT_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_FILTERABLE_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
}
_BATCH_BYTES = 2**22
_BATCH_ROWS = 2**12


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` data source and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str = SCHEMA,
    **options: str | int,
) -> DataFrame:
    """Read the WARC records matching `where`, pushing down predicates on header columns."""
    register_warc(spark)
    records = spark.read.load(
        path, WarcDataSource.name(), schema, pushFilters=True, **options
    ).where(where)
    # A nondeterministic filter blocks pushdown of later filters, so every query pushes the same predicates.
    return records.where(spark_partition_id() >= 0)


class WarcDataSource(datasource.DataSource):
    """Data source for WARC web archives, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        reader_cls = (
            WarcPushdownReader
            if self.options.get("pushFilters", "").lower() == "true"
            else WarcReader
        )
        return reader_cls(
            self.options["path"],
            schema,
            int(self.options.get("maxPartitionBytes", 2**27)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only appended to, never overwritten")
        max_file_bytes = self.options.get("maxFileBytes", 2**28)
        level = self.options.get("compressionLevel", 1)
        return WarcWriter(self.options["path"], int(max_file_bytes), int(level))


@dataclass
class WarcFilePartition(datasource.InputPartition):
    """Input partition listing the files read by one task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Packs files into partitions and reads payloads only for records that satisfy the header predicates."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        if (
            unknown := set(schema.names)
            - _FILTERABLE_COLUMNS
            - _CONTENT_BLOCK_COLUMNS
            - {"headers"}
        ):
            raise ValueError(f"a WARC record has no column {sorted(unknown)}")
        self._path = _qualify_path(path)
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._tests: list[Callable[[dict], bool | None]] = []

    def partitions(self) -> list[WarcFilePartition]:
        filesystem, root = resolve_arrow_path(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in listing
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        partitions = [WarcFilePartition([])]
        current_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions.append(WarcFilePartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: WarcFilePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = resolve_arrow_path(self._path)
        needs_block = not _CONTENT_BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with io.BufferedReader(filesystem.open_input_file(path), 2**18) as file:
            reader = RecordReader(file)
            try:
                for headers in reader:
                    row = {
                        column: headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "content_length": int(headers.pop("content-length")),
                        "file": path,
                        "headers": headers,
                    }
                    if all(predicate(row) for predicate in self._tests):
                        yield (
                            row
                            | _parse_content_block(row["content_type"], reader.block())
                            if needs_block
                            else row
                        )
            except (ValueError, zlib.error) as exc:
                raise ValueError(f"{path}: {exc}") from exc


class WarcPushdownReader(WarcReader):
    """WARC reader that supports filter pushdown on header columns."""

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        predicates = [_build_header_predicate(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """Commit message listing the final paths of the files written by one task."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes any subset of the source's columns. Type, ID and date default to `resource`, a UUID and the write time.

    Tasks write temporary `*.open` files, which readers ignore. Only files from committed task attempts are renamed,
    so a lost executor or a failed job adds no records.
    """

    def __init__(self, path: str, max_file_bytes: int, compression_level: int):
        self._path = _qualify_path(path)
        self._file_bytes = max_file_bytes
        self._level = compression_level
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        fsys, output_dir = resolve_arrow_path(self._path)
        fsys.create_dir(output_dir)
        slices = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        records = (
            self._encode(row)
            for batch_slice in slices
            for row in batch_slice.to_pylist()
        )
        message = WarcCommitMessage([])
        for first_record in records:
            message.paths.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz")
            with fsys.open_output_stream(
                f"{message.paths[-1]}.open", compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return message

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        fsys, output_dir = resolve_arrow_path(self._path)
        fsys.create_dir(output_dir)
        with ThreadPoolExecutor(32) as pool:
            paths = (path for message in messages for path in message.paths)
            list(pool.map(lambda path: fsys.move(f"{path}.open", path), paths))

    def _encode(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers["WARC-Type"] = headers["WARC-Type"] or "resource"
        headers["WARC-Record-ID"] = headers["WARC-Record-ID"] or f"<{uuid.uuid4().urn}>"
        headers["WARC-Date"] = headers["WARC-Date"] or self._date
        head = (
            f"{row['http_headers']}\r\n\r\n".encode("latin-1", "replace")
            if row.get("http_headers")
            else b""
        )
        return encode_record(
            headers | dict(row.get("headers") or ()),
            head + (row.get("payload") or b""),
            self._level,
        )


def _qualify_path(path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves the same way on every node."""
    return (
        path
        if re.match(r"[a-zA-Z][\w+.-]*:/", path)
        else f"file:{os.path.abspath(path)}"
    )


def _build_header_predicate(
    condition: datasource.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a predicate on record headers, or return None if it cannot be pushed down.

    The predicate follows SQL three-valued logic and returns None for unknown.
    """
    if isinstance(condition, datasource.Not):
        child_predicate = _build_header_predicate(condition.child)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    column = ".".join(condition.attribute)
    if column not in _FILTERABLE_COLUMNS:
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(
            condition, datasource.IsNull
        )
    if isinstance(condition, datasource.EqualNullSafe):
        return lambda row: row[column] == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )


def _parse_content_block(content_type: str | None, block: bytes) -> dict:
    """Extract the payload from a content block. HTTP messages are split into status, headers and raw body."""
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    status = re.match(rb"HTTP/\S+ +(\d{3})", head)
    return {
        "http_status": status and int(status[1]),
        "http_headers": head.decode("latin-1"),
        "payload": b"".join(body),
    }
