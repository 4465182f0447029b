"""Encode and read WARC records (ISO 28500). Files may be uncompressed or have one gzip member per record."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the standard's optional `sl` field: the compressed member length, then the record length.
_SKIP_HEADER = "<4s6x6sII"
_SKIP_HEADER_BYTES = struct.calcsize(_SKIP_HEADER)
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"

_HEADER_BYTES = 2**10
_BLOCK_BYTES = 2**16
_MAX_HEADER_LINE_BYTES = 2**24


def encode_record(
    headers: Mapping[str, str | None], block: bytes, level: int = 1
) -> bytes:
    """Encode a record as a gzip member. Headers set to None are omitted; line breaks in values are percent-encoded."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    record = header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _SKIP_HEADER,
            _WITH_EXTRA_FIELD,
            _SKIP_FIELD,
            _SKIP_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


class RecordReader:
    """Iterates over each record's headers, keyed by lowercase name. Content is only read if `block()` is called.

    Unread blocks are skipped by seeking if the file is uncompressed or the gzip member declares its length. Other
    members are decompressed to find their end, and the output is discarded. A corrupt or truncated file raises
    `ValueError`.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._compressed = file.read(2) == _GZIP_MAGIC
        self._size = file.seek(0, 2)
        file.seek(0)
        self._buffer = bytearray()
        self._input = b""
        self._member = None
        self._member_end, self._member_left = None, 0
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while line := self._line():
            if line.strip():
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"expected a WARC record, found {line[:40]!r}")
                headers = self._headers()
                if not headers.get("content-length", "").isdecimal():
                    raise ValueError("a WARC record has no valid Content-Length")
                self._unread = int(headers["content-length"])
                yield headers
                self._skip_block()

    def block(self) -> bytes:
        """Read the content block of the current record."""
        while len(self._buffer) < self._unread:
            self._require(self._fill(_BLOCK_BYTES))
        block, self._unread = self._take(self._unread), 0
        return block

    def _headers(self) -> dict[str, str]:
        headers: dict[str, str] = {}
        name = None
        while (
            line := self._require(self._line()).decode(errors="replace").rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                value = value.strip(" \t")
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        return headers

    def _skip_block(self) -> None:
        remaining = self._unread - len(self._take(self._unread))
        if remaining and not self._compressed:
            self._jump(self._file.tell() + remaining)
        elif (
            remaining
            and self._member_end
            and 0 <= self._member_left - remaining <= len(b"\r\n\r\n")
        ):
            self._jump(self._member_end)
        else:
            while remaining:
                self._require(self._fill(_BLOCK_BYTES))
                remaining -= len(self._take(remaining))

    def _jump(self, position: int) -> None:
        self._require(position <= self._size)
        self._file.seek(position)
        self._member, self._input = None, b""

    def _line(self) -> bytes:
        search_offset = 0
        while (end := self._buffer.find(b"\n", search_offset)) < 0:
            search_offset = len(self._buffer)
            if search_offset > _MAX_HEADER_LINE_BYTES:
                raise ValueError("a WARC header line does not end")
            if not self._fill(_HEADER_BYTES):
                return self._take(search_offset)
        return self._take(end + 1)

    def _take(self, size: int) -> bytes:
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def _fill(self, size: int) -> int:
        data = self._inflate(size) if self._compressed else self._file.read(size)
        self._buffer += data
        return len(data)

    def _inflate(self, size: int) -> bytes:
        while True:
            if (self._member is None or self._member.eof) and not self._begin_member():
                return b""
            compressed_data = self._input or self._file.read(size)
            data = self._member.decompress(compressed_data, size)
            self._input = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if data:
                self._member_left -= len(data)
                return data
            self._require(compressed_data or self._member.eof)

    def _begin_member(self) -> bool:
        if len(self._input) < _SKIP_HEADER_BYTES:
            self._input += self._file.read(_HEADER_BYTES)
        header = self._input.ljust(_SKIP_HEADER_BYTES)
        prefix, extra_field, member_length, self._member_left = struct.unpack_from(
            _SKIP_HEADER, header
        )
        has_skip_field = (prefix, extra_field) == (_WITH_EXTRA_FIELD, _SKIP_FIELD)
        self._member_end = (
            self._file.tell() - len(self._input) + member_length
            if has_skip_field
            else None
        )
        self._member = zlib.decompressobj(wbits=31)
        return bool(self._input)

    @staticmethod
    def _require(result):
        if not result:
            raise ValueError("the WARC file ends inside a record")
        return result
