"""Encode WARC (ISO 28500) records and iterate over the record headers of a WARC file."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from io import SEEK_CUR, BytesIO
from typing import BinaryIO
from urllib.parse import quote

_RECORD_TERMINATOR = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
# The gzip header's extra field "sl" stores the member's compressed and uncompressed sizes so readers can skip it.
_GZIP_START = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_HEADER = struct.Struct("<4s6x6sII")
_GZIP_TRAILER = struct.Struct("<II")
_HEADER_STEP, _BLOCK_STEP = 1024, 1 << 20


class WarcError(ValueError):
    """Raised when a file is corrupt or is not a WARC file."""


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as its own gzip member, omitting null headers and percent-encoding header control characters."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = [_CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in fields]
    record = (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )
    body = zlib.compress(record, 6, -zlib.MAX_WBITS) + _GZIP_TRAILER.pack(
        zlib.crc32(record), len(record)
    )
    return (
        _GZIP_HEADER.pack(
            _GZIP_START, _SKIP_FIELD, _GZIP_HEADER.size + len(body), len(record)
        )
        + body
    )


class RecordReader:
    """Reads a plain or gzipped WARC file. Iteration yields record headers; :meth:`block` reads the current block.

    Unread blocks are skipped with a seek. A block in a gzip member of unknown length is instead decompressed in
    chunks and discarded.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._gzipped = self._peek(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._inflater = None
        self._member_end: int | None = None
        self._member_left = 0
        self._buffer = b""
        self._block_length = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while raw_headers := self._next_head():
            headers = parse_fields(raw_headers)
            if not headers.get("content-length", "").isdecimal():
                raise WarcError("a record has no Content-Length")
            self._block_length = int(headers["content-length"])
            yield headers
            self._skip(self._block_length)

    def block(self) -> bytes:
        length, self._block_length = self._block_length, 0
        chunks = [self._buffer]
        bytes_read = len(self._buffer)
        while bytes_read < length:
            chunks.append(self._needed(length + len(_RECORD_TERMINATOR) - bytes_read))
            bytes_read += len(chunks[-1])
        data = b"".join(chunks)
        self._buffer = data[length:]
        return data[:length]

    def _next_head(self) -> bytes:
        while True:
            self._buffer = self._buffer.lstrip(b"\r\n")
            if not b"WARC/".startswith(self._buffer[:5]):
                raise WarcError("a record does not begin with WARC/")
            if separator := _BLANK_LINE.search(self._buffer):
                raw_headers, self._buffer = (
                    self._buffer[: separator.start()],
                    self._buffer[separator.end() :],
                )
                return raw_headers
            chunk = (
                self._needed(_HEADER_STEP) if self._buffer else self._read(_HEADER_STEP)
            )
            if not chunk:
                return b""
            self._buffer += chunk

    def _skip(self, length: int) -> None:
        length, self._buffer = length - len(self._buffer), self._buffer[length:]
        if length <= 0:
            return
        if not self._gzipped:
            self._jump(self._file.tell() + length)
        elif self._member_end and self._member_left == length + len(_RECORD_TERMINATOR):
            self._jump(self._member_end)
        else:
            while length > 0:
                length -= len(self._needed(min(length, _BLOCK_STEP)))

    def _jump(self, position: int) -> None:
        self._inflater = None
        self._file.seek(position - 1)
        if not self._file.read(1):
            raise WarcError("the file ends within a record")

    def _needed(self, max_bytes: int) -> bytes:
        if data := self._read(max_bytes):
            return data
        raise WarcError("the file ends within a record")

    def _read(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` uncompressed bytes. The result is empty only at EOF."""
        if not self._gzipped:
            return self._file.read(max_bytes)
        while (self._inflater and not self._inflater.eof) or self._open_member():
            compressed = self._file.read(max_bytes + _GZIP_HEADER.size)
            data = self._inflater.decompress(compressed, max_bytes)
            unused = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self._file.seek(-len(unused), SEEK_CUR)
            if data:
                self._member_left -= len(data)
                return data
            if not compressed and not self._inflater.eof:
                raise WarcError("the file ends within a gzip member")
        return b""

    def _open_member(self) -> bool:
        header = self._peek(_GZIP_HEADER.size)
        prefix, extra_field, compressed_size, self._member_left = _GZIP_HEADER.unpack(
            header.ljust(_GZIP_HEADER.size)
        )
        self._member_end = (
            self._file.tell() + compressed_size
            if (prefix, extra_field) == (_GZIP_START, _SKIP_FIELD)
            else None
        )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)

    def _peek(self, length: int) -> bytes:
        data = self._file.read(length)
        self._file.seek(-len(data), SEEK_CUR)
        return data


def parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keyed by lowercase name. Repeated fields are joined by commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its headers (with the start line) and payload, decoding chunked transfer encoding."""
    raw_headers, body = [*_BLANK_LINE.split(block, 1), b""][:2]
    chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", raw_headers)
    return raw_headers.decode(errors="replace"), (
        _decode_chunked_body(body) if chunked else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Crawlers often decode the body but keep the Transfer-Encoding header, so a non-chunked body is returned unchanged.
    """
    stream, chunks = BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})(;.*)?\s*", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        if not chunks[-1]:
            return b"".join(chunks)
        stream.readline()
    return body
