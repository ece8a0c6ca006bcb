"""Parse and serialize WARC records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

# A gzip header whose "sl" extra field holds the member's compressed and uncompressed lengths.
# Crawlers write it so that readers can skip a record without decompressing it.
_SKIP_HEADER_FORMAT = "<4s6s6sII"
_SKIP_HEADER_BYTES = struct.calcsize(_SKIP_HEADER_FORMAT)
_MAGIC_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MAX_HEADER_LINE = 2**24
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_SEARCH_BYTES = 2**16


class WarcError(ValueError):
    """Raised when a file is not valid WARC or is truncated."""


def pack_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one record. Line breaks in header values are percent-encoded, as they would end the field."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block)
    if not compress:
        return record
    body = zlib.compress(record, 1, -15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    member_length = _SKIP_HEADER_BYTES + len(body)
    return (
        struct.pack(
            _SKIP_HEADER_FORMAT,
            _MAGIC_WITH_EXTRA,
            b"",
            _SKIP_FIELD,
            member_length,
            len(record),
        )
        + body
    )


def scan_records(
    file: BinaryIO, size: int, start: int, end: int
) -> Iterator[tuple[int, dict[str, str], Callable[[], bytes]]]:
    """Yield each record's offset, its headers keyed by lowercase name, and a function that reads its block.

    A block that has not been read by the next iteration is skipped: by seeking if the file is
    uncompressed or stores its gzip member lengths, otherwise by decompressing and discarding it.

    Only records that begin in ``[start, end)`` are read. The first records of this range and the next
    are located by signature, and the declared record lengths must lead exactly from one to the other.
    So if no range of a file raises an error, every record has been read exactly once.
    """
    first_offset = _find_record(file, start, end) if start else 0
    if first_offset >= end:
        return
    stop_offset = _find_record(file, end, size)
    file.seek(first_offset)
    yield from _iter_records(file, size, stop_offset)
    if file.tell() != stop_offset:
        raise WarcError(
            f"a payload imitates a record at byte {stop_offset}; read without split_files"
        )


def _find_record(file: BinaryIO, start: int, end: int) -> int:
    """Return the first offset in the range with parseable record headers, or ``end`` if there is none."""
    file.seek(0)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    delimiter, magic = (b"", _GZIP_MAGIC) if is_gzip else (_RECORD_END, b"WARC/")
    signature = delimiter + magic
    for base_offset in range(max(start, len(delimiter)), end, _SEARCH_BYTES):
        file.seek(base_offset - len(delimiter))
        window = file.read(min(_SEARCH_BYTES, end - base_offset) + len(signature) - 1)
        for match in re.finditer(re.escape(signature), window):
            file.seek(base_offset + match.start())
            with suppress(WarcError, zlib.error):
                if _read_headers(
                    io.BufferedReader(_GzipMemberReader(file), 512) if is_gzip else file
                ):
                    return base_offset + match.start()
    return end


def _iter_records(
    file: BinaryIO, size: int, stop_offset: int
) -> Iterator[tuple[int, dict[str, str], Callable[[], bytes]]]:
    while (offset := file.tell()) < stop_offset:
        prefix = file.read(_SKIP_HEADER_BYTES).ljust(_SKIP_HEADER_BYTES)
        num_newline_bytes = len(prefix) - len(prefix.lstrip(b"\r\n"))
        file.seek(offset + num_newline_bytes)
        if num_newline_bytes:
            continue
        if not prefix.startswith(_GZIP_MAGIC):
            headers = _read_headers(file)
            block_end = file.tell() + int(headers["content-length"])
            yield offset, headers, _BlockReader(file, headers).read
            _seek_within(file, block_end, size)
            continue
        magic, _, extra_field, member_length, _ = struct.unpack(
            _SKIP_HEADER_FORMAT, prefix
        )
        member = io.BufferedReader(_GzipMemberReader(file), 512)
        while headers := _read_headers(member):
            block_reader = _BlockReader(member, headers)
            yield offset, headers, block_reader.read
            if (magic, extra_field) == (
                _MAGIC_WITH_EXTRA,
                _SKIP_FIELD,
            ) and member_length:
                _seek_within(file, offset + member_length, size)
                break
            block_reader.discard()


def split_http(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Split an HTTP message into status, headers and body, decoding any chunked transfer encoding."""
    stream = io.BytesIO(block)
    protocol, status, *_ = [*stream.readline().split(), b"", b""]
    headers = _read_fields(stream)
    body = stream.read()
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    has_status = protocol.startswith(b"HTTP/") and len(status) == 3 and status.isdigit()
    return int(status) if has_status else None, headers, body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while (chunk_size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(chunk_size))
            stream.readline()
    except (ValueError, OverflowError):
        # Some crawlers store the decoded body but keep the Transfer-Encoding header.
        return body
    return b"".join(chunks)


def _seek_within(file: BinaryIO, offset: int, size: int) -> None:
    if offset > size:
        raise WarcError("the last record is cut off")
    file.seek(offset)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (version := stream.readline(_MAX_HEADER_LINE)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    headers = _read_fields(stream) if version.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise WarcError(f"no record with a length starts at {version[:40]!r}")
    return headers


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining repeated fields with commas."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_HEADER_LINE)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _BlockReader:
    """Reads the content block that follows a record's headers in a stream."""

    def __init__(self, stream: BinaryIO, headers: Mapping[str, str]):
        self._stream = stream
        self._unread = int(headers["content-length"])

    def read(self) -> bytes:
        return self._take(self._unread)

    def discard(self) -> None:
        while self._unread:
            self._take(min(self._unread, 2**20))

    def _take(self, length: int) -> bytes:
        data = self._stream.read(length)
        if len(data) < length:
            raise WarcError("the last record is cut off")
        self._unread -= length
        return data


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned just past the member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(4096)
            data = inflater.decompress(compressed, len(buffer))
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise WarcError("the last record is cut off")
        buffer[: len(data)] = data
        return len(data)
