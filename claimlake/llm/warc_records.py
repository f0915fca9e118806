"""Encode and parse individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import io
import re
import zlib
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if any. Transfer and content encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


def encode_record(
    fields: dict[str, str | None], block: bytes, compressed: bool
) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compressed else record


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the stream's current position."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self.inflater.eof:
            chunk = self.inflater.unconsumed_tail or self._stream.read(
                io.DEFAULT_BUFFER_SIZE
            )
            content = self.inflater.decompress(chunk, len(buffer))
            if content or not chunk:
                buffer[: len(content)] = content
                return len(content)
        return 0


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the header fields. Return None if the header is malformed or lacks a numeric `content-length`."""
    if not _VERSION_LINE.fullmatch(stream.read(10)):
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        fields[name := name.lower()] = value.strip()
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _read_plain(stream: BinaryIO, file_size: int, with_block: bool) -> Record | None:
    fields = _read_header(stream)
    if (
        fields is None
        or (end := stream.tell() + int(fields["content-length"])) > file_size
    ):
        return None
    block = stream.read(end - stream.tell()) if with_block else b""
    stream.seek(end)
    return Record(fields, block) if stream.read(4) == _RECORD_END else None


def _read_inflated(stream: BinaryIO, with_block: bool) -> Record | None:
    """Parse `stream` as exactly one record. Read in chunks, as the declared length is unsafe to allocate."""
    fields = _read_header(stream)
    if fields is None:
        return None
    remaining = int(fields["content-length"])
    chunks = []
    while chunk := stream.read(min(remaining, _CHUNK_BYTES)):
        remaining -= len(chunk)
        if with_block:
            chunks.append(chunk)
    return (
        Record(fields, b"".join(chunks))
        if stream.read(len(_RECORD_END) + 1) == _RECORD_END
        else None
    )


def _read_gzip_member(stream: BinaryIO, with_block: bool) -> Record | None:
    member = _GzipMemberReader(stream)
    try:
        record = _read_inflated(io.BufferedReader(member), with_block)
    except zlib.error:
        return None
    stream.seek(stream.tell() - len(member.inflater.unused_data))
    return record if member.inflater.eof else None


def read_record(
    stream: BinaryIO,
    offset: int,
    file_size: int,
    compressed: bool,
    with_block: bool = True,
) -> Record | None:
    """Read the record at `offset` and advance the stream past it. Return None if it is invalid or truncated."""
    stream.seek(offset)
    return (
        _read_gzip_member(stream, with_block)
        if compressed
        else _read_plain(stream, file_size, with_block)
    )
