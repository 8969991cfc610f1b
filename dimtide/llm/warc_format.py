"""Serialise and parse WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 20
_CHUNK_SIZE = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated record."""


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. An indented line continues the previous one."""
    fields, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines):
        if line[:1] in (" ", "\t") and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _RECORD_END


def build_http_header(content_length: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    return _build_header("HTTP/1.1 200 OK", fields)


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _build_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and the remaining bytes."""
    header, _, body = message.partition(_RECORD_END)
    return _fields(header.split(b"\r\n")[1:]), body


def parse_gzip_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a single-record gzip member and return its header fields and content block."""
    fields, body = split_message(zlib.decompress(member, _GZIP_WBITS))
    return fields, body[: int(fields["content-length"])]


def _read_header_lines(stream: BinaryIO) -> list[bytes]:
    """Read the next header's lines without line endings. Return an empty list at end of stream."""
    lines, remaining_bytes = [], _MAX_HEADER_BYTES
    while line := stream.readline(remaining_bytes):
        if content := line.rstrip(b"\r\n"):
            lines.append(content)
            remaining_bytes -= len(line)
        elif lines:
            return lines
    if lines:
        raise CorruptArchiveError("a header does not end")
    return lines


def iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and a gzip member for each record in a decompressed stream.

    Blocks are read by their declared length, so they may contain anything, even another archive.
    Only one compressed record is held in memory at a time.
    """
    while lines := _read_header_lines(stream):
        fields = _fields(lines[1:])
        if (
            not lines[0].startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError("a record lacks its version line or length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        remaining_bytes = int(fields["content-length"])
        compressed_chunks = [compressor.compress(b"\r\n".join(lines) + _RECORD_END)]
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _CHUNK_SIZE))):
                raise CorruptArchiveError("a record is cut short")
            compressed_chunks.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            (*compressed_chunks, compressor.compress(_RECORD_END), compressor.flush())
        )
