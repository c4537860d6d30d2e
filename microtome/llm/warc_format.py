"""Executor-side parsing and serialization of WARC 1.1 records and their HTTP messages.

All input is streamed in fragments of at most 1 MiB, so no record has to fit in memory.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

READ_BUFFER_BYTES = 1 << 20

_MAX_LINE_BYTES = 1 << 20
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(;.*)?\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})\b")


class CorruptRecordError(Exception):
    """Raised when a record cannot be read. The only argument is the record's error status."""


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in WARC header format."""
    return format_digest(hashlib.sha1(payload, usedforsecurity=False).digest())


def record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_text = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def iter_warc_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers and a content block iterator, valid until the next record."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        headers = read_headers(stream) if line.startswith(b"WARC/") else {}
        if (length := parse_unsigned_int(headers.get("content-length"))) is None:
            raise CorruptRecordError("bad_header")
        block = _read_exactly(stream, length, "truncated")
        yield headers, block
        drain(block)


def read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to an empty line, lowercasing names. Duplicate names keep the last value."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def parse_http_message(block: Iterator[bytes]) -> tuple[int | None, Iterator[bytes]]:
    """Return an HTTP message's status code (None if not a response) and its de-chunked body."""
    stream = io.BufferedReader(_IteratorStream(block))
    status_match = _STATUS_LINE.match(stream.readline(_MAX_LINE_BYTES))
    is_chunked = (
        read_headers(stream).get("transfer-encoding", "").lower().endswith("chunked")
    )
    body = (
        _decode_chunked_body(stream)
        if is_chunked
        else iter(lambda: stream.read(READ_BUFFER_BYTES), b"")
    )
    return status_match and int(status_match[1]), body


def parse_unsigned_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch("[0-9]{1,18}", value) else None


def drain(pieces: Iterable[bytes]) -> None:
    for _ in pieces:
        pass


def _decode_chunked_body(stream: BinaryIO) -> Iterator[bytes]:
    while size_match := _CHUNK_LINE.fullmatch(stream.readline(_MAX_LINE_BYTES)):
        if not (size := int(size_match[1], 16)):
            return
        yield from _read_exactly(stream, size, "bad_chunking")
        if stream.readline(2) not in (b"\r\n", b"\n"):
            break
    raise CorruptRecordError("bad_chunking")


def _read_exactly(stream: BinaryIO, n_bytes: int, error_status: str) -> Iterator[bytes]:
    while size := min(n_bytes, READ_BUFFER_BYTES):
        if len(data := stream.read(size)) < size:
            raise CorruptRecordError(error_status)
        n_bytes -= size
        yield data


class _IteratorStream(io.RawIOBase):
    """A readable binary stream backed by an iterator of byte strings."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces = filter(None, pieces)
        self._current = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._current = self._current or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._current))
        buffer[:size], self._current = self._current[:size], self._current[size:]
        return size
