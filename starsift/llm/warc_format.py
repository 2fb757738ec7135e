"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping

HEADER_TERMINATOR = b"\r\n\r\n"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + HEADER_TERMINATOR
)

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\b")
_READ_BYTES = 2**20


def digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message with any chunked encoding decoded, or None if the encoding is malformed."""
    raw_headers, _, body = message.partition(HEADER_TERMINATOR)
    if not _CHUNKED_ENCODING_PATTERN.search(raw_headers):
        return body
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + 2
    return None


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR


def parse_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Yield ``(headers, block, is_complete)`` for each record in a byte stream, with lowercase header names.

    Bytes between records are skipped. Only one record is held in memory at a time.
    """
    stream = io.BufferedReader(_ByteStreamReader(fragments))
    for line in stream:
        if not line.startswith(b"WARC/"):
            continue
        raw_headers = b"".join(
            iter(lambda: stream.readline().rstrip(b"\r\n") + b"\n", b"\n")
        )
        header_pairs = re.findall(
            r"(?m)^([^:\n]+):(.*)",
            re.sub(r"\n[ \t]+", " ", raw_headers.decode(errors="replace")),
        )
        headers = {name.lower(): value.strip() for name, value in header_pairs}
        content_length = headers.get("content-length", "")
        remaining_bytes = int(content_length) if content_length.isdecimal() else 0
        parts = []
        while remaining_bytes and (
            part := stream.read(min(remaining_bytes, _READ_BYTES))
        ):
            parts.append(part)
            remaining_bytes -= len(part)
        yield headers, b"".join(parts), content_length.isdecimal() and stream.read(
            len(HEADER_TERMINATOR)
        ) == HEADER_TERMINATOR


class _ByteStreamReader(io.RawIOBase):
    """Expose an iterable of byte strings as a single readable stream."""

    def __init__(self, fragments: Iterable[bytes]):
        self._pieces = filter(None, fragments)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)
