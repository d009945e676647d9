"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$"
)

RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def parse_long(field: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer. Returns None if it is missing, invalid or out of range."""
    is_valid = (
        field
        and re.fullmatch("-?[0-9]{1,19}", field)
        and -(2**63) <= int(field) < 2**63
    )
    return int(field) if is_valid else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Returns None if it is malformed or truncated."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END_PATTERN.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        offset = line_end.end()
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the message is malformed."""
    if not (sep := _HEADER_END_PATTERN.search(message)):
        return None
    return (
        decode_chunked(message[sep.end() :])
        if _CHUNKED_ENCODING_PATTERN.search(message, 0, sep.start())
        else message[sep.end() :]
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _CRLF * 2
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in bounded chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the archive ends inside a record")
    return b"".join(chunks)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) per record, lowercasing field names. Raises ``EOFError`` on invalid or truncated input."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise EOFError("no record starts here")
        fields, name = {}, ""
        while (
            header_line := stream.readline(_MAX_LINE_BYTES)
            .rstrip(_CRLF)
            .decode(errors="replace")
        ):
            if header_line[0] in " \t":
                value = fields.get(name, "") + " " + header_line.lstrip(" \t")
            else:
                name, _, value = header_line.partition(":")
                name = name.lower()
            fields[name] = value.strip(" \t")
        length = parse_long(fields.get("content-length"))
        if length is None or length < 0:
            raise EOFError("a record has no length")
        yield fields, _read_block(stream, length)
